"""The warehouse build: land, stage, check, transform, upsert, mart.

``build_warehouse`` (from feed tables) and ``build_warehouse_from_csv`` (from
delivered files) run the whole chain to a stored, month-partitioned revenue mart under one output folder:

  raw/<feed>          landed raw tables, each delivery file loaded once
  staged/<feed>       the raw rows that count, one per key, replaced on every run
  (views)             staged views ``stage_<feed>`` of them, with typed fields, published for ad-hoc SQL
  quality             the 49 column checks; a failure blocks what follows
  transform/<table>   enriched tables, replaced on every run
  dimension/customers customer dimension in hash buckets, maintained by upsert
  mart/revenue        the revenue mart, partitioned by revenue_month

Each stored table changes in one step, once its new version is complete: a build that
stops half way leaves the old ones as they were. A re-run loads no file twice, stores the same
staged and transform tables and mart again and finds no changed customer, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.feeds import FEEDS, LINEAGE
from shopledger.operators.lookup import bounded_broadcast
from shopledger.plans import mart as mart_plan
from shopledger.plans import transforms as tr
from shopledger.plans.dimension import upsert_customer_dimension
from shopledger.plans.quality import STAGED_CHECKS
from shopledger.operators.checks import check_report
from shopledger.plans.refresh import files_per_month as default_files_per_month, mart_table
from shopledger.plans.staging import TYPED, one_version_per_key
from shopledger.sources.commits import replace_table
from shopledger.sources.csv import read_csv_feed
from shopledger.sources.landing import land_feed, read_raw_table
from shopledger.sources.raw import read_feed

log = logging.getLogger(__name__)


def in_parallel(fn, items: list) -> list:
    """Run ``fn`` on each item in its own thread, so independent Spark jobs overlap.

    Results come back in order; the first error is raised after all finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        futures = [pool.submit(fn, item) for item in items]
        return [f.result() for f in futures]

TRANSFORMS = {
    "orders_enriched": ("orders", tr.orders_enriched),
    "order_items_enriched": ("order_items", tr.order_items_enriched),
    "payments_enriched": ("payments", tr.payments_enriched),
    "refunds_enriched": ("refunds", tr.refunds_enriched),
    "fx_rates_clean": ("fx_rates", tr.fx_rates_clean),
    "clicks_enriched": ("marketing_clicks", tr.clicks_enriched),
}


class QualityGateError(RuntimeError):
    """A column check failed, so the models downstream were not built."""

    def __init__(self, failed: list[tuple]):
        super().__init__(f"{len(failed)} quality checks failed: {failed[:5]}")
        self.failed = failed


@dataclass(frozen=True)
class BuildResult:
    out_root: str
    checks_failed: int
    mart_path: str | None
    unreconciled: tuple[str, ...] = ()


def build_warehouse(
    spark: SparkSession, feeds_root: str, out_root: str, gate: str = "block", files_per_month: int | None = None
) -> BuildResult:
    """Build every layer from the delivered feed tables under ``feeds_root``; see ``build_from``."""
    return build_from({name: read_feed(spark, feeds_root, name) for name in FEEDS}, out_root, gate, files_per_month)


def build_warehouse_from_csv(
    spark: SparkSession, folder: str, out_root: str, gate: str = "block", files_per_month: int | None = None,
    quote: str = '"',
) -> BuildResult:
    """Build every layer from the CSV files under ``<folder>/<feed>``; see ``build_from``.

    Rows carry the time of this load. Files that an earlier build loaded are skipped.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    opened = in_parallel(lambda name: read_csv_feed(spark, f"{folder.rstrip('/')}/{name}", name, now, quote), list(FEEDS))
    return build_from(dict(zip(FEEDS, opened)), out_root, gate, files_per_month)


def build_from(
    delivered: dict[str, DataFrame], out_root: str, gate: str = "block", files_per_month: int | None = None
) -> BuildResult:
    """Build every layer from one table of delivered rows per feed.

    ``gate`` is ``"block"`` (a failed check raises ``QualityGateError``
    before any transform is written) or ``"report"`` (failures are logged
    and the build goes on). The customer dimension takes one upsert of every
    staged customer per build. ``files_per_month`` spreads each mart month over
    that many write tasks (default: one per eight shuffle partitions), so a busy
    month is not written by a single task. ``unreconciled`` of the result names
    the feeds whose load didn't add exactly the rows of its new files.
    """
    spark = delivered["orders"].sparkSession
    out = out_root.rstrip("/")
    # the feeds are independent, so their loads run as concurrent Spark jobs
    loads = in_parallel(lambda name: land_feed(spark, delivered[name], name, f"{out}/raw/{name}"), list(FEEDS))
    unreconciled = tuple(r.feed for r in loads if not r.reconciled)
    if unreconciled:
        log.warning("rows delivered in new files and rows added differ in number for %s", ", ".join(unreconciled))
    raw = {name: read_raw_table(spark, name, f"{out}/raw/{name}") for name in FEEDS}

    # every check and table below reads the staged rows, so the versions are compared once and stored
    versions = dict(zip(FEEDS, in_parallel(
        lambda name: replace_table(one_version_per_key(raw[name], name), f"{out}/staged/{name}"), list(FEEDS))))
    staged = {name: TYPED[name](versions[name], *LINEAGE) for name in FEEDS}
    for name, df in staged.items():
        df.createOrReplaceTempView(f"stage_{name}")

    report = check_report(staged, STAGED_CHECKS).collect()
    failed = [(r["table"], r["column_name"], r["check"], r["failures"]) for r in report if not r["passed"]]
    if failed:
        if gate == "block":
            raise QualityGateError(failed)
        log.warning("%d of %d quality checks failed; building anyway: %s", len(failed), len(report), failed)

    def write_transform(table: str) -> DataFrame:
        feed, fn = TRANSFORMS[table]
        return replace_table(fn(staged[feed]), f"{out}/transform/{table}")

    tables = dict(zip(TRANSFORMS, in_parallel(write_transform, list(TRANSFORMS))))

    store = f"{out}/dimension/customers"
    customers = upsert_customer_dimension(spark, versions["customers"], store)

    rates = bounded_broadcast(mart_plan.usd_rates(tables["fx_rates_clean"]))
    mart = mart_plan.revenue_mart(
        tables["orders_enriched"], tables["order_items_enriched"], tables["payments_enriched"],
        tables["refunds_enriched"], customers, rates,
    )
    mart_path = f"{out}/mart/revenue"
    if files_per_month is None:
        files_per_month = default_files_per_month(spark)
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(files_per_month))
    mart_table(spark, mart_path).publish(mart.repartition("revenue_month", bucket))
    return BuildResult(out, len(failed), mart_path, unreconciled)


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The stored mart with its columns in mart order."""
    return mart_table(spark, mart_path).read()
