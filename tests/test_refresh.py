"""The stored mart after each load month against a mart built anew from all rows loaded until then."""

from __future__ import annotations

import tempfile
from collections import Counter

from shopledger import jobs
from shopledger.plans.refresh import MART_FEEDS, MONTH, mart_of_orders, mart_table, refresh_by_month
from shopledger.plans.warehouse import Warehouse
from shopledger.session import settled
from tests.fixtures import EXAMPLE, write_feeds


def test_each_refresh_equals_a_full_build_and_reports_its_changes(spark, odd):
    feeds = Warehouse(spark, odd)
    raw = {f: settled(feeds.landed(f).where("_loaded_at < '2023-05-01'"), "test") for f in MART_FEEDS}
    until = lambda day: {f: r.where(f"_loaded_at < '{day}'") for f, r in raw.items()}
    table = mart_table(spark, tempfile.mkdtemp(prefix="refresh-") + "/mart")
    held, expected = Counter(), {}
    ends = ["2023-01-01", "2023-02-01", "2023-03-01", "2023-04-01", "2023-05-01"]
    for start, end in zip(ends, ends[1:]):
        if end != "2023-05-01":
            refresh_by_month(table, until(end))
        rows = until(end)
        full = Counter(tuple(r) for r in mart_of_orders(rows, rows["orders"].select("order_id").distinct()).collect())
        if end != "2023-05-01":
            assert Counter(tuple(r) for r in table.read().collect()) == full
        month = lambda rows: Counter(r[1] for r in rows.elements())
        gone, came, after = month(held - full), month(full - held), month(full)
        expected |= {(start, str(m)): (gone[m], came[m], after[m]) for m in gone | came}
        held = full
    files = {r.partition: r.part for r in table.latest()}
    report = refresh_by_month(table, raw)  # goes on with the month that is left
    assert {(str(r.refresh_month), str(r.revenue_month)): tuple(r)[2:] for r in report.collect()} == expected
    changed = {m for start, m in expected if start == "2023-04-01"}
    assert {r.partition for r in table.latest() if r.part and files.get(r.partition) != r.part} <= changed
    assert Counter(tuple(r) for r in table.read().collect()) == held
    version = table.latest()[0].version
    refresh_by_month(table, raw)
    assert table.latest()[0].version == version and MONTH in table.read().columns


def test_what_no_manifest_names_is_not_read(spark):
    table = mart_table(spark, tempfile.mkdtemp(prefix="refresh-") + "/mart")
    assert table.read().count() == 0
    stopped = spark.createDataFrame([], table.schema)
    stopped.write.parquet(f"{table.path}/parts/part=stopped/{MONTH}=2023-01-01")
    assert table.read().count() == 0 and table.tag() is None


def test_refresh_job_on_the_worked_example(spark):
    feeds = write_feeds(spark, tempfile.mkdtemp(prefix="example-"), EXAMPLE)
    report = jobs.revenue_mart_refresh(spark, feeds).collect()
    assert sum(r.rows_added - r.rows_removed for r in report) == jobs.revenue_mart_rows(spark, feeds).count() == 6


def test_months_that_wait_are_written_in_one_pass(spark, odd):
    feeds = Warehouse(spark, odd)
    raw = {f: settled(feeds.landed(f).where("_loaded_at < '2023-04-01'"), "test") for f in MART_FEEDS}
    table = mart_table(spark, tempfile.mkdtemp(prefix="refresh-") + "/mart")
    assert refresh_by_month(table, raw).select("refresh_month").distinct().count() > 1
    written = table.versions().where("part IS NOT NULL").selectExpr("substring_index(part, '_', -1) AS pass")
    assert written.distinct().count() == 1
