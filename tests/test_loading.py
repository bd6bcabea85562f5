"""Landing laws, the ingest report, upsert semantics and the warehouse build."""

from __future__ import annotations

import csv
import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopledger.feeds import FEEDS
from shopledger.operators.upsert import SourceKeyError, bucketed_table, check_source_keys, merge_upsert, upsert
from shopledger.plans import build
from shopledger.plans.build import QualityGateError, build_warehouse, build_warehouse_from_csv, read_mart
from shopledger.plans.dimension import dimension_as_of, maintain_customer_dimension, snapshot_days
from shopledger import jobs
from shopledger.plans.warehouse import Warehouse
from shopledger.sources.commits import part_path
from shopledger.sources.landing import ingest_feeds, land_feed, read_raw_table
from shopledger.sources.raw import feed_schema, land_rows, read_feed
from tests.fixtures import EXAMPLE, write_feeds


@pytest.fixture(scope="module")
def example(spark):
    return write_feeds(spark, tempfile.mkdtemp(prefix="example-"), EXAMPLE)


def test_landing_loads_each_file_once(spark, odd):
    delivered = read_feed(spark, odd, "refunds")
    files = sorted(r[0] for r in delivered.select("_source_file").distinct().collect())
    first_half = delivered.where(F.col("_source_file").isin(files[: len(files) // 2]))
    path = f"{tempfile.mkdtemp(prefix='raw-')}/refunds"
    r1 = land_feed(spark, first_half, "refunds", path)
    r2 = land_feed(spark, delivered, "refunds", path)
    r3 = land_feed(spark, delivered, "refunds", path)
    total = delivered.count()
    assert r1.table_rows == first_half.count()
    r4 = land_feed(spark, delivered.where(F.col("_source_file") == files[0]).withColumn("_source_file", F.lit("late.csv")), "refunds", path)
    assert r4.reconciled and 0 < r4.rows_new == r4.table_rows - total  # a delivery of new files only
    assert r2.reconciled and r3.reconciled and r3.rows_new == 0
    assert r2.table_rows == total and r3.rows_written == 0 and r3.table_rows == total
    raw = read_raw_table(spark, "refunds", path).where("_source_file != 'late.csv'")
    want = land_rows(delivered, "refunds")
    assert raw.exceptAll(want).count() == 0 and want.exceptAll(raw).count() == 0


def test_landing_reads_each_delivered_row_once(spark):
    # invented refunds in two files, the second of them delivered again with a third
    rows = [(f"R{i}", "P1", "O1", "5", "USD", "late", "10-03-2023 12:00", f"{'abc'[i % 3]}.csv", dt.datetime(2023, 3, 11)) for i in range(30)]
    seen, path = spark.sparkContext.accumulator(0), f"{tempfile.mkdtemp(prefix='raw-')}/refunds"

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    table = spark.createDataFrame(rows, feed_schema(FEEDS["refunds"])).repartition(3)
    for files, read, new in (("ab", 20, 20), ("bc", 20, 10), ("bc", 20, 0)):
        before = seen.value
        delivered = table.where(F.col("_source_file").isin(*[f"{f}.csv" for f in files])).mapInArrow(counted, table.schema)
        result = land_feed(spark, delivered, "refunds", path)
        assert (result.rows_read, result.rows_new, result.rows_written) == (read, new, new) and result.reconciled
        assert seen.value - before == read


def test_ingest_reports_a_broken_feed_and_goes_on(spark, odd):
    delivered = {name: read_feed(spark, odd, name) for name in FEEDS}
    # a feed whose projection fails at load time
    delivered["refunds"] = delivered["refunds"].withColumn(
        "refund_amount", F.raise_error(F.lit("broken delivery"))
    )
    report = {r.feed: r for r in ingest_feeds(spark, delivered, f"{tempfile.mkdtemp(prefix='raw-')}/raw").collect()}
    assert report["refunds"].status == "error" and report["refunds"].table_rows is None
    assert report["orders"].status == "passed" and report["orders"].passed
    assert all(r.all_passed is False for r in report.values())


def test_merge_upsert_updates_only_listed_columns(spark):
    schema = "customer_id string, email string, full_name string, country string, marketing_opt_in boolean"
    target = spark.createDataFrame([("C1", "c1@example.com", "First Name", "DE", True),
                                    ("C2", None, "Second Name", "AE", False)], schema)
    source = spark.createDataFrame([("C1", None, "Renamed", "FR", False),
                                    ("C3", "c3@example.com", "Third", "US", None)], schema)
    got = {tuple(r) for r in merge_upsert(target, source, "customer_id", ["email", "country", "marketing_opt_in"]).collect()}
    assert got == {("C1", None, "First Name", "FR", False), ("C2", None, "Second Name", "AE", False),
                   ("C3", "c3@example.com", "Third", "US", None)}


def test_upsert_source_keys_are_checked(spark):
    df = spark.createDataFrame([("C1",), ("C1",)], "customer_id string")
    with pytest.raises(SourceKeyError):
        check_source_keys(df, "customer_id")
    with pytest.raises(SourceKeyError):
        check_source_keys(spark.createDataFrame([(None,)], "customer_id string"), "customer_id")


def _customer_rows(spark, rows):
    feed = FEEDS["customers"]
    data = [(*r[:-1], "f.csv", r[-1]) for r in rows]
    from shopledger.sources.raw import feed_schema
    return land_rows(spark.createDataFrame(data, feed_schema(feed)), feed)


def test_incremental_dimension_daily_equals_batched_and_reruns_change_nothing(spark):
    d = dt.datetime
    # invented customer versions over four load days
    rows = [
        ("C1", "a@x", "Ann", "DE", "2023-01-01 00:00:00", None, "yes", d(2023, 1, 1, 3)),
        ("C2", None, "Bob", "FR", "2023-01-01 00:00:00", None, "no", d(2023, 1, 1, 4)),
        ("C1", "a2@x", "Ann Changed", "AT", "2023-01-01 00:00:00", None, "off", d(2023, 1, 2, 3)),
        ("C3", "c@x", "Cid", None, "2023-01-01 00:00:00", None, None, d(2023, 1, 3, 3)),
        ("C2", "b@x", "Bob B", "US", "2023-01-01 00:00:00", None, "1", d(2023, 1, 4, 3)),
        ("C2", "b@x", "Bob B", "US", "2023-01-01 00:00:00", None, "1", d(2023, 1, 4, 3)),
    ]
    landed = _customer_rows(spark, rows)
    daily_store = tempfile.mkdtemp(prefix="dim-") + "/store"
    daily = {tuple(r) for r in maintain_customer_dimension(spark, landed, daily_store).collect()}
    days = sorted(r[0] for r in snapshot_days(spark, daily_store).collect())
    assert days == [dt.date(2023, 1, d) for d in (1, 2, 3, 4)]
    step_store = tempfile.mkdtemp(prefix="dim-") + "/store"
    for day in days:  # one run per day gives the snapshots that one job over all days stores
        step = {tuple(r) for r in maintain_customer_dimension(spark, landed, step_store, until=day).collect()}
        assert step == {tuple(r) for r in dimension_as_of(spark, daily_store, day).collect()}
    assert step == daily
    by_id = {r[0]: r for r in daily}
    assert by_id["C1"][2] == "Ann" and by_id["C2"][2] == "Bob"
    rerun = {tuple(r) for r in maintain_customer_dimension(spark, landed, daily_store).collect()}
    assert rerun == daily
    partial_store = tempfile.mkdtemp(prefix="dim-") + "/store"
    maintain_customer_dimension(spark, landed, partial_store, until=dt.date(2023, 1, 2))
    resumed = {tuple(r) for r in maintain_customer_dimension(spark, landed, partial_store).collect()}
    assert resumed == daily


def test_full_name_is_never_updated(spark):
    d = dt.datetime
    rows = [
        ("C1", "a@x", "Ann", "DE", "2023-01-01 00:00:00", None, "yes", d(2023, 1, 1, 3)),
        ("C1", "b@x", "Zed", "FR", "2023-01-01 00:00:00", None, "no", d(2023, 1, 2, 3)),
    ]
    out = maintain_customer_dimension(spark, _customer_rows(spark, rows), tempfile.mkdtemp() + "/s").collect()
    assert len(out) == 1 and out[0].full_name == "Ann"
    final_country = out[0].country
    # the updated columns follow the staged winner (greatest row hash)
    import hashlib
    h = {c: hashlib.md5(f"C1||{e}||{n}||{c}||2023-01-01 00:00:00||||{o}".encode()).hexdigest()
         for e, n, c, o in [("a@x", "Ann", "DE", "yes"), ("b@x", "Zed", "FR", "no")]}
    assert final_country == max(h, key=h.get)


def test_build_blocks_on_failed_checks(spark, example):
    with pytest.raises(QualityGateError):
        build_warehouse(spark, example, tempfile.mkdtemp(prefix="build-"))


def test_build_writes_partitioned_mart_and_reruns_change_nothing(spark):
    clean = dict(EXAMPLE)
    clean["marketing_clicks"] = EXAMPLE["marketing_clicks"][:1]
    feeds = write_feeds(spark, tempfile.mkdtemp(prefix="clean-"), clean)
    out = tempfile.mkdtemp(prefix="build-")
    first = build_warehouse(spark, feeds, out)
    rows1 = sorted(tuple(r) for r in read_mart(spark, first.mart_path).collect())
    assert len(rows1) == 6 and first.checks_failed == 0
    assert read_mart(spark, first.mart_path).inputFiles()[0].count("revenue_month=") == 1
    second = build_warehouse(spark, feeds, out)
    rows2 = sorted(tuple(r) for r in read_mart(spark, second.mart_path).collect())
    assert rows1 == rows2
    assert all("/staged/" in f for feed in FEEDS for f in spark.table(f"stage_{feed}").inputFiles())  # compared once, then stored
    raw_orders = read_raw_table(spark, "orders", f"{out}/raw/orders")
    assert raw_orders.count() == len(clean["orders"])
    from shopledger import jobs
    from shopledger.plans.dimension import DIMENSION_SCHEMA
    dimension = bucketed_table(spark, f"{out}/dimension/customers", DIMENSION_SCHEMA)
    assert dimension.latest()[0].version == 1  # the second build found no changed customer
    assert {tuple(r)[:-1] for r in dimension.read().collect()} == {tuple(r) for r in jobs.customer_dimension(spark, feeds).collect()}


def test_a_half_written_load_is_ignored_and_loaded_again(spark, odd):
    delivered = read_feed(spark, odd, "refunds")
    path = f"{tempfile.mkdtemp(prefix='raw-')}/refunds"
    land_rows(delivered, "refunds").limit(5).write.parquet(part_path(path, "stopped"))
    result = land_feed(spark, delivered, "refunds", path)
    assert result.table_rows == delivered.count() == result.rows_written


def test_a_build_that_stops_while_storing_the_mart_leaves_the_old_one(spark, monkeypatch):
    feeds = write_feeds(spark, tempfile.mkdtemp(prefix="feeds-"), EXAMPLE)
    built = build_warehouse(spark, feeds, tempfile.mkdtemp(prefix="build-"), gate="report")
    before = sorted(map(str, read_mart(spark, built.mart_path).collect()))
    broken = F.when(F.col("order_id") == "O2", F.raise_error(F.lit("stopped"))).otherwise(F.col("product_name"))
    whole = build.mart_plan.revenue_mart
    monkeypatch.setattr(build.mart_plan, "revenue_mart", lambda *a: whole(*a).withColumn("product_name", broken))
    with pytest.raises(Exception, match="stopped"):
        build_warehouse(spark, feeds, built.out_root, gate="report")
    assert sorted(map(str, read_mart(spark, built.mart_path).collect())) == before and len(before) == 6


def test_an_upsert_writes_only_the_buckets_of_changed_keys(spark):
    table = bucketed_table(spark, tempfile.mkdtemp(prefix="dim-") + "/store", spark.range(1).selectExpr("id", "id AS value", "id AS first").schema)
    upsert(table, spark.range(3000).selectExpr("id", "id AS value", "id AS first"), "id", ["value"])
    before = {r.partition: r.part for r in table.latest()}
    changes = spark.range(2995, 3005).selectExpr("id", "if(id = 2995, id, NULL) AS value", "-1L AS first")
    rows = {r.id: (r.value, r.first) for r in upsert(table, changes, "id", ["value"]).collect()}
    after = {r.partition: r.part for r in table.latest()}
    assert 0 < sum(after[p] != before[p] for p in after if p) <= 9 and len(before) == 33
    assert rows == {i: (i if i <= 2995 else None, i if i < 3000 else -1) for i in range(3005)}
    upsert(table, changes, "id", ["value"])
    assert table.latest()[0].version == 2


def test_stored_tables_are_replaced(spark, odd):
    first, again = jobs.orders_enriched(spark, odd), jobs.orders_enriched(spark, odd)
    assert first.count() == again.count() == Warehouse(spark, odd).orders.count()


def test_csv_files_lead_to_the_same_mart_in_one_load_or_two(spark):
    def deliver(folder, names):
        for feed in FEEDS.values():
            rows = read_feed(spark, feeds, feed).toPandas()
            for name, part in rows.groupby("_source_file"):
                if name in names:
                    path = Path(folder, feed.name, name)
                    path.parent.mkdir(parents=True, exist_ok=True)
                    part[list(feed.columns)].to_csv(path, index=False, quoting=csv.QUOTE_ALL)
            Path(folder, feed.name).mkdir(parents=True, exist_ok=True)

    feeds = write_feeds(spark, tempfile.mkdtemp(prefix="feeds-"), EXAMPLE)
    special = 'Caf\u00e9, "large"\r\nsecond line \\'  # made up: every character that CSV treats specially
    items = read_feed(spark, feeds, "order_items").toPandas().replace({"product_name": {"Mug": special}})
    items.loc[::2, "_source_file"] = "day/delivery_2.csv"
    spark.createDataFrame(items, feed_schema(FEEDS["order_items"])).write.mode("overwrite").parquet(f"{feeds}/raw_order_items.parquet")
    files = sorted({r[0] for f in FEEDS for r in read_feed(spark, feeds, f).select("_source_file").collect()})
    want = sorted(map(str, read_mart(spark, build_warehouse(
        spark, feeds, tempfile.mkdtemp(prefix="build-"), gate="report").mart_path).collect()))
    assert any("second line" in row for row in want)
    folder, out = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp(prefix="build-")
    for names in (files[:1], files, files):  # the last delivery repeats the one before
        deliver(folder, names)
        built = build_warehouse_from_csv(spark, folder, out, gate="report")
        assert not built.unreconciled
    assert sorted(map(str, read_mart(spark, built.mart_path).collect())) == want
