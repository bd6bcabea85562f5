"""Reading delivered CSV files into feed tables and landing them."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

HEADER = "refund_id,payment_id,order_id,refund_amount,currency,reason,refunded_at"
# invented refund rows; the quote in the reason is data
FILE_A = [HEADER, "R1,PB,O1,30,USD,fraud,10-03-2023 12:00", 'R2,,O2,60,USD,"dup",06-04-2023 12:00']
FILE_B = [HEADER, "R3,none,O3,5.5,EUR,null,  01-05-2023 10:00", "R1,PB,O1,30,USD,fraud,10-03-2023 12:00"]


@pytest.fixture()
def deliveries():
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "refunds_a.csv"), "w") as f:
        f.write("\n".join(FILE_A) + "\n")
    with gzip.open(os.path.join(folder, "refunds_b.csv.gz"), "wt") as f:
        f.write("\n".join(FILE_B) + "\n")
    return folder


def test_csv_deliveries_stream_into_the_raw_table_once(spark, deliveries):
    from shopledger.streaming.landing import start_landing

    work = tempfile.mkdtemp(prefix="csv-stream-")
    for _ in range(2):
        start_landing(spark, "refunds", deliveries, f"{work}/raw", f"{work}/ckpt", file_format="csv").awaitTermination()
    raw = spark.read.parquet(f"{work}/raw")
    assert raw.count() == 4
    assert {r._source_file for r in raw.select("_source_file").distinct().collect()} == {"refunds_a.csv", "refunds_b.csv.gz"}
