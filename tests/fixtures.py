"""Small hand-made feed tables (invented rows, made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shopledger.feeds import FEEDS
from shopledger.sources.raw import feed_schema

LOADED = dt.datetime(2023, 5, 1, 3, 0, 0)

# The worked example: each feed's rows as delivered text, in column order.
EXAMPLE = {
    "orders": [
        "O1,C1,2023-03-01 10:00:00,03-02-2023 09:00:00,COMPLETED,EUR,120,10,10",
        "O1,C1,2023-03-01 10:00:00,03-02-2023 09:00:00,COMPLETED,EUR,120,10,10",
        "O2,,2023-04-05 08:00:00,04-04-2023 08:00:00,shipped,null,55,5,none",
        "O3,C1,2023-04-06 08:00:00,2023-04-07,completed,USD,30,0,0",
        "O4,C2,2023-04-10 08:00:00,04-10-2023 09:00:00,completed,AED,367,0,0",
        "O5,C2,2023-04-11 08:00:00,04-11-2023 09:00:00,completed,USD,20,0,0",
    ],
    "order_items": [
        "I1,O1,SKU1,Mug,2,30,-5",
        "I2,O1,SKU2,Cap,-1,20,",
        "I3,O2,SKU1,Mug,1,50,",
        "I4,O3,SKU1,Mug,1,30,",
        "I5,O4,SKU2,Cap,1,367,",
    ],
    "payments": [
        "PA,O1,1,Stripe,card,failed,120,EUR,2023/03/02 10:00,,declined",
        "PB,O1,2,stripe,card,authorized,120,EUR,2023/03/02 23:50,2023-03-03 00:10:00,",
        "PC,O2,1,adyen,card,failed,55,USD,2023/04/04 09:00,2023-04-04 09:01:00,declined",
        "PD,O2,2,ADYEN,card,captured,55,USD,2023/04/05 09:00,2023-04-05 09:01:00,",
        "PE,O3,1,adyen,card,authorized,30,USD,2023/04/08 09:00,2023-04-08 09:01:00,",
        "PF,O4,1,adyen,card,authorized,367,AED,2023/04/10 10:00,2023-04-10 10:01:00,",
        "PG,O5,1,adyen,card,authorized,20,USD,2023/04/11 10:00,2023-04-11 10:01:00,",
    ],
    "refunds": [
        "R1,PB,O1,30,USD,fraud,10-03-2023 12:00",
        "R2,,O2,60,USD,duplicate,06-04-2023 12:00",
    ],
    "customers": [
        "C1,c1@example.com,First Name,DE,2023-01-01 00:00:00,02/01/2023 00:00,True",
        "C2,,Second Name,AE,2023-01-01 00:00:00,02/01/2023 00:00,False",
    ],
    "fx_rates": [
        "2023-03-02,USD,EUR,0.8,ecb",
        "2023-03-03,USD,EUR,0.75,ecb",
        "2023-04-10,USD,AED,3.67,ecb",
        "2023-04-10,USD,USD,1.01,ecb",
    ],
    "marketing_clicks": [
        "K1,C1,N1,email,2023-02-28 08:00:00,spring,newsletter,email",
        "K2,,N2,search,2023-04-04 08:00:00,spring,bing,",
    ],
}


def write_feeds(spark: SparkSession, folder: str, feeds: dict[str, list[str]],
                loaded: dt.datetime = LOADED, source: str = "delivery_1.csv") -> str:
    """Write each feed's comma-separated rows as ``<folder>/raw_<feed>.parquet``."""
    for name, feed in FEEDS.items():
        rows = []
        for line in feeds.get(name, []):
            fields = line.split(",")
            assert len(fields) == len(feed.columns), (name, line)
            rows.append((*fields, source, loaded))
        spark.createDataFrame(rows, feed_schema(feed)).coalesce(1).write.parquet(
            f"{folder}/{feed.raw_table}.parquet"
        )
    return folder
