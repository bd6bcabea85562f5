"""Parts of the streams that decide how their work grows."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from shopledger.feeds import MARKETING_CLICKS
from shopledger.streaming import clicks, landing


def test_one_call_settles_the_first_versions_of_many_clicks():
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = pd.DataFrame(
        [("a", late, "9", "x"), ("a", early, "1", "y"), ("a", early, "2", "z"), ("b", late, "0", None)],
        columns=["click_id", "_loaded_at", "_row_hash", "utm_source"]).assign(hour_start=early, identified=True)
    first = clicks._first_versions(rows).set_index("click_id")["utm_source"]
    assert len(first) == 2 and first["a"] == "z" and first["b"] is None


def test_folders_are_listed_by_few_tasks(spark, tmp_path):
    landing.delivery_stream(spark, MARKETING_CLICKS, str(tmp_path))
    assert int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")) <= 16
