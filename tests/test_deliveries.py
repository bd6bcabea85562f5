"""Monthly loads of CSV files, some of them deliberately broken (made up for the test)."""

from __future__ import annotations

import datetime as dt

from shopledger.sources.deliveries import load_deliveries
from shopledger.sources.landing import read_raw_table

HEADER = "date,base_currency,quote_currency,rate,source\n"
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_broken_files_add_nothing_and_stop_nothing(spark, tmp_path):
    def file(name, text):
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    good = file("a.csv", HEADER + '2024-01-01,USD,EUR,0.9,"e,c\nb"\n2024-01-02,USD,EUR,none,\n')
    short = file("b.csv", HEADER + "2024-01-03,USD,EUR,0.9,ecb\n2024-01-04,USD,EUR,0.9\n")
    other = file("c.csv", "day,rate\n2024-01-03,0.9\n")
    repaired = file("b2.csv", HEADER + "2024-01-03,USD,EUR,0.9,ecb\n2024-01-04,USD,EUR,0.9,ecb\n")
    root = str(tmp_path / "raw")
    loads = {FEB: {"fx_rates": [repaired, good]}, JAN: {"fx_rates": [good, short]}}
    assert [tuple(r) for r in load_deliveries(spark, loads, root).collect()] == [
        (JAN, "fx_rates", 2, 4, 2, "error"), (FEB, "fx_rates", 1, 2, 2, "passed")]
    rows = read_raw_table(spark, "fx_rates", f"{root}/fx_rates").orderBy("date").collect()
    assert [(r.date, r.rate, r.source, r._source_file) for r in rows] == [
        ("2024-01-01", "0.9", "e,c\nb", "a.csv"), ("2024-01-02", None, None, "a.csv"),
        ("2024-01-03", "0.9", "ecb", "b2.csv"), ("2024-01-04", "0.9", "ecb", "b2.csv")]

    late = file("d.csv", HEADER + "2024-01-05,USD,EUR,0.9,ecb\n")
    again = load_deliveries(spark, {FEB: {"fx_rates": [good, other, late]}}, root)
    assert [tuple(r) for r in again.collect()] == [(FEB, "fx_rates", 2, 1, 1, "error")]
    assert read_raw_table(spark, "fx_rates", f"{root}/fx_rates").count() == 5
