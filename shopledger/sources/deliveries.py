"""Load delivered CSV files load by load, each file whole or not at all, past files that are broken.

A load takes the new files of every feed. A file with a record that does not fit its feed adds
nothing, is named in the log and doesn't hold up the others; it can come again under another name.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.feeds import FEEDS, SOURCE_FILE
from shopledger.sources.commits import part_path, write_part
from shopledger.sources.csv import csv_options, text_schema, with_lineage
from shopledger.sources.landing import raw_schema, read_raw_table
from shopledger.sources.raw import land_rows

log = logging.getLogger(__name__)

BROKEN = "_broken"  # the text of a record that doesn't fit
REPORT = "load_month date, feed string, files bigint, delivered_rows bigint, added_rows bigint, status string"


@dataclass(frozen=True)
class FileLoad:
    """Outcome of loading some files of a feed. Records of a file that could not be read at all count as none."""

    delivered: int
    added: int
    broken: tuple[str, ...] = ()

    def __add__(self, other: FileLoad) -> FileLoad:
        return FileLoad(self.delivered + other.delivered, self.added + other.added, self.broken + other.broken)


def file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def loaded_files(spark: SparkSession, feed: str, path: str) -> set[str]:
    """Names of the files that a raw table holds."""
    table = read_raw_table(spark, feed, path)
    return set() if table is None else {r[0] for r in table.select(SOURCE_FILE).distinct().collect()}


def load_files(spark: SparkSession, feed: str, files: Sequence[str], path: str, loaded_at: dt.datetime, quote: str) -> FileLoad:
    """Add the sound ones of ``files`` to the raw table at ``path``, all in one commit.

    The files are read once, into a folder of their own; what is sound there is then committed. When
    one of them cannot be read at all (a wrong header, a damaged archive), they are loaded one by one.
    """
    kind = FEEDS[feed]
    options = csv_options(quote) | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN, "columnPruning": "false"}
    read = spark.read.schema(text_schema(kind).add(BROKEN, "string")).options(**options).csv(list(files))
    held = part_path(path, f"read_{uuid.uuid4().hex}")
    try:
        with_lineage(read, loaded_at).write.parquet(held)
    except Exception as err:
        if len(files) == 1:
            log.error("%s: cannot read %s: %s", feed, files[0], err)
            return FileLoad(0, 0, (file_name(files[0]),))
        parts = [load_files(spark, feed, [f], path, loaded_at, quote) for f in files]
        return sum(parts[1:], parts[0])
    rows = spark.read.schema(with_lineage(read, loaded_at).schema).parquet(held)
    counts = rows.groupBy(SOURCE_FILE).agg(F.count("*"), F.count(BROKEN)).collect()
    broken = tuple(sorted(name for name, _, bad in counts if bad))
    if broken:
        log.error("%s: left out %s, which hold records that do not fit", feed, ", ".join(broken))
    part = uuid.uuid4().hex
    write_part(land_rows(rows.where(~F.col(SOURCE_FILE).isin(*broken)) if broken else rows, kind), path, part)
    added = spark.read.schema(raw_schema(kind)).parquet(part_path(path, part)).count()
    return FileLoad(sum(n for _, n, _ in counts), added, broken)


def load_deliveries(
    spark: SparkSession, loads: Mapping[dt.date, Mapping[str, Sequence[str]]], raw_root: str, quote: str = '"'
) -> DataFrame:
    """Load the files of each month, in order, into ``<raw_root>/<feed>``; one row per month and feed with new files.

    ``loads`` gives the paths by month (its first day) and feed. Files that the table holds already are
    skipped and not counted. ``status`` is 'error' when a file was broken, else 'passed' when the load
    added as many rows as its files hold, else 'failed'. A run that stopped goes on where it was.
    """
    known = {feed: loaded_files(spark, feed, f"{raw_root}/{feed}") for feed in {f for load in loads.values() for f in load}}

    def load(month: dt.date, feed: str, paths: Sequence[str]) -> tuple | None:
        new = [p for p in paths if file_name(p) not in known[feed]]
        if not new:
            return None
        result = load_files(spark, feed, new, f"{raw_root}/{feed}", dt.datetime(month.year, month.month, 1), quote)
        known[feed] |= {file_name(p) for p in new} - set(result.broken)
        status = "error" if result.broken else "passed" if result.delivered == result.added else "failed"
        return month, feed, len(new), result.delivered, result.added, status

    def load_feed(feed: str) -> list[tuple | None]:
        return [load(month, feed, loads[month][feed]) for month in sorted(loads) if feed in loads[month]]

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:  # the feeds are independent, so none waits for another's month
        report = [r for rows in pool.map(load_feed, known) for r in rows if r]
    return spark.createDataFrame(sorted(report), REPORT)
