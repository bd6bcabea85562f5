"""Tables stored as parts that count only once they are committed.

Spark moves the files of a write job into place one by one, so a stop can
leave some of them behind. Each part is therefore written to a folder of its
own, and a commit, one small file that appears at once, names it afterwards.
Readers open named parts only; what a stopped write left is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PARTS, COMMITS = "parts", "commits"


def committed(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed parts under ``path``, in order of name."""
    try:
        return sorted(r.part for r in spark.read.schema("part string").parquet(f"{path}/{COMMITS}").distinct().collect())
    except AnalysisException:
        return []


def part_path(path: str, part: str) -> str:
    return f"{path}/{PARTS}/{part}"


def write_part(df: DataFrame, path: str, part: str) -> None:
    """Write ``df`` as a new part and commit it."""
    df.write.parquet(part_path(path, part))
    name = df.sparkSession.createDataFrame([(part,)], "part string")
    name.coalesce(1).write.mode("append").parquet(f"{path}/{COMMITS}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the table's new version and return that version; readers see the old one until then."""
    versions = committed(df.sparkSession, path)
    number = int(versions[-1].split("_")[0]) + 1 if versions else 1
    part = f"{number:08d}_{uuid.uuid4().hex[:8]}"
    write_part(df, path, part)
    return df.sparkSession.read.parquet(part_path(path, part))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a table stored with ``replace_table``."""
    return spark.read.parquet(part_path(path, committed(spark, path)[-1]))
