"""Tables whose partitions are replaced one by one, in one step, by a manifest.

New files always go to a new folder. A manifest, one small file that appears at
once, then names the folder that each partition is read from. Until it is there,
readers see the old version whole; a write that stops half way is never
read. Partitions that a write leaves alone keep their files. Each manifest also records
a tag and how many rows its version added and removed, so a series of writes can go on
where it stopped and can be reported on.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"
MANIFEST = "version int, tag string, partition string, part string, rows bigint, removed bigint, added bigint"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for NULL


def label(column: str) -> F.Column:
    """A partition's name: the text of its value."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE))


class PartitionedTable:
    """A table of ``schema`` under ``path``, partitioned by a column of dates or whole numbers."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, column: str):
        self.spark, self.path, self.schema, self.column = spark, path.rstrip("/"), schema, column
        self._latest: list[Row] | None = None

    def versions(self) -> DataFrame:
        """Every version's partitions, and one row without a partition for the version itself."""
        empty = self.spark.createDataFrame([], MANIFEST)
        try:
            return self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifests").select(*empty.columns)
        except AnalysisException:
            return empty

    def latest(self) -> list[Row]:
        """The manifest of the newest version; empty before the first one."""
        if self._latest is None:
            versions = self.versions()
            newest = versions.agg(F.max("version")).first()[0]
            self._latest = versions.where(F.col("version") == newest).collect() if newest else []
        return self._latest

    def tag(self) -> str | None:
        return self.latest()[0].tag if self.latest() else None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """The newest version, or only some partitions of it."""
        folders = [f"{self.path}/parts/{PART}={r.part}/{self.column}={r.partition}" for r in self.latest()
                   if r.part and (partitions is None or r.partition in partitions)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField(PART, T.StringType())])
        stored = self.spark.read.schema(schema).option("basePath", f"{self.path}/parts").parquet(*folders)
        return stored.select(*self.schema.fieldNames())

    def publish(
        self, rows: DataFrame | None, tag: str = "", replaced: Collection[str] | None = None,
        changes: Mapping[str, tuple[int, int]] | None = None,
    ) -> DataFrame:
        """Write ``rows`` in place of the ``replaced`` partitions (default: of the whole table) and return the new version.

        Without ``rows`` only the version and its tag are recorded. ``changes`` gives the rows
        removed and added per written partition, for the record; without it, written rows are counted.
        """
        if rows is None:
            self._record(tag, (), {}, {})
            return self.read()
        part = f"{self._next_version():06d}_{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/parts/{PART}={part}"
        rows.select(*self.schema.fieldNames()).write.partitionBy(self.column).parquet(folder)
        if changes is None:
            stored = self.spark.read.schema(self.schema).parquet(folder)
            sizes = {r.partition: r["count"] for r in stored.groupBy(label(self.column).alias("partition")).count().collect()}
        else:
            sizes = self._sizes(changes)
        self._record(tag, replaced, {p: (part, n) for p, n in sizes.items() if n}, changes or {})
        return self.read()

    def publish_series(
        self, rows: DataFrame, turn: str, series: Mapping[str, Mapping[str, tuple[int, int]]]
    ) -> DataFrame:
        """Write several versions in one pass, publish them one after the other and return the last.

        ``series`` gives, by tag and in order, the rows removed and added per partition that the version
        changes. ``rows`` are all rows of those partitions, with the version's tag in the column ``turn``.
        """
        stamp = uuid.uuid4().hex[:8]
        if any(series.values()):
            named = rows.withColumn(PART, F.concat(turn, F.lit(f"_{stamp}"))).select(*self.schema.fieldNames(), PART)
            named.write.mode("append").partitionBy(PART, self.column).parquet(f"{self.path}/parts")
        for tag, changes in series.items():
            self._record(tag, changes, {p: (f"{tag}_{stamp}", n) for p, n in self._sizes(changes).items() if n}, changes)
        return self.read()

    def _next_version(self) -> int:
        return self.latest()[0].version + 1 if self.latest() else 1

    def _sizes(self, changes: Mapping[str, tuple[int, int]]) -> dict[str, int]:
        """Rows per changed partition in the next version."""
        held = {r.partition: r.rows for r in self.latest()}
        return {p: held.get(p, 0) - removed + added for p, (removed, added) in changes.items()}

    def _record(
        self, tag: str, replaced: Collection[str] | None, written: Mapping[str, tuple[str, int]],
        changes: Mapping[str, tuple[int, int]],
    ) -> None:
        """Make the ``written`` partitions (part and rows) and those not ``replaced`` the table's next version."""
        version = self._next_version()
        kept = {r.partition: (r.part, r.rows) for r in self.latest()
                if r.part and replaced is not None and r.partition not in replaced}
        if kept.keys() & written.keys():
            raise ValueError(f"rows for partitions that are not replaced: {sorted(kept.keys() & written.keys())}")
        entries = kept | dict(written)
        names = [None, *sorted(entries.keys() | changes.keys())]
        manifest = [(version, tag, n, *entries.get(n, (None, 0)), *changes.get(n, (0, 0))) for n in names]
        self.spark.createDataFrame(manifest, MANIFEST).coalesce(1).write.mode("append").partitionBy("version").parquet(
            f"{self.path}/manifests")
        self._latest = [Row(*MANIFEST_FIELDS)(*m) for m in manifest]


MANIFEST_FIELDS = [field.split()[0] for field in MANIFEST.split(", ")]
