"""Reading the text tables and running Python over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ID, TEXT = "doc_id", "text"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = ID, text_col: str = TEXT) -> DataFrame:
    """Only the two columns an operator needs, a NULL text as an empty one."""
    return docs.select(F.col(id_col).alias(ID), F.coalesce(F.col(text_col), F.lit("")).alias(TEXT))


def map_texts(rows: DataFrame, schema: str, work: Callable[[list, list[str]], dict[str, object]]) -> DataFrame:
    """Apply ``work(ids, texts)`` to batches of (doc_id, text); it returns the columns of ``schema``.

    ``work`` is called once per Arrow batch, so it can keep a cache between calls.
    """
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = work(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                yield pa.RecordBatch.from_pydict(found, columns)

    return rows.select(ID, TEXT).mapInArrow(run, schema)


def fold(id_column: str, folds: int) -> Column:
    """A stable fold number of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.expr(f"crc32(cast(cast({id_column} AS string) AS binary)) % {folds}")
