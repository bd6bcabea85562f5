"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

The table is dealt into blocks, and each block indexes its 64-bit codes under
each of their eight 8-bit segments. A query looks its segments up with 0 bits
flipped, then 1, 2 and so on. After radius r every code within 8r + 7 bits has
been met, because one of its segments differs by at most r bits. The search of a
block ends once the k-th best distance found there lies within that bound, so it
is exact, and the best of all blocks together are exact as well.

Rows with one code are a single entry of the index, however many they are, and
queries are dealt by their id, so copies of a vector gather in no task.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.tables import read_table
from shopledger.session import work_dir

SEGMENTS, WIDTH = 8, 8
BLOCK = 1 << 18  # codes, and queries, that one task holds at most on average
#: For every radius, the segment values with that many bits set.
FLIPS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), r)]) for r in range(WIDTH + 1)]


def sign_code(vector: str) -> Column:
    """A 64-bit code of an array column: the signs of its values, folded by position when there are more than 64.

    NULL values count as zero; a NULL array has the code 0.
    """
    folded = (f"aggregate(filter(sequence(0, size(v) - 1, 64), i -> i + b < size(v)), 0D, "
              f"(s, i) -> s + coalesce(double(v[i + b]), 0D)) > 0")
    one = "aggregate(sequence(0, 63), 0L, (c, b) -> shiftleft(c, 1) | if(%s, 1L, 0L))" % folded
    return F.expr(f"if(size({vector}) > 0, {one.replace('(v', f'({vector}').replace('v[', f'{vector}[')}, 0L)")


class SegmentIndex:
    """Different codes, each with the sorted ids of its rows, found by the value of any segment."""

    def __init__(self, codes: np.ndarray, ids: list[list[int]]):
        self.codes, self.ids = codes, ids
        self.first = np.array([i[0] for i in ids], np.int64)
        self.order, self.starts = [], []
        for s in range(SEGMENTS):
            part = self._part(codes, s)
            order = np.argsort(part, kind="stable")
            self.order.append(order)
            self.starts.append(np.searchsorted(part[order], np.arange((1 << WIDTH) + 1)))

    @staticmethod
    def _part(codes, segment: int):
        return (codes >> np.uint64(WIDTH * segment) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def nearest(self, code: np.uint64, k: int) -> list[tuple[int, int]]:
        """The ``k`` smallest (distance, id), or all when there are fewer."""
        met = np.zeros(len(self.codes), bool)
        own = [int(self._part(code, s)) for s in range(SEGMENTS)]
        for radius, flips in enumerate(FLIPS):
            for part, order, starts in zip(own, self.order, self.starts):
                for value in (part ^ flips).tolist():
                    met[order[starts[value]:starts[value + 1]]] = True
            rows = np.flatnonzero(met)
            if len(rows) < min(k, len(met)):
                continue
            distance = np.bitwise_count(self.codes[rows] ^ code)
            far = np.partition(distance, k - 1)[k - 1] if len(rows) > k else distance.max()
            if far <= SEGMENTS * radius + SEGMENTS - 1 and (len(rows) >= k or met.all()):
                break
        near = distance <= far
        rows, distance = rows[near], distance[near].astype(np.int64)
        best = np.lexsort((self.first[rows], distance))[:k]
        return sorted((d, i) for d, row in zip(distance[best].tolist(), rows[best].tolist()) for i in self.ids[row])[:k]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the k rows of ``codes`` nearest to each query, itself left out.

    Both tables hold (id, code); rows without an id or a code are left out, and
    repeated rows count once. Equal distances rank by id. With fewer than k
    other rows, all of them are returned.
    """
    spark = codes.sparkSession
    work_dir(spark)
    same = Window.partitionBy("code").orderBy("id")
    held = (
        codes.select("id", "code").dropna().distinct()
        .withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)  # more ids of a code can't matter
        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    )
    asked = queries.select("id", "code").dropna().distinct().checkpoint()
    blocks = max(spark.sparkContext.defaultParallelism, held.count() // BLOCK + 1)
    chunks = asked.count() // BLOCK + 1
    left = asked.selectExpr("id", "code", f"pmod(xxhash64(id), {chunks}) AS chunk", f"explode(sequence(0L, {blocks - 1}L)) AS block")
    right = held.selectExpr("code", "ids", f"explode(sequence(0L, {chunks - 1}L)) AS chunk", f"pmod(xxhash64(code), {blocks}) AS block")

    def search(wanted: pa.Table, table: pa.Table) -> pa.Table:
        out = {"query_id": [], "neighbour_id": [], "distance": []}
        if len(wanted) and len(table):
            index = SegmentIndex(table["code"].to_numpy().view(np.uint64), table["ids"].to_pylist())
            by_code, place = np.unique(wanted["code"].to_numpy().view(np.uint64), return_inverse=True)
            near = [index.nearest(code, k + 1) for code in by_code]
            for query, at in zip(wanted["id"].to_pylist(), place.tolist()):
                for distance, found in [pair for pair in near[at] if pair[1] != query][:k]:
                    out["query_id"].append(query)
                    out["neighbour_id"].append(found)
                    out["distance"].append(distance)
        return pa.table(out, pa.schema({"query_id": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.int32()}))

    # a set number of partitions, since codes are too small in bytes for Spark to see the work behind them
    left, right = (side.repartition(blocks, "chunk", "block") for side in (left, right))
    met = left.groupBy("chunk", "block").cogroup(right.groupBy("chunk", "block")).applyInArrow(
        search, "query_id bigint, neighbour_id bigint, distance int")
    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "distance")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings nearest by sign code to every embedding whose id is divisible by 50."""
    work_dir(spark)
    codes = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    codes = codes.checkpoint()
    return nearest_codes(codes, codes.where("id % 50 = 0"))
