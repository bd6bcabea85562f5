"""A trie of conversations by their opening turns, and what sharing those openings saves.

Every distinct sequence of first turns is a node; conversations that start with it
are its members. Totals over subtrees are rolled up by bands of ``height`` levels:
each node adds its own amounts only to its ancestors within its band. The tops of
the bands form a smaller trie with the same task, solved the same way, and the
completed total of each top then goes to the ancestors in the band above. So no
node is copied more than ``height`` times per step, and a conversation of n turns
takes log(n) steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.skew import lookup_left
from shopledger.session import work_dir

CONV = "conv_id"
HEIGHT = 8
BLOCK_BITS = 12  # ids are joined to text in blocks of 4,096 consecutive values
NO_IDS = hashlib.sha256(b"").hexdigest()
AMOUNTS = ("n_leaves", "saved_tokens")


def members(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, node, parent, size, ends) for each conversation and each number of its first turns, from 0.

    A node's name comes from two sums of 60-bit digests, one digest per position
    and turn, so a running sum names every opening in one pass. ``size`` is the length
    of the last turn's text, ``ends`` marks the whole conversation.
    """
    said = F.expr("md5(concat(length(role_), ' ', role_, text_))")
    spoken = turns.where(F.col(CONV).isNotNull()).withColumns({
        "role_": F.expr("coalesce(role, '')"), "text_": F.expr("coalesce(text, '')"),
    }).select(F.col(CONV).cast("long"), F.lit(1).alias("place"), "turn", said.alias("said"),
              F.length("text_").cast("long").alias("size"))
    ids = turns.select(CONV) if conversations is None else conversations.select(CONV).union(turns.select(CONV))
    starts = ids.where(F.col(CONV).isNotNull()).select(F.col(CONV).cast("long")).distinct()
    rows = spoken.unionByName(starts.selectExpr(CONV, "0 AS place", "0L AS size"), allowMissingColumns=True)
    order = Window.partitionBy(CONV).orderBy("place", F.asc_nulls_first("turn"), "said")
    half = "CAST(conv(substring({0}, {1}, 15), 16, 10) AS DECIMAL(20, 0))"
    summed = rows.withColumn("depth", F.row_number().over(order) - 1).withColumn(
        "mark", F.when(F.col("place") == 1, F.expr("md5(concat(depth, ' ', said))"))
    ).withColumns({
        f"sum{i}": F.coalesce(F.sum(F.expr(half.format("mark", i))).over(order), F.lit(0)) for i in (1, 16)
    }).withColumn("node", F.expr("unhex(md5(concat_ws(' ', depth, sum1, sum16)))"))
    return summed.select(CONV, "depth", "node", F.lag("node").over(order).alias("parent"), "size",
                         F.lead("depth").over(order).isNull().alias("ends"))


def subtree_sums(rows: DataFrame, own: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Sum the amounts of ``own`` (node, amounts) over each node's subtree; ``rows`` are members (conv_id, depth, node)."""
    amounts = [c for c in own.columns if c != "node"]
    sums = [F.sum(c).alias(c) for c in amounts]
    above = Window.partitionBy(CONV).orderBy("depth").rowsBetween(-height, 0)
    placed = rows.select("node", "depth", F.collect_list("node").over(above).alias("path"))
    paths = placed.groupBy("node").agg(F.any_value("depth").alias("depth"), F.any_value("path").alias("path"))
    in_band = f"slice(path, -(depth % {height} + 1), depth % {height} + 1)"
    within = paths.join(own, "node").select(F.expr(f"explode({in_band})").alias("node"), *amounts).groupBy("node").agg(*sums)
    tops = rows.where(f"depth % {height} = 0")
    if rows.where(f"depth >= {height}").isEmpty():
        return within
    within = within.checkpoint()
    top_paths = paths.where(f"depth % {height} = 0 AND depth > 0")
    band_tops = tops.withColumn("depth", F.expr(f"int(depth / {height})")).select(CONV, "depth", "node")
    completed = subtree_sums(band_tops, within.join(tops.select("node").distinct(), "node", "left_semi"), height)
    across = top_paths.join(completed, "node").select(F.expr(f"explode(slice(path, 1, {height}))").alias("node"), *amounts)
    return within.unionByName(across).groupBy("node").agg(*sums).checkpoint()


def id_digests(ended: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids in each node, ascending and comma-joined.

    Blocks of ids become text in parallel; a node's blocks are then hashed one
    after another, so memory stays small however many conversations end alike.
    """
    blocks = ended.groupBy("node", F.expr(f"shiftright({CONV}, {BLOCK_BITS})").alias("block")).agg(
        F.expr(f"array_join(array_sort(collect_list({CONV})), ',')").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        names = ["node", "ends_sha256"]
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], names)

    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest member, parent_conv_id that of the parent (NULL at the
    root, the opening without turns); n_convs counts members, n_children direct
    continuations, n_leaves the endings below or at the node. saved_tokens is what
    keeping each shared turn once saves in its subtree, in characters.
    ends_sha256 digests the ids of the conversations that end there.

    Turns follow in order of ``turn``, NULL first; equal ones in order of their
    content's digest. A repeated row is a turn of its own. NULL roles and texts count as
    empty; rows without conv_id are left out. ``conversations`` (conv_id) may add
    conversations without turns. No conversations give no rows.
    """
    if height < 2:
        raise ValueError("a band needs at least two levels")
    work_dir(turns.sparkSession)
    rows = members(turns, conversations).checkpoint()
    nodes = rows.groupBy("node").agg(
        F.min(CONV).alias(CONV), F.any_value("depth").alias("depth"), F.any_value("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.any_value("size").alias("size"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.expr("coalesce(n_children, 0L)")).checkpoint()
    own = nodes.selectExpr("node", "bigint(n_children = 0) AS n_leaves", "(n_convs - 1) * size AS saved_tokens")
    totals = subtree_sums(rows.select(CONV, "depth", "node"), own, height)
    digests = id_digests(rows.where("ends").select("node", CONV))
    parents = nodes.select(F.col("node").alias("parent"), F.col(CONV).alias("parent_conv_id"))
    full = lookup_left(nodes, parents, "parent", "node").join(totals, "node").join(digests, "node", "left")
    return full.select(CONV, F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", *AMOUNTS,
                       F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
