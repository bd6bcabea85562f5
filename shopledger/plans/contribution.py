"""How many orders each marketing channel brings in, crediting every click on the way to an order.

A customer's clicks up to an order are a path through channels. All paths together give the share of
moves from each channel to the next, to an order or to none. Taking a channel out of this chain
shows how many orders would be lost without it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, CLICK, ORDER, NONE = "start", "click", "order", "none"
#: Channels are few; a table with more different texts than this has something else in that column.
MOST_CHANNELS = 2000


def channel_moves(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """(source, target, moves): how often one state followed another on all paths, as structs (kind, channel).

    ``clicks`` is (customer_id, at, click_id, channel), ``orders`` (customer_id, at). Rows without a
    customer or time don't count, nor do orders without a click since the order before. Events are
    paired within a customer's day; the days are linked through the first and last event of each,
    so a very active customer never fills one task.
    """
    event = F.struct("at", "turn", "click_id", "channel")
    click = clicks.select("customer_id", "at", F.lit(0).alias("turn"), "click_id", "channel")
    order = orders.select("customer_id", "at", F.lit(1).alias("turn"))  # after clicks of the same time
    events = click.unionByName(order, allowMissingColumns=True).where("customer_id IS NOT NULL AND at IS NOT NULL").select(
        "customer_id", F.to_date("at").alias("day"), event.alias("event"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("event")
    inside = events.select(F.col("event").alias("a"), F.lead("event").over(in_day).alias("b")).where("b IS NOT NULL")
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = events.groupBy("customer_id", "day").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    between = days.select(F.col("last").alias("a"), F.lead("first").over(by_day).alias("b"))
    opening = days.select(F.lag("last").over(by_day).alias("a"), F.col("first").alias("b")).where("a IS NULL")
    pairs = inside.unionByName(between).unionByName(opening)
    state = lambda e, missing: F.when(F.col(e).isNull(), F.struct(F.lit(missing).alias("kind"), F.lit(None).cast("string").alias("channel"))).otherwise(
        F.struct(F.when(F.col(f"{e}.turn") == 0, CLICK).otherwise(ORDER if e == "b" else START).alias("kind"), F.col(f"{e}.channel").alias("channel")))
    moves = pairs.select(state("a", START).alias("source"), state("b", NONE).alias("target"))
    return moves.where("source.kind = 'click' OR target.kind = 'click'").groupBy("source", "target").agg(F.count("*").alias("moves"))


def channel_contribution(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """(channel, clicks, removal_effect, share) per channel, NULL being one; see ``channel_moves`` for the inputs.

    ``removal_effect`` is the part of orders lost when every move into the channel ends without
    an order; ``share`` divides it by the sum over all channels. Both are NULL when no path leads to an order.
    """
    spark = clicks.sparkSession
    moves = channel_moves(clicks, orders).limit((MOST_CHANNELS + 2) ** 2 + 1).collect()
    channels = sorted({r.source.channel for r in moves if r.source.kind == CLICK}, key=lambda c: (c is not None, c or ""))
    if len(channels) > MOST_CHANNELS:
        raise ValueError(f"more than {MOST_CHANNELS} different channels")
    place = {c: i for i, c in enumerate(channels)}
    among, to_order, first, total = np.zeros((len(channels),) * 2), np.zeros(len(channels)), np.zeros(len(channels)), np.zeros(len(channels))
    for source, target, n in moves:
        if source.kind == START:
            first[place[target.channel]] += n
            continue
        total[place[source.channel]] += n
        if target.kind == CLICK:
            among[place[source.channel], place[target.channel]] += n
        elif target.kind == ORDER:
            to_order[place[source.channel]] += n
    rows = []
    if channels:
        visits = np.linalg.inv(np.eye(len(channels)) - among / total[:, None])  # expected visits from each channel to each
        reach = visits @ (to_order / total)
        start = first / first.sum()
        overall = float(start @ reach)
        # a path meets a channel with the chance visits from start / visits from itself, and is then lost
        lost = (start @ visits) / np.diag(visits) * reach
        effect = lost / overall if overall > 0 else None
        rows = [(c, int(total[i]), None if effect is None else float(effect[i]),
                 None if effect is None else float(effect[i] / effect.sum())) for i, c in enumerate(channels)]
    return spark.createDataFrame(rows, "channel string, clicks bigint, removal_effect double, share double")
