"""Split each entity's events into sessions separated by idle gaps.

A window over all of an entity's events would put a very active entity in
one task. Instead events are cut into (entity, day) groups: gaps inside a day
come from a window over that day, and the link to earlier days comes from a
per-day summary (first and last time, latest start decided inside the day),
a table bounded by the number of days. One window pass over the summary
gives both whether a day opens a session and the start carried into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_starts(events: DataFrame, entity: str, ts: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start``: the time of the first event of each event's session.

    An event starts a session when it is the entity's first or comes more
    than ``gap_seconds`` after the previous event (exactly the gap continues).
    Events with a NULL time are dropped. Events at the same time always share
    a session.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    in_day = Window.partitionBy(entity, "__day").orderBy(ts)
    prev = F.lag(micros).over(in_day)
    e = (
        events.where(F.col(ts).isNotNull())
        .withColumn("__day", F.to_date(ts))
        .withColumn("__first_of_day", prev.isNull())
        # a start known from the day alone; the day's first event is settled below
        .withColumn("__inner_start", F.when(prev.isNotNull() & (micros - prev > gap), F.col(ts)))
    )

    day_w = Window.partitionBy(entity).orderBy("__day")
    prev_last = F.lag("__last").over(day_w)
    days = (
        e.groupBy(entity, "__day")
        .agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"), F.max("__inner_start").alias("__last_inner"))
        .withColumn("__day_opens", prev_last.isNull() | (
            F.unix_micros(F.col("__first").cast("timestamp")) - F.unix_micros(prev_last.cast("timestamp")) > gap
        ))
        # start of the session still open at the day's end, NULL when it began on an earlier day
        .withColumn("__end_start", F.coalesce("__last_inner", F.when(F.col("__day_opens"), F.col("__first"))))
    )
    days = days.select(
        entity, "__day", "__day_opens",
        F.last("__end_start", ignorenulls=True).over(day_w.rowsBetween(Window.unboundedPreceding, -1))
        .alias("__carried"),
    )

    # a range frame lets events at one time see each other, whichever of
    # them the window sorted first
    so_far = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.when(F.col("__first_of_day"), F.when(F.col("__day_opens"), F.col(ts))).otherwise(F.col("__inner_start"))
    out = e.join(days, [entity, "__day"]).withColumn(
        "session_start", F.coalesce(F.max(starts).over(so_far), F.col("__carried"))
    )
    return out.drop("__day", "__first_of_day", "__inner_start", "__day_opens", "__carried")
