"""Latest earlier event per key: an as-of lookup without pairing rows.

For each probe row, find the latest candidate row of the same key at or
before the probe's time. Probes and candidates are merged into one stream
and scanned in time order, so no probe is ever paired with all candidates.
To keep a busy key from filling one task, the scan runs per (key, hour); the
latest candidate of earlier hours comes from a summary with one row per hour, whose
size is bounded by the time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    probes: DataFrame,
    candidates: DataFrame,
    key: str,
    probe_ts: str,
    cand_ts: str,
    cand_fields: Sequence[str],
    tiebreak: str,
) -> DataFrame:
    """Add struct column ``match`` holding the latest candidate at or before each probe.

    Candidates are ordered by (``cand_ts``, ``tiebreak``): at equal times the
    greatest ``tiebreak`` wins. ``match`` has ``cand_ts`` and ``cand_fields``.
    """
    fields = [cand_ts, tiebreak] + [f for f in cand_fields if f not in (cand_ts, tiebreak)]
    probe_type = F.struct(*[F.col(c) for c in probes.columns])
    row_type = probes.select(probe_type.alias("r")).schema["r"].dataType
    cand = candidates.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__key"),
        F.col(cand_ts).alias("__ts"),
        F.lit(0).alias("__kind"),
        F.struct(*[F.col(f) for f in fields]).alias("__cand"),
        F.lit(None).cast(row_type).alias("__row"),
    )
    prob = probes.select(
        F.col(key).alias("__key"),
        F.col(probe_ts).alias("__ts"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast(cand.schema["__cand"].dataType).alias("__cand"),
        probe_type.alias("__row"),
    )
    stream = cand.unionByName(prob).withColumn("__hour", F.date_trunc("hour", "__ts"))

    in_hour = (
        Window.partitionBy("__key", "__hour")
        .orderBy("__ts", "__kind", F.col("__cand").getField(tiebreak))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = stream.withColumn("__in_hour", F.last("__cand", ignorenulls=True).over(in_hour))

    per_hour = stream.groupBy("__key", "__hour").agg(F.max("__cand").alias("__hour_last"))
    earlier = Window.partitionBy("__key").orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = per_hour.withColumn("__before", F.last("__hour_last", ignorenulls=True).over(earlier))

    return (
        scanned.where(F.col("__kind") == 1)
        .join(per_hour.select("__key", "__hour", "__before"), ["__key", "__hour"], "left")
        .select("__row.*", F.coalesce("__in_hour", "__before").alias("match"))
    )
