"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(
    small: DataFrame,
    max_rows: int = BROADCAST_ROW_LIMIT,
    upper_bound: DataFrame | None = None,
) -> DataFrame:
    """Mark ``small`` for broadcast when it has at most ``max_rows`` rows.

    ``upper_bound`` may name a cheaper table with at least as many rows (for
    example the raw table that ``small`` filters and deduplicates); its count
    then stands in for ``small``'s. Beyond the limit ``small`` is returned
    unmarked and Spark plans a shuffled join instead.
    """
    probe = small if upper_bound is None else upper_bound
    n = probe.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
