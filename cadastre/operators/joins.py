"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when `df` has at most `limit` rows.

    Reads at most limit + 1 rows, so the check stays cheap even when the
    side turns out to be large.
    """
    return df.limit(limit + 1).count() <= limit


def join_small(
    left: DataFrame,
    right: DataFrame,
    on: Column | str | list[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join with `right` broadcast when it is known to be small, else a shuffle join."""
    if small is None:
        small = fits_broadcast(right)
    return left.join(F.broadcast(right) if small else right, on=on, how=how)
