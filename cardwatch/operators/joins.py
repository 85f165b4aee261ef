"""Join helpers: broadcast a side only when its size is known to be bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint ``small`` for broadcast when it has at most ``max_rows`` rows.

    The size is checked with a count (one cheap job over the lookup side) before
    hinting; a side over the limit is returned unhinted, so the planner falls
    back to a shuffle join, where adaptive execution still splits skewed keys.
    """
    limit = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    n = small.limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small
