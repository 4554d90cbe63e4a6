"""Size-checked broadcast of side tables.

A side table (dictionary, stop list) is broadcast only after counting it: below
the bound every task gets a copy and the large table is never shuffled for the
join; above it the join stays a shuffle join, which adaptive execution can still
turn into a broadcast or split for skew at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dictionary-like side table is broadcast (a few tens of MB).
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Return the side table with a broadcast hint when it has at most ``max_rows`` rows.

    The second value tells whether the hint was applied. Counting stops early:
    only ``max_rows + 1`` rows are ever read for the check.
    """
    n = side.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(side), True
    return side, False
