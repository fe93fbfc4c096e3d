"""Broadcasting a join side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast: at 128 bytes a row, ample for a key
# and a date, it stays under the session's 32 MB limit.  Beyond it the join
# falls back to a shuffle.
MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large.  Use it for sides derived from small
    tables (one row per panel or per series), which are computed twice.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
