"""Join helpers that keep broadcasts behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side (config table, dictionary, labels) is
# shipped to every task instead of shuffling the large side.  The entity
# catalog is the biggest such side; a few million narrow rows stay far below
# executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_count(df: DataFrame, bound: int) -> int:
    """The number of rows of ``df``, or ``bound + 1`` when it has more.

    The count stops after ``bound + 1`` rows and is taken anew each time, since
    files may be rewritten in place.
    """
    return df.limit(bound + 1).count()


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (a bounded count)."""
    return bounded_count(df, max_rows) <= max_rows


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Hint ``df`` for broadcast when it is known to be small; otherwise leave the
    choice to Spark, which shuffles both sides and may still switch to a
    broadcast at run time from measured shuffle sizes (adaptive execution)."""
    return F.broadcast(df) if small else df


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, small: bool | None = None
) -> DataFrame:
    """Hint ``df`` for broadcast only behind a size check.

    ``small`` passes an earlier verdict for the same data (so a job checks a
    lookup table once); when None the rows are counted here.
    """
    if small is None:
        small = fits_broadcast(df, max_rows)
    return broadcast_if(df, small)
