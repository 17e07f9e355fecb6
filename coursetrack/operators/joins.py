"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that we are willing to ship to every executor.
BROADCAST_ROW_LIMIT = 2_000_000

# Results of earlier checks, keyed by plan and input files, so a catalog
# table joined by several reports of one job is counted once.
_checked: OrderedDict = OrderedDict()
_MEMO_SIZE = 256


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a stored table (such as a catalog) for broadcast when it has at most ``max_rows`` rows.

    The bound is checked with a ``limit(max_rows + 1).count()``, which stops
    reading as soon as the limit is passed.  Larger inputs are returned
    unmarked, so Spark plans a shuffle join (with AQE skew handling).  A side
    derived by aggregation is computed once more for the check; that pays where
    the other side would otherwise be shuffled on a hot key or with long texts.
    """
    try:
        key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    except Exception:
        key = None
    small = _checked.get(key) if key is not None else None
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _checked[key] = small
            while len(_checked) > _MEMO_SIZE:
                _checked.popitem(last=False)
    return F.broadcast(df) if small else df
