"""Join helpers."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we broadcast by hand. Anything bigger is left to the
# planner, which picks a shuffle join (or broadcasts at run time under
# adaptive execution when the measured size is small).
BROADCAST_MAX_ROWS = 100_000


_checked: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether `df` has at most `max_rows` rows.

    Runs one bounded count (`limit(max_rows + 1)`), so it never scans more than
    `max_rows + 1` rows of a large table; the answer is remembered per
    DataFrame object and limit."""
    answers = _checked.setdefault(df, {})
    if max_rows not in answers:
        answers[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return answers[max_rows]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       base: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast of `df` only after checking it (or the table it is a
    projection of, `base`) is small; otherwise leave the join to the planner."""
    if is_small(base if base is not None else df, max_rows):
        return F.broadcast(df)
    return df
