"""Small relational helpers: renames, threshold filters and strict casts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_and_drop(df: DataFrame, renames: dict[str, str] | None = None,
                    drop: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Rename columns by a mapping (names absent from ``df`` are ignored)
    and drop helper columns."""
    present = {old: new for old, new in (renames or {}).items() if old in df.columns}
    return df.withColumnsRenamed(present).drop(*drop)


def filter_thresholds(df: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Keep rows where every ``column >= value``; a NULL fails its test.
    No thresholds means no change.  The conjunction is one predicate, so it
    is pushed down to the scan where the columns allow."""
    if not thresholds:
        return df
    cond = reduce(lambda a, b: a & b, [F.col(c) >= F.lit(v) for c, v in thresholds.items()])
    return df.where(cond)


def cast_measures(df: DataFrame, keys: tuple[str, ...] | list[str],
                  keep: tuple[str, ...] = ("minutes",)) -> DataFrame:
    """Cast every column except ``keys`` and ``keep`` to double.

    The cast is strict: under ANSI mode a text that is not a number fails
    the job instead of turning into NULL.  Use ``functions.parsing`` for
    lenient parsing of feed text.
    """
    skip = set(keys) | set(keep)
    return df.withColumns({c: F.col(c).cast("double") for c in df.columns if c not in skip})


def top_n(df: DataFrame, metric: str, n: int = 5, tie_breaker: str | None = None) -> DataFrame:
    """The ``n`` rows with the highest ``metric`` (ties by ``tie_breaker``
    ascending).  Planned as a single top-k (``TakeOrderedAndProject``):
    each task keeps its best ``n`` and only those reach the final merge."""
    order = [F.col(metric).desc_nulls_last()]
    if tie_breaker:
        order.append(F.col(tie_breaker).asc())
    return df.orderBy(*order).limit(n)
