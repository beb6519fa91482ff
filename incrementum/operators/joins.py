"""Join helpers that broadcast only what has been measured to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `small` for broadcast when a count proves it has at most `max_rows` rows.

    The side is cached while it is counted, so the count and the join share one
    computation (a lost cached block is simply recomputed). Over the bound it
    is returned unmarked and the planner picks a shuffled join, with adaptive
    skew splitting.
    """
    small = small.cache()
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large table to one that is usually small, broadcasting it only after a size check."""
    on_arg = list(on) if not isinstance(on, Column) else on
    return big.join(bounded_broadcast(small, max_rows), on_arg, how)


def join_on_key(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on key columns where NULL equals NULL (a NULL segment column is a value of its own).

    The right side's key columns are renamed for the condition and dropped
    afterwards, so the result has the left keys once, as a USING join would.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
