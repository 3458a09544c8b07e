"""Top-k rows per group that stays spread over many tasks when one group is huge.

A plain ``rank()`` over ``Window.partitionBy(group)`` sorts every row of a group
in one task, so a group holding a third of the rows becomes one long task.  Here
the rows of each group are first split into ``spread`` salted slices (by a hash
of the row's identity columns), ranked within each slice, and only the rows of
rank at most ``k`` in their slice are kept; the final rank runs over those few
survivors.  The result is exact: a row of group rank at most ``k`` has at most
``k - 1`` strictly better rows in the group, hence in its slice, so it survives;
and a row of group rank above ``k`` still has ``k`` strictly better survivors
(the ``k`` best of the rows above it), so its rank among the survivors stays above
``k``.  Ties are kept as ``rank()`` keeps them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPREAD = 64


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    identity: Sequence[str],
    rank_col: str = "rank",
    spread: int = DEFAULT_SPREAD,
) -> DataFrame:
    """Rows of ``df`` whose ``rank()`` within ``group`` by ``order`` is at most ``k``, with that rank."""
    salt = F.pmod(F.xxhash64(*identity), F.lit(spread))
    sliced = df.withColumn("__slice", salt)
    in_slice = F.rank().over(Window.partitionBy(*group, "__slice").orderBy(*order))
    survivors = sliced.withColumn("__r", in_slice).where(F.col("__r") <= k).drop("__r", "__slice")
    ranked = survivors.withColumn(rank_col, F.rank().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
