"""Means of items, net of the groups in which they occur.

Each value is explained as an effect of its group plus an effect of its item, by
least squares.  One aggregation over the rows leaves a count and a sum per group and
item; a second takes the group effects out of the normal equations, which leaves one
equation per item.  Only these equations reach the driver, where they are solved:
their number depends on the items, not on rows or groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType


def _linked(shared: np.ndarray) -> np.ndarray:
    """For each item, the first item that it can be compared with over any number of shared groups."""
    label = np.arange(len(shared))
    while True:
        lower = np.where(shared, label, len(shared)).min(axis=1, initial=len(shared))
        if (lower == label).all():
            return label
        label = lower


def net_means(rows: DataFrame, items: Sequence[str], groups: Sequence[str], value: str) -> DataFrame:
    """``items``, ``scored_rows``, ``mean_score``, ``adjusted_score`` and ``linked_items`` per item; rows without a value don't count.

    Items are comparable if a chain of shared groups links them.  Among
    ``linked_items`` such items (itself included) the adjusted means are set off so
    that their mean over all rows equals the plain one.  An item without links keeps
    its plain mean.  Null is an item like any other.  Meant for up to some thousand items.
    """
    cells = rows.where(F.col(value).isNotNull()).groupBy(*groups, *items).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("double")).alias("total"))
    by_group = cells.groupBy(*groups).agg(
        F.collect_list(F.struct(F.struct(*items).alias("item"), "n", "total")).alias("cells"), F.sum("n").alias("rows"), (F.sum("total") / F.sum("n")).alias("mean"))
    pairs = by_group.select("*", F.explode("cells").alias("a")).select("rows", "mean", "a", F.explode("cells").alias("b"))
    sums = pairs.groupBy(F.col("a.item").alias("a"), F.col("b.item").alias("b")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / F.col("rows")).alias("shared"), F.sum("a.n").alias("n"), F.sum("a.total").alias("total"),
        F.sum(F.col("a.total") - F.col("a.n") * F.col("mean")).alias("excess")).collect()

    own = [r for r in sums if r["a"] == r["b"]]
    place = {r["a"]: i for i, r in enumerate(own)}
    n, total, excess = (np.array([r[c] for r in own], dtype=float) for c in ("n", "total", "excess"))
    shared = np.zeros((len(own), len(own)))
    for r in sums:
        shared[place[r["a"]], place[r["b"]]] = r["shared"]
    label = _linked(shared > 0)
    together = label[:, None] == label[None, :]
    # Effects are determined up to a constant per set of linked items; the added block makes each set's effects sum to zero.
    effect = np.linalg.solve(np.diag(n) - shared + together, excess) if own else excess
    adjusted = effect + (together @ (total - n * effect)) / (together @ n)
    found = [(*r["a"], int(r["n"]), r["total"] / r["n"], float(adjusted[i]), int(together[i].sum())) for i, r in enumerate(own)]
    schema = StructType([*(rows.schema[c] for c in items), StructField("scored_rows", LongType()), StructField("mean_score", DoubleType()),
                         StructField("adjusted_score", DoubleType()), StructField("linked_items", IntegerType())])
    return rows.sparkSession.createDataFrame(found, schema)
