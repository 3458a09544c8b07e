"""Connected components of links between documents or fingerprints, inside one task and across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.entities import connected_components
from starload.session import materialize

LINKS_AT_ONCE = 1_000_000
"""Up to so many links, one task finds the components of all of them."""


def join_tops(top: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of the nodes ``a`` and ``b``, pair by pair; ``top`` names the smallest node of each node's tree."""
    while len(a):
        one, other = top[a], top[b]
        apart = one != other
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(top, np.maximum(one, other), np.minimum(one, other))
        while (top != top[top]).any():
            top[:] = top[top]


def _smallest_reachable(links: pa.Table) -> pa.Table:
    """Each node with the smallest one that links lead to."""
    a, b = (links.column(name).to_numpy() for name in ("a", "b"))
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    top = np.arange(len(nodes))
    join_tops(top, ends[: len(a)], ends[len(a) :])
    return pa.table({"node": nodes, "component": nodes[top]})


def linked_components(links: DataFrame) -> DataFrame:
    """``node, component`` of the links ``a, b``, in one step where a count proves them few and in joined rounds beyond that."""
    if links.count() > LINKS_AT_ONCE:
        return connected_components(links, "a", "b")
    return materialize(links.withColumn("step", F.lit(0)).groupBy("step").applyInArrow(_smallest_reachable, "node long, component long"))
