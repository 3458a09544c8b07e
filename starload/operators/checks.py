"""Integrity checks that the warehouse cannot enforce on Parquet tables.

Each check is a job that returns the violations (or their counts), so a load can
run all of them before it writes anything.  They aggregate with partial
aggregation before the shuffle, so a hot key costs one row per task, not one per
occurrence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import broadcast_if_small


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null in any part or carried by more than one row, with their row counts."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(_any_null(keys) | (F.col("rows") > 1))


def key_violation_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``violating_keys`` (distinct bad key values) and ``violating_rows`` (rows carrying them)."""
    bad = key_violations(df, keys)
    return bad.agg(
        F.count(F.lit(1)).cast("bigint").alias("violating_keys"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violating_rows"),
    )


def orphan_counts(child: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per reference ``(child column, parent, parent column)``: child rows whose non-null value is absent from the parent.

    All references are checked in one pass over the child: each parent's distinct
    keys are left-joined with a marker (broadcast when a count proves them small),
    and one aggregation counts the unmatched non-null values.  A null child value
    is a key violation, not an orphan.
    """
    marked = child.select(*[c for c, _, _ in references])
    for i, (col, parent, parent_col) in enumerate(references):
        keys = broadcast_if_small(
            parent.select(F.col(parent_col).alias(f"__ref{i}")).where(F.col(f"__ref{i}").isNotNull()).distinct()
        )
        marked = marked.join(keys, marked[col] == keys[f"__ref{i}"], "left")
    return marked.agg(
        *[
            F.sum(F.when(F.col(c).isNotNull() & F.col(f"__ref{i}").isNull(), 1).otherwise(0)).cast("bigint").alias(c)
            for i, (c, _, _) in enumerate(references)
        ]
    )


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str], parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-null key is absent from the parent (an anti-join)."""
    parent_keys = list(parent_keys or keys)
    right = parent.select(*[F.col(p).alias(f"__p_{k}") for k, p in zip(keys, parent_keys, strict=True)]).distinct()
    cond = reduce(lambda a, b: a & b, [child[k] == right[f"__p_{k}"] for k in keys])
    present = reduce(lambda a, b: a & b, [child[k].isNotNull() for k in keys])
    return child.where(present).join(right, cond, "left_anti")


def text_length_violations(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Distinct ``(column_name, value, length, rows)`` whose length in characters exceeds the column's limit."""
    parts = [
        df.where(F.char_length(c) > n).select(
            F.lit(c).alias("column_name"), F.col(c).alias("value"), F.char_length(c).alias("length")
        )
        for c, n in limits.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).groupBy("column_name", "value", "length").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def rows_over_limit(df: DataFrame, limits: Mapping[str, int]) -> Column:
    """True on a row with any text value longer than its column's limit (nulls never violate)."""
    if not limits:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in limits.items()])


def type_violations(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Rows with a value that does not fit its declared SQL type (``INT``, ``VARCHAR(n)``, ``CHAR(n)``).

    Values are tested with ``try_cast`` for numbers and by length for bounded text;
    the result adds an array ``violations`` naming the failing columns.
    """
    tests = []
    for col, typ in spec.items():
        t = typ.upper()
        if t.startswith(("VARCHAR(", "CHAR(")):
            n = int(t[t.index("(") + 1 : -1])
            bad = F.char_length(F.col(col).cast("string")) > n
        else:
            bad = F.col(col).isNotNull() & F.expr(f"try_cast(`{col}` AS {t})").isNull()
        tests.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(col)))
    return df.withColumn("violations", F.array_compact(F.array(*tests))).where(F.size("violations") > 0)


def reconcile_totals(wide: DataFrame, long: DataFrame, periods: Sequence[int], measures: Mapping[str, str], period_col: str = "year") -> DataFrame:
    """Per period, each measure's total over the wide columns and over the long rows, and whether all match.

    The wide totals are one aggregation over all period columns at once, turned
    into rows afterwards; sums over no non-null value count as 0.
    """
    wide_sums = wide.agg(
        *[
            F.coalesce(F.sum(F.col(f"`{tmpl.format(p)}`")), F.lit(0)).cast("bigint").alias(f"{name}__{p}")
            for p in periods
            for name, tmpl in measures.items()
        ]
    )
    wide_rows = wide_sums.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(p).cast("int").alias(period_col),
                        *[F.col(f"{name}__{p}").alias(f"wide_{name}") for name in measures],
                    )
                    for p in periods
                ]
            )
        )
    )
    long_rows = long.groupBy(period_col).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(f"long_{name}") for name in measures]
    )
    joined = wide_rows.join(long_rows, period_col, "left")
    cols = [F.col(period_col)]
    match = F.lit(True)
    for name in measures:
        lc = F.coalesce(F.col(f"long_{name}"), F.lit(0)).cast("bigint")
        cols += [F.col(f"wide_{name}"), lc.alias(f"long_{name}")]
        match = match & (F.col(f"wide_{name}") == lc)
    return joined.select(*cols, match.alias("matches"))
