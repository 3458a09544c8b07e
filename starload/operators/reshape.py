"""Reshaping: unpivot wide yearly measures, stack frames by name, pick columns by position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_periods(
    df: DataFrame,
    ids: Sequence[Column | str],
    periods: Sequence[int],
    measures: Mapping[str, str],
    period_col: str = "year",
) -> DataFrame:
    """One row per input row and period, carrying several measures of that period together.

    ``measures`` maps each output name to a column-name template such as
    ``"score_{}"``.  N input rows and P periods give exactly N x P rows; nulls and
    duplicates are kept and columns not named are dropped.  The unpivot is a single
    ``inline`` over an array of one struct per period: one scan, no shuffle, and
    pipelined with the scan in whole-stage code generation.  Only the named period
    columns are read, so pass the periods and measures that are needed.
    """
    structs = [
        F.struct(
            *[F.col(f"`{tmpl.format(p)}`").alias(name) for name, tmpl in measures.items()],
            F.lit(p).cast("int").alias(period_col),
        )
        for p in periods
    ]
    return df.select(*ids, F.inline(F.array(*structs)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def select_positions(cells: Column, positions: Sequence[int], names: Sequence[str]) -> list[Column]:
    """Pick 0-based positions of an array column as named columns; a missing position gives null."""
    return [F.get(cells, p).alias(n) for p, n in zip(positions, names, strict=True)]
