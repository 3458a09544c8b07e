"""Filling missing measures with an additive model of shrunken group effects.

The model predicts a value as the overall mean plus one effect per grouping
level, fitted in the given order: each level's effect is the mean residual left
by the levels before it, shrunk towards zero by ``shrinkage`` pseudo-rows
(``sum(residual) / (rows + shrinkage)``), so that a group seen once moves the
prediction little.  Coarse levels (year, school, sport) go first and the finest
(the team) last, so a row whose team has no observed value still gets the effects
of its year, school and sport.

Every level is one ``groupBy`` with partial aggregation before the shuffle; an
effect table is joined back by broadcast when a count proves it small and by a
shuffle join on the level's key otherwise.  Between levels, residuals are summed
over the keys that later levels still need (after the years, one row per team
remains) and stored, so the lineage stays one level deep however many levels there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import broadcast_if_small, materialize, stored


@dataclass
class AdditiveEffects:
    """A fitted model: the overall mean and, per level, its key columns and effect table.

    Each effect table has the level's key columns, ``effect`` and ``rows`` (the
    observed rows of that group the fit used).
    """

    mean: float
    levels: list[tuple[list[str], DataFrame]]


def _attach(rows: DataFrame, effects: DataFrame, cols: Sequence[str], i: int) -> DataFrame:
    """Left-join one level's ``effect`` and ``rows`` to ``rows`` as ``_e{i}`` and ``_n{i}``; null keys match."""
    side = broadcast_if_small(
        effects.select(*[F.col(c).alias(f"_k{i}_{c}") for c in cols], F.col("effect").alias(f"_e{i}"), F.col("rows").alias(f"_n{i}"))
    )
    cond = [rows[c].eqNullSafe(F.col(f"_k{i}_{c}")) for c in cols]
    return rows.join(side, cond, "left").drop(*[f"_k{i}_{c}" for c in cols])


def fit_additive_effects(rows: DataFrame, target: str, levels: Sequence[Sequence[str]], shrinkage: float = 1.0) -> AdditiveEffects:
    """Fit the overall mean and one shrunken effect per level to the non-null ``target`` values of ``rows``."""
    key_cols = list(dict.fromkeys(c for level in levels for c in level))
    observed = rows.where(F.col(target).isNotNull())
    mean = observed.agg(F.avg(F.col(target).cast("double"))).first()[0]
    if mean is None:
        raise ValueError(f"no observed {target} values to fit")
    resid = observed.select(*key_cols, (F.col(target).cast("double") - F.lit(mean)).alias("_r"), F.lit(1).cast("bigint").alias("_n"))
    fitted = []
    for i, level in enumerate(levels):
        cols = list(level)
        effects = materialize(
            resid.groupBy(*cols).agg(
                (F.sum("_r") / (F.sum("_n") + F.lit(float(shrinkage)))).alias("effect"),
                F.sum("_n").alias("rows"),
            )
        )
        fitted.append((cols, effects))
        if i < len(levels) - 1:
            needed = list(dict.fromkeys(c for later in levels[i + 1:] for c in later))
            left = _attach(resid, effects, cols, i)
            resid = stored(left.groupBy(*needed).agg(F.sum(F.col("_r") - F.col("_n") * F.col(f"_e{i}")).alias("_r"), F.sum("_n").alias("_n")), "residuals")
    return AdditiveEffects(float(mean), fitted)


def predict_additive(rows: DataFrame, model: AdditiveEffects, name: str = "prediction") -> DataFrame:
    """Add ``name`` (mean plus the effects of the row's groups; an unseen group adds 0) and
    ``{name}_rows``: per level, the observed rows of the row's group in that level (0 when unseen)."""
    out = rows
    total = F.lit(model.mean)
    counts = []
    for i, (cols, effects) in enumerate(model.levels):
        out = _attach(out, effects, cols, i)
        total = total + F.coalesce(F.col(f"_e{i}"), F.lit(0.0))
        counts.append(F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint"))
    dropped = [c for i in range(len(model.levels)) for c in (f"_e{i}", f"_n{i}")]
    return out.withColumns({name: total, f"{name}_rows": F.array(*counts)}).drop(*dropped)


def robust_outliers(rows: DataFrame, value: str, prediction: str, threshold: float = 4.0, accuracy: int = 10_000) -> DataFrame:
    """Rows whose residual ``value - prediction`` is more than ``threshold`` robust deviations from zero.

    The robust deviation is 1.4826 times the median absolute residual (equal to the
    standard deviation for normal residuals, but not moved by the outliers
    themselves), taken from a mergeable quantile sketch in one aggregation; only
    that one number reaches the driver.  Adds ``residual`` and ``robust_z``; a zero
    residual spread flags nothing.  Pass materialised rows: they are read twice.
    """
    resid = rows.withColumn("residual", F.col(value).cast("double") - F.col(prediction))
    median = resid.agg(F.percentile_approx(F.abs("residual"), 0.5, accuracy)).first()[0]
    scale = 1.4826 * median if median else None
    z = F.try_divide(F.col("residual"), F.lit(scale).cast("double"))
    return resid.withColumn("robust_z", z).where(F.abs(F.col("robust_z")) > threshold)
