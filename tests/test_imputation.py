"""The additive imputation model against a pandas computation of the same fit, and its held-out accuracy."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starload.operators import imputation
from starload.operators.imputation import fit_additive_effects, predict_additive
from starload.plans import athletics as A

LEVELS = [["year"], ["school"], ["school", "sport"]]


def _pandas_fit(df: pd.DataFrame, levels, shrinkage):
    seen = df[df["y"].notna()].copy()
    mean = seen["y"].mean()
    seen["_r"] = seen["y"] - mean
    tables = []
    for cols in levels:
        g = seen.groupby(cols, dropna=False)["_r"].agg(["sum", "count"]).reset_index()
        g["effect"] = g["sum"] / (g["count"] + shrinkage)
        tables.append((cols, g[[*cols, "effect"]]))
        seen = seen.merge(g[[*cols, "effect"]], on=cols, how="left")
        seen["_r"] = seen["_r"] - seen["effect"]
        seen = seen.drop(columns="effect")
    return mean, tables


def _pandas_predict(df, mean, tables):
    out = df.copy()
    out["prediction"] = mean
    for cols, eff in tables:
        out = out.merge(eff, on=cols, how="left")
        out["prediction"] += out["effect"].fillna(0.0)
        out = out.drop(columns="effect")
    return out


def test_fit_matches_pandas_with_odd_rows(spark):
    rows = [
        (2004, "A", "Golf", 950.0), (2005, "A", "Golf", 970.0), (2006, "A", "Golf", None),
        (2004, "A", "Soccer", 900.0), (2005, "A", "Soccer", 920.0), (2005, "A", "Soccer", 920.0),  # repeated row
        (2004, "B", "Golf", 990.0), (2006, "B", "Golf", 985.0), (2005, "B", "Rowing", None),
        (2004, None, "Golf", 960.0), (2005, None, "Golf", None),  # null school is a group of its own
        (2006, "C", None, 940.0), (2004, "D", "Golf", None),  # D never observed
    ]
    df = spark.createDataFrame(rows, "year int, school string, sport string, y double")
    for shrinkage in (0.0, 2.5):
        model = fit_additive_effects(df, "y", LEVELS, shrinkage)
        got = predict_additive(df.where(F.col("y").isNull()), model).toPandas()
        pdf = pd.DataFrame(rows, columns=["year", "school", "sport", "y"])
        mean, tables = _pandas_fit(pdf, LEVELS, shrinkage)
        want = _pandas_predict(pdf[pdf["y"].isna()], mean, tables)
        assert model.mean == pytest.approx(mean)
        key = ["year", "school", "sport"]
        merged = got.merge(want, on=key, suffixes=("", "_want"), how="outer")
        assert len(merged) == len(want) == 4
        assert merged["prediction"].tolist() == pytest.approx(merged["prediction_want"].tolist())
    unseen = got[got["school"] == "D"].iloc[0]
    assert list(unseen["prediction_rows"]) == [4, 0, 0]


def test_residuals_are_stored_per_remaining_key(spark, monkeypatch):
    kept, real = [], imputation.stored
    monkeypatch.setattr(imputation, "stored", lambda df, name: kept.append(df.count()) or real(df, name))
    rows = [(year, school, "Golf", 900.0 + year) for year in range(10) for school in "AB"]
    fit_additive_effects(spark.createDataFrame(rows, "year int, school string, sport string, y double"), "y", LEVELS)
    assert kept == [2, 2]


def test_outliers_against_brute_force(spark):
    from starload.operators.imputation import robust_outliers

    # Residuals -3..3 around 0, plus two far-off rows and a null value.
    values = [(i, float(r)) for i, r in enumerate([-3, -2, -1, 0, 1, 2, 3, -1, 1, 0, 40, -55])] + [(99, None)]
    df = spark.createDataFrame([(i, v, 0.0) for i, v in values], "id int, v double, p double")
    got = {r["id"]: r["robust_z"] for r in robust_outliers(df, "v", "p", threshold=4.0).collect()}
    res = sorted(abs(v) for _, v in values if v is not None)
    scale = 1.4826 * res[(len(res) - 1) // 2]
    want = {i: v / scale for i, v in values if v is not None and abs(v / scale) > 4.0}
    assert got.keys() == want.keys() == {10, 11}
    assert all(got[i] == pytest.approx(want[i]) for i in want)
    flat = spark.createDataFrame([(1, 5.0, 5.0), (2, 5.0, 5.0)], "id int, v double, p double")
    assert robust_outliers(flat, "v", "p").count() == 0
