"""Means net of groups against a direct least-squares fit."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.operators.net_means import net_means

SCHEMA = "school int, gender string, sport string, score int"


def fitted(rows) -> dict:
    return {(r["gender"], r["sport"]): r for r in net_means(rows, ["gender", "sport"], ["school"], "score").collect()}


@pytest.fixture(scope="module")
def made():
    """Two sets of sports that no school shares, a sport alone in its school, and rows without a score."""
    rng = random.Random(5)
    rows = [(school, gender, sport, rng.randrange(700, 1000)) for school in range(8) for gender in ("M", None) for sport in ("golf", "judo", "chess")
            for _ in range(rng.randrange(3))]
    rows += [(school, "F", sport, rng.randrange(700, 1000)) for school in (20, 21) for sport in ("rowing", "polo")]
    return [*rows, (30, "F", "darts", 800), (30, "F", "darts", 801), (1, "F", "darts", None), (40, "F", "luge", None)]


def test_equals_direct_least_squares(spark, made):
    out = fitted(spark.createDataFrame(made, SCHEMA))
    scored = [r for r in made if r[3] is not None]
    for members in ({(g, s) for g in ("M", None) for s in ("golf", "judo", "chess")}, {("F", "rowing"), ("F", "polo")}, {("F", "darts")}):
        rows, items = [r for r in scored if r[1:3] in members], sorted(members, key=str)
        schools = sorted({r[0] for r in rows})
        design = np.array([[*(r[0] == s for s in schools), *(r[1:3] == i for i in items)] for r in rows], dtype=float)
        score = np.array([r[3] for r in rows], dtype=float)
        effect = np.linalg.lstsq(design, score, rcond=None)[0][len(schools):]
        per_row = design[:, len(schools):] @ effect
        for item, e in zip(items, effect, strict=True):
            assert out[item]["adjusted_score"] == pytest.approx(e + score.mean() - per_row.mean())
            assert out[item]["linked_items"] == len(members)
            assert out[item]["mean_score"] == pytest.approx(np.mean([r[3] for r in rows if r[1:3] == item]))
    assert len(out) == 9 and ("F", "luge") not in out


def test_a_schools_level_has_no_influence(spark, made):
    rows = spark.createDataFrame(made, SCHEMA)
    before, after = fitted(rows), fitted(rows.withColumn("score", F.col("score") - F.when(F.col("school") == 3, 300).otherwise(0)))
    for sport in ("judo", "chess"):
        assert after["M", sport]["adjusted_score"] - after["M", "golf"]["adjusted_score"] == pytest.approx(before["M", sport]["adjusted_score"] - before["M", "golf"]["adjusted_score"])


def test_no_scores(spark):
    assert net_means(spark.createDataFrame([(1, "F", "luge", None)], SCHEMA), ["gender", "sport"], ["school"], "score").collect() == []
