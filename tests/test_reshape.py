"""The unpivot keeps every row and every total; the sample is a small generated wide table."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.operators.checks import reconcile_totals
from starload.operators.reshape import union_all, unpivot_periods

YEARS = list(range(2004, 2015))
MEASURES = {"num_athletes": "{}_ATHLETES", "academic_score": "{}_SCORE"}


def wide_sample(spark):
    """Three teams, made up for the test: team t has 10 * t athletes more each year, and the score 900 + t in every year."""
    rows = [
        (school, sport, gender, *(v for k in range(len(YEARS)) for v in (10 * t * (k + 1), 900 + t)))
        for t, (school, sport, gender) in enumerate([("Alder", "rowing", "F"), ("Birch", "fencing", "M"), ("Birch", "rowing", "F")], 1)
    ]
    cols = ["SCHOOL_NAME", "sport", "gender"] + [f"{y}_{m}" for y in YEARS for m in ("ATHLETES", "SCORE")]
    return spark.createDataFrame(rows, cols)


def test_unpivot_shape_and_totals(spark):
    long = unpivot_periods(wide_sample(spark), [F.col("SCHOOL_NAME").alias("school_name"), "sport", "gender"], YEARS, MEASURES)
    assert long.columns == ["school_name", "sport", "gender", "num_athletes", "academic_score", "year"]
    assert long.count() == 33
    totals = {r["year"]: (r["a"], r["s"]) for r in long.groupBy("year").agg(F.sum("num_athletes").alias("a"), F.sum("academic_score").alias("s")).collect()}
    # 10 + 20 + 30 athletes in the first year, three times that in the third; 901 + 902 + 903 points in each.
    assert totals[2004] == (60, 2706) and totals[2006] == (180, 2706)


def test_unpivot_keeps_null_and_duplicate_rows(spark):
    wide = spark.createDataFrame(
        [("a", None, None, None, None), ("a", None, None, None, None), ("b", 1, 2, 3, None)],
        "name string, a_2004 int, s_2004 int, a_2005 int, s_2005 int",
    )
    long = unpivot_periods(wide, ["name"], [2004, 2005], {"n": "a_{}", "s": "s_{}"})
    assert long.count() == 6
    assert long.where(F.col("n").isNull() & F.col("s").isNull()).count() == 4


def test_reconcile_reports_every_period(spark):
    wide = wide_sample(spark)
    long = unpivot_periods(wide, ["SCHOOL_NAME"], YEARS, MEASURES)
    out = reconcile_totals(wide, long, YEARS, MEASURES).collect()
    assert len(out) == 11 and all(r["matches"] for r in out)
    broken = reconcile_totals(wide, long.where(F.col("year") != 2006), YEARS, MEASURES)
    assert {r["year"] for r in broken.where(~F.col("matches")).collect()} == {2006}


def test_union_all_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "v string, k int")
    c = spark.createDataFrame([(3,)], "k int")
    out = union_all([a, b, c])
    assert sorted((r["k"], r["v"]) for r in out.collect()) == [(1, "x"), (2, "y"), (2, "y"), (3, None)]
