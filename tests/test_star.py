"""The star built from a hand-made mini warehouse: member counts, fan-out, checks and analysis."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.operators import checks
from starload.plans import athletics as A

WIDE_SCHEMA = "school_name string, sport_name string, athletes_2004 int, score_2004 int, athletes_2005 int, score_2005 int"
WIDE = [
    ("Alder", "Football", 80, 920, 82, 930),
    ("Alder", "Women's Golf", 8, 990, None, None),
    ("Birch", "Men's Ice Hockey", 25, 950, 27, 960),
    ("Birch", "Women's Track, Indoor", 30, 980, 32, 970),
    ("Birch", "Mixed Rifle", 6, 975, 7, 985),
    ("Cedar", "Men's Golf", 9, 940, 10, 945),
]
DIRECTORY = [("Alder", "North", "Public"), ("Birch", "North", "Private"), ("Dogwood", "South", "Public")]
LOOKUP = [("Football", "Y"), ("Ice Hockey", "Y"), ("Golf", "N"), ("Track, Indoor", "N"), ("Mixed Rifle", "N")]


def build(spark, directory):
    wide = spark.createDataFrame(WIDE, WIDE_SCHEMA)
    parsed = A.parse_labels(wide)
    from starload.operators.reshape import unpivot_periods

    long = unpivot_periods(parsed, ["school_name", "sport", "gender"], [2004, 2005], A.MEASURES)
    inputs = A.StarInputs(
        long,
        spark.createDataFrame(directory, "school_name string, school_conference string, school_type string"),
        spark.createDataFrame(LOOKUP, "sport string, contact_sport string"),
    )
    return long, A.build_star(inputs)


def test_location_dim_is_stored_without_names(spark):
    _, star = build(spark, DIRECTORY)
    stored = star.tables()["location_dim"]
    assert stored.where(F.col("school_name").isNotNull()).count() == 0
    assert stored.count() == 3


def test_key_checks_find_seeded_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, v string")
    s = checks.key_violation_summary(df, ["k"]).first()
    assert (s["violating_keys"], s["violating_rows"]) == (2, 3)
    child = spark.createDataFrame([(1,), (3,), (None,), (3,)], "k int")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert checks.orphans(child, parent, ["k"]).count() == 2
    assert checks.orphan_counts(child, [("k", parent, "k")]).first()["k"] == 2
    texts = spark.createDataFrame([("x" * 101, "Mixed!"), ("ok", "M")], "name string, gender string")
    bad = {(r["column_name"], r["length"]) for r in checks.text_length_violations(texts, {"name": 100, "gender": 5}).collect()}
    assert bad == {("name", 101), ("gender", 6)}
    typed = spark.createDataFrame([("2147483648", "F"), ("12", "FF")], "n string, c string")
    assert {tuple(r["violations"]) for r in checks.type_violations(typed, {"n": "INT", "c": "CHAR(1)"}).collect()} == {("n",), ("c",)}
