"""Team-label parsing keeps the load's rule and its quirks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.functions.labels import parse_team_label

# (label, gender, sport): the rule's truth table, odd labels included.
CASES = [
    ("Men's Golf", "M", "Golf"),
    ("Women's Track, Indoor", "F", "Track, Indoor"),
    ("Football", "M", "Football"),
    ("Women's", "M", "Women's"),
    ("Men's", "M", "Men's"),
    ("Polo Polo", "M", "Polo"),
    ("Mixed Rifle", "Mixed", "Rifle"),
    ("Field Hockey", "Field", "Hockey"),
    ("men's Golf", "men's", "Golf"),
    ("Golf ", "Golf", ""),
    ("Football ", "Football", ""),
    (" Golf", "", "Golf"),
    ("Men's  Golf", "M", " Golf"),
    ("Women’s Golf", "Women’s", "Golf"),
    ("", "M", ""),
    (None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "label string")
    gender, sport = parse_team_label(F.col("label"))
    return {r["label"]: (r["gender"], r["sport"]) for r in df.select("label", gender.alias("gender"), sport.alias("sport")).collect()}


@pytest.mark.parametrize("label,gender,sport", CASES)
def test_label(parsed, label, gender, sport):
    assert parsed[label] == (gender, sport)


def _rule(label):
    """The label rule stated plainly in Python, step by step."""
    if label is None:
        return None, None
    head, _, rest = label.partition(" ")
    tail = rest if " " in label else None
    sport = tail if tail is not None else head
    gender = "M" if sport == head else head
    return {"Men's": "M", "Women's": "F"}.get(gender, gender), sport


def test_parse_matches_the_rule_on_generated_labels(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    word = st.one_of(
        st.sampled_from(["Men's", "Women's", "Women’s", "men's", "Golf", "Track,", "Indoor", "", "Polo", "a|b", "x.*"]),
        st.text(alphabet="MWo's ,.|*()[]", max_size=6),
    )
    label = st.one_of(st.none(), st.lists(word, max_size=4).map(" ".join), st.text(alphabet="Men's Wo", max_size=10))

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(label, min_size=1, max_size=60))
    def check(labels):
        df = spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "i int, label string")
        gender, sport = parse_team_label(F.col("label"))
        got = {r["i"]: (r["g"], r["s"]) for r in df.select("i", gender.alias("g"), sport.alias("s")).collect()}
        assert got == {i: _rule(x) for i, x in enumerate(labels)}

    check()
