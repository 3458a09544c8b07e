"""Delivered lines are moved, chosen and stored as whole lines, so that large tables need little memory and disk."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.operators import incremental
from starload.operators.versions import read_merged
from starload.plans import athletics as A
from starload.plans import clean_star, deliveries, streams


@pytest.fixture
def folder(spark, tmp_path):
    """One team in the main file; it and a new one are delivered three times.  All rows are made up for the test."""
    def lines(rows, schema):
        return spark.createDataFrame([(1, "A", "x", label, "I", *[v for _ in A.YEARS for v in (5, score)], *sent) for label, score, *sent in rows], schema)

    main = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in A.TEAM_SCORES_SCHEMA)
    lines([("Men's Golf", 900)], main).write.parquet(f"{tmp_path}/team_scores.parquet")
    rows = [(label, 910 + k, f"perf_2015010{k}.csv", line, "2015-01-20" if k == 3 else f"2015-01-0{k}")
            for k in (1, 2, 3) for line, label in enumerate(("Men's Golf", "Women's Golf"), 2)]
    sent = lines([*rows, rows[-1]], main + ", file_name string, line_number int, day string")
    sent.withColumn("received_at", F.to_timestamp("day")).drop("day").write.parquet(f"{tmp_path}/score_deliveries.parquet")
    return str(tmp_path)


def first_step(df) -> str:
    """The first exchange or aggregation after the scan of the innermost input."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return [step for step in plan.splitlines() if "Aggregate(" in step or "Exchange" in step][-1]


def test_lines_are_moved_before_any_is_left_out(spark, folder):
    sent = deliveries.sent_lines(spark, folder)
    assert "Exchange" in first_step(deliveries.last_lines(sent))
    assert "Exchange" in first_step(deliveries.distinct_lines(A.read_source(spark, folder, "score_deliveries")))
    assert deliveries.dedupe_delivery_lines(spark, folder).count() == 6


def test_few_lines_are_left_to_choose_from(spark, folder, monkeypatch):
    sent = deliveries.sent_lines(spark, folder)
    assert deliveries.candidate_lines(sent, incremental.first_per_key).count() == 2
    assert deliveries.candidate_lines(sent, incremental.last_per_key).count() == 3  # the last line comes twice
    monkeypatch.setattr(deliveries, "BROADCAST_ROW_LIMIT", 0)
    assert deliveries.candidate_lines(sent, incremental.last_per_key).count() == 7


def test_odd_lines_stay_candidates(spark):
    """Null, negative and repeated line numbers, made up for the test."""
    rows = [(team, day, file, line) for team in ("A", "B", None) for day in (None, 1, 2) for file in ("x", "y")
            for line in (None, -1, -2000, 1023, 1024)]
    lines = spark.createDataFrame([(t, "M", "Golf", d, f, n, k) for k, (t, d, f, n) in enumerate(rows)],
                                  "school_name string, gender string, sport string, received_at int, file_name string, line_number int, score_2004 int")
    for choose in (incremental.first_per_key, incremental.last_per_key):
        few = deliveries.candidate_lines(lines, choose)
        assert few.count() < len(rows)
        want = {tuple(r) for r in choose(lines, A.TEAM_KEY, deliveries.DELIVERY_ORDER).collect()}
        assert {tuple(r) for r in choose(few, A.TEAM_KEY, deliveries.DELIVERY_ORDER).collect()} == want and len(want) == 3


def test_file_profile_counts_lines_and_teams_apart(spark, folder):
    profile = deliveries.delivery_file_profile(spark, folder)
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    counts = {tuple(r) for r in profile.select("lines", "distinct_lines", "repeated_lines", "teams", "null_scores").collect()}
    assert counts == {(2, 2, 0, 2, 0), (3, 2, 1, 2, 0)}


def test_stream_stores_a_row_per_team(spark, folder, tmp_path):
    out = streams.latest_team_year_scores(spark, f"{folder}/score_deliveries.parquet", folder, f"{tmp_path}/state")
    assert read_merged(spark, f"{tmp_path}/state/teams").count() == 2
    assert out.count() == 2 * len(A.YEARS) and {r["academic_score"] for r in out.collect()} == {913}


def test_stream_chooses_the_first_line_once(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "first_per_key", None)
    out = streams.unseen_team_years(spark, f"{folder}/score_deliveries.parquet", A.team_long(spark, folder), f"{tmp_path}/unseen_lines")
    assert {(r["gender"], r["academic_score"]) for r in out.collect()} == {("F", 911)} and out.count() == len(A.YEARS)


def test_stream_moves_only_lines_of_new_teams(spark, folder, tmp_path, monkeypatch):
    moved, real = [], streams.gather_keys
    monkeypatch.setattr(streams, "gather_keys", lambda lines, keys: moved.append(lines.count()) or real(lines, keys))
    out = streams.unseen_team_years(spark, f"{folder}/score_deliveries.parquet", A.team_long(spark, folder), f"{tmp_path}/few_lines")
    assert moved == [4] and out.count() == len(A.YEARS)  # three lines of the new team, of which one comes twice


def test_new_teams_are_those_that_lack_a_year(spark):
    """Made-up teams: stored whole, stored twice, stored without a year, without a name or gender, and unknown."""
    stored = [(n, g, "Golf", y) for n, g in (("A", "M"), (None, "M"), ("B", None)) for y in A.YEARS] + [("C", "M", "Golf", y) for y in A.YEARS[1:] * 2]
    target = spark.createDataFrame([*stored, *stored[:11]], "school_name string, gender string, sport string, year int")
    lines = spark.createDataFrame([(n, g, "Golf", k) for n, g in (("A", "M"), (None, "M"), ("B", None), ("C", "M"), ("D", None), (None, None)) for k in (1, 1)],
                                  "school_name string, gender string, sport string, line_number int")
    assert {tuple(r)[:2] for r in streams.lines_of_new_teams(lines, target).collect()} == {("C", "M"), ("D", None), (None, None)}
    assert streams.lines_of_new_teams(lines, target).count() == 6 and streams.lines_of_new_teams(lines.limit(0), target).isEmpty()


def test_daily_load_reads_one_delivered_line_per_team(spark, folder):
    assert deliveries.first_sent_lines(spark, folder).count() == 2


def test_clean_lines_are_moved_before_the_last_is_chosen(spark, folder):
    directory = spark.createDataFrame([("A", "North", "Public")], "school_name string, school_conference string, school_type string")
    lookup = spark.createDataFrame([("Golf", "N")], "sport string, contact_sport string")
    rows = clean_star.clean_scores(A.read_source(spark, folder, "score_deliveries"), directory, lookup, deliveries.DELIVERY_ORDER).rows
    assert "Exchange" in first_step(rows) and {r["academic_score"] for r in rows.collect()} == {913}
