"""Laws that the jobs must satisfy on the given tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.functions.keys import encode_key
from starload.plans import athletics as A
from starload.plans import deliveries, quality, star_queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_reshape_loses_nothing(spark, folder):
    assert all(r["matches"] for r in quality.reconcile_year_totals(spark, folder).collect())
    wide = A.read_source(spark, folder, "team_scores").count()
    assert quality.unpivot_team_years(spark, folder).count() == 11 * wide


def test_star_references_hold_and_losses_are_explained(spark, folder):
    assert all(r["orphan_rows"] == 0 for r in quality.fact_orphan_keys(spark, folder).collect())
    long = A.team_long(spark, folder)
    dropped = quality.unmatched_score_rows(spark, folder).count()
    directory = A.directory_from_pages(spark, folder).select("school_name").where(F.col("school_name").isNotNull()).distinct()
    lookup = A.contact_lookup(spark, folder).select("sport").where(F.col("sport").isNotNull()).distinct()
    reaching = long.join(directory, "school_name", "left_semi").join(lookup, "sport", "left_semi").count()
    assert dropped + reaching == long.count()


def test_keys_are_unique_across_dimensions_and_stable_across_scales(spark, data_dir, folder):
    star = A.star(spark, folder)
    keys = [
        star.date_dim.select(F.col("date_key").alias("k"), F.lit("d").alias("t")).distinct(),
        star.location_dim.select(F.col("location_key").alias("k"), F.lit("l").alias("t")).distinct(),
        star.school_dim.select(F.col("school_key").alias("k"), F.lit("s").alias("t")).distinct(),
        star.sport_dim.select(F.col("sport_key").alias("k"), F.lit("p").alias("t")).distinct(),
    ]
    union = keys[0].unionByName(keys[1]).unionByName(keys[2]).unionByName(keys[3])
    assert union.select("k").distinct().count() == union.count()
    small = {r["year"]: r["date_key"] for r in A.star(spark, f"{data_dir}/sf0.001").date_dim.collect()}
    large = {r["year"]: r["date_key"] for r in star.date_dim.collect()}
    assert small == large and len(large) == 11


def test_quarantine_partitions_the_input(spark, folder):
    wide = A.read_source(spark, folder, "team_scores")
    reasons = wide.withColumn("r", quality.quarantine_reasons(wide))
    assert reasons.where(F.size("r") > 0).count() == quality.score_row_quarantine(spark, folder).count()
    assert reasons.where(F.size("r") == 0).count() + reasons.where(F.size("r") > 0).count() == wide.count()


def test_stack_keeps_every_row(spark, folder):
    total = sum(A.read_source(spark, folder, t).count() for t in ("team_scores", "score_deliveries"))
    assert deliveries.stack_score_files(spark, folder).count() == total


def test_approximate_counts_within_bounds(spark, folder):
    d = A.read_source(spark, folder, "score_deliveries")
    exact = {
        r["file_date"]: r["n"]
        for r in d.groupBy(A.file_date(F.col("file_name")).alias("file_date"))
        .agg(F.count_distinct(encode_key("school_name", "sport_name")).alias("n"))
        .collect()
    }
    for r in deliveries.approx_distinct_teams_by_day(spark, folder).collect():
        assert abs(r["teams_estimate"] - exact[r["file_date"]]) <= 0.05 * exact[r["file_date"]]


def test_quartiles_within_rank_error_on_the_fact(spark, folder):
    fact = star_queries.fact_rows(spark, folder).where(F.col("academic_score").isNotNull())
    got = {r["contact_sport"]: r for r in star_queries.approx_score_quantiles_by_contact(spark, folder).collect()}
    for flag, row in got.items():
        scores = sorted(r[0] for r in fact.where(F.col("contact_sport").eqNullSafe(F.lit(flag))).select("academic_score").collect())
        n = len(scores)
        assert row["scored_rows"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            rank = -(-int(p * n * 1000) // 1000) if p * n != int(p * n) else int(p * n)
            lo, hi = scores.index(row[col]) + 1, n - scores[::-1].index(row[col])
            assert lo - 0.01 * n <= max(rank, 1) <= hi + 0.01 * n


def test_division_breakdown_adds_up_to_the_summary(spark, folder):
    parts = star_queries.contact_score_by_division(spark, folder).collect()
    whole = {r["contact_sport"]: r for r in star_queries.contact_score_summary(spark, folder).collect()}
    assert len({r["division"] for r in parts}) > 1
    for flag, total in whole.items():
        mine = [r for r in parts if r["contact_sport"] == flag]
        assert sum(r["fact_rows"] for r in mine) == total["fact_rows"]
        scored = sum(r["scored_rows"] for r in mine)
        assert scored == total["scored_rows"]
        if scored:
            mean = sum(r["mean_score"] * r["scored_rows"] for r in mine if r["scored_rows"]) / scored
            assert mean == pytest.approx(total["mean_score"])
