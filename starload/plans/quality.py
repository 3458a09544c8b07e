"""Label parsing, the unpivot and the data-quality jobs: what loads, what is lost, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import checks
from starload.functions.labels import parse_team_label
from starload.operators.reshape import union_all
from starload.plans import athletics as A
from starload.session import broadcast_if_small, fresh_dir
from starload.sources.warehouse import STAR_KEYS, STAR_REFERENCES


def parse_team_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every main-file row with the gender and sport that the load parses from its label."""
    wide = A.read_source(spark, folder, "team_scores")
    return A.parse_labels(wide).select("school_id", "school_name", "sport_name", "gender", "sport")


def unpivot_team_years(spark: SparkSession, folder: str) -> DataFrame:
    """The wide score file as one row per team and year, both measures together."""
    return A.team_long(spark, folder).select("school_name", "sport", "gender", "num_athletes", "academic_score", "year")


def reconcile_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, measure totals of the wide file against those of the long rows."""
    wide = A.read_source(spark, folder, "team_scores")
    out = checks.reconcile_totals(wide, A.long_rows(wide), A.YEARS, A.MEASURES)
    return out.select(
        "year",
        F.col("wide_num_athletes").alias("wide_athletes"),
        F.col("long_num_athletes").alias("long_athletes"),
        F.col("wide_academic_score").alias("wide_score"),
        F.col("long_academic_score").alias("long_score"),
        "matches",
    )


def score_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: rows, plausible scores, missing scores, impossible scores, missing and zero athlete counts."""
    s, a = F.col("academic_score"), F.col("num_athletes")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return A.team_long(spark, folder).groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count_if(s.isNotNull() & s.between(*A.SCORE_RANGE)).alias("scored"),
        count_if(s.isNull()).alias("missing_score"),
        count_if(s.isNotNull() & ~s.between(*A.SCORE_RANGE)).alias("out_of_range"),
        count_if(a.isNull()).alias("missing_athletes"),
        count_if(a == 0).alias("zero_athletes"),
    )


def star_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per star table, key values that are null or shared by several rows, and the rows carrying them."""
    tables = A.star(spark, folder).tables()
    parts = [
        checks.key_violation_summary(df, STAR_KEYS[name]).select(F.lit(name).alias("table_name"), "violating_keys", "violating_rows")
        for name, df in tables.items()
    ]
    return union_all(parts)


def unmatched_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every long score row that the star's inner joins drop, with the reasons."""
    inputs = A.star_inputs(spark, folder)
    names = broadcast_if_small(
        inputs.directory.select(F.col("school_name").alias("_name")).where(F.col("_name").isNotNull()).distinct().withColumn("_has_school", F.lit(True))
    )
    sports = broadcast_if_small(
        inputs.lookup.select(F.col("sport").alias("_sport")).where(F.col("_sport").isNotNull()).distinct().withColumn("_has_sport", F.lit(True))
    )
    long = inputs.long
    marked = long.join(names, long["school_name"] == names["_name"], "left").join(sports, long["sport"] == sports["_sport"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_has_school").isNull(), F.lit("no_school_match")),
            F.when(F.col("_has_sport").isNull(), F.lit("no_sport_match")),
        )
    )
    return marked.select("school_name", "gender", "sport", "year", reasons.alias("reasons")).where(F.size("reasons") > 0)


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact key column, fact rows whose key is absent from its dimension (0 for a star built in one run)."""
    star = A.star(spark, folder)
    tables = star.tables()
    refs = [(col, tables[dim], col) for col, dim in STAR_REFERENCES]
    counts = checks.orphan_counts(star.fact(), refs)
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(col).alias("key_column"), F.lit(dim).alias("dimension"), F.col(col).alias("orphan_rows"))
                    for col, dim in STAR_REFERENCES
                ]
            )
        )
    )


# Text columns checked against the warehouse types, with their maximum lengths.
SCHEMA_FIT_COLUMNS = {
    "location_dim": {"school_conference": 100},
    "school_dim": {"school_name": 100, "school_conference": 100},
    "sport_dim": {"sport": 100, "gender": 5, "contact_sport": 1},
}


def schema_fit_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension values longer than their warehouse column allows, with the rows carrying each."""
    tables = A.star(spark, folder).tables()
    parts = [
        checks.text_length_violations(tables[t], limits).select(
            F.lit(t).alias("table_name"), "column_name", "value", F.col("length").cast("int"), "rows"
        )
        for t, limits in SCHEMA_FIT_COLUMNS.items()
    ]
    return union_all(parts)


def contact_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sports that the lookup lists more than once or flags with anything other than Y or N."""
    lk = A.read_source(spark, folder, "contact_lookup")
    sport = F.regexp_replace(F.col("Sport"), r"^\s+|\s+$", "")
    flag = F.col("Contact")
    grouped = lk.groupBy(sport.alias("sport")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.array_sort(F.collect_set(flag)).alias("flags"),
        F.sum(F.when(flag.isNull(), 1).otherwise(0)).cast("bigint").alias("null_flags"),
        F.max(F.when(flag.isNull() | ~flag.isin("Y", "N"), 1).otherwise(0)).alias("_odd"),
        F.max(F.when(F.lower(flag) == "y", 1).otherwise(0)).alias("_y"),
        F.max(F.when(F.lower(flag) == "n", 1).otherwise(0)).alias("_n"),
    )
    return grouped.where((F.col("rows") > 1) | (F.col("_odd") == 1)).select(
        "sport", "rows", "flags", "null_flags", ((F.col("_y") == 1) & (F.col("_n") == 1)).alias("conflicting")
    )


def quarantine_reasons(wide: DataFrame) -> F.Column:
    """Sorted reasons why a wide score row cannot load cleanly (empty when it can)."""
    parsed_gender, _ = parse_team_label(F.col("sport_name"))
    score_bad = None
    athletes_bad = None
    for y in A.YEARS:
        s, a = F.col(f"score_{y}"), F.col(f"athletes_{y}")
        sb = F.coalesce(~s.between(*A.SCORE_RANGE), F.lit(False))
        ab = F.coalesce(a < 0, F.lit(False))
        score_bad = sb if score_bad is None else score_bad | sb
        athletes_bad = ab if athletes_bad is None else athletes_bad | ab
    name = F.col("school_name")
    return F.array_compact(
        F.array(
            F.when(athletes_bad, F.lit("athletes_out_of_range")),
            F.when(F.col("sport_name").isNotNull() & ~F.coalesce(parsed_gender.isin("M", "F"), F.lit(False)), F.lit("gender_unknown")),
            F.when(F.col("sport_name").isNull(), F.lit("label_missing")),
            F.when(name.isNull() | (F.regexp_replace(name, r"\s", "") == ""), F.lit("school_missing")),
            F.when(score_bad, F.lit("score_out_of_range")),
        )
    )


def score_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split the wide score file into a clean table and a quarantine table with reasons; returns the quarantine."""
    wide = A.read_source(spark, folder, "team_scores")
    with_reasons = wide.withColumn("reasons", quarantine_reasons(wide))
    out = fresh_dir(spark, "score_row_quarantine")
    with_reasons.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out}/clean")
    with_reasons.where(F.size("reasons") > 0).select("school_id", "school_name", "sport_name", "reasons").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def unparsed_team_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Raw labels of both score tables whose parsed gender is neither M nor F, with their line counts."""
    labels = union_all(
        [A.read_source(spark, folder, t).select("sport_name") for t in ("team_scores", "score_deliveries")]
    ).where(F.col("sport_name").isNotNull())
    counted = labels.groupBy("sport_name").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    gender, sport = parse_team_label(F.col("sport_name"))
    parsed = counted.select("sport_name", gender.alias("gender"), sport.alias("sport"), "lines")
    return parsed.where(~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False)))
