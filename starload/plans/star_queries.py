"""Jobs over the built star: the dimensions, the fact rows and the contact-sport analysis.

Each function takes the session and the folder of the input tables and returns a
lazy DataFrame.  The analysis reads the fact rows with the natural attributes of
the dimension rows they joined, so every breakdown is one aggregation over one
pass of the score rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import analysis
from starload.operators.ranking import top_k_per_group
from starload.plans import athletics as A


def star_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The year dimension: one keyed row per year of the score rows."""
    return A.star(spark, folder).date_dim.select("date_key", "year")


def star_location_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension as stored: one keyed row per distinct directory triple, school name null."""
    return A.star(spark, folder).stored_location_dim().select("location_key", "school_name", "school_conference", "school_type")


def star_school_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The school dimension: scored names with keys, one row per exactly matching directory row."""
    return A.star(spark, folder).school_dim.select("school_key", "school_name", "school_conference", "school_type")


def star_sport_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The sport dimension: gender and sport pairs with keys and the contact flag of each lookup match."""
    return A.star(spark, folder).sport_dim.select("sport_key", "sport", "gender", "contact_sport")


def fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows with the natural attributes of the dimension rows they joined."""
    return A.star(spark, folder).natural_fact()


def star_score_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The academic-score snapshot fact, shown with natural attributes instead of keys."""
    return fact_rows(spark, folder)


def contact_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Do contact-sport teams score lower?  Rows, scored rows, mean and athlete-weighted score per flag."""
    return analysis.score_summary(fact_rows(spark, folder), ["contact_sport"])


def contact_score_by_gender_year(spark: SparkSession, folder: str) -> DataFrame:
    """The contact comparison per gender and year."""
    return analysis.score_summary(fact_rows(spark, folder), ["gender", "year", "contact_sport"])


def contact_score_by_conference(spark: SparkSession, folder: str) -> DataFrame:
    """The contact comparison per conference of the school row."""
    return analysis.score_summary(fact_rows(spark, folder), ["school_conference", "contact_sport"])


def contact_score_by_school_type(spark: SparkSession, folder: str) -> DataFrame:
    """The contact comparison per school type (public, private...) of the school row."""
    return analysis.score_summary(fact_rows(spark, folder), ["school_type", "contact_sport"])


def contact_score_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """The contact comparison per competitive division of the score file's team row.

    The star does not store the division, so the fact rows are built with the
    division carried from the score rows; the rows are exactly the star's fact rows.
    """
    wide = A.read_source(spark, folder, "team_scores")
    long = A.long_rows(wide, ("division",))
    fact = A.build_star(A.star_inputs(spark, folder, long=long), carry=("division",)).fact_rows
    return analysis.score_summary(fact, ["division", "contact_sport"])


def contact_score_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of the contact flag (Y = 1, N = 0) with the score over all fact rows."""
    return analysis.contact_correlation(fact_rows(spark, folder))


def contact_gap_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, mean score of contact (Y) and non-contact (N) rows and the gap between them."""
    return analysis.gap_by(fact_rows(spark, folder), ["year"]).select("year", "mean_y", "mean_n", "gap")


def sport_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per gender, sport and flag: schools, rows, mean, min, max and weighted score."""
    f = fact_rows(spark, folder)
    s = F.col("academic_score")
    return f.groupBy("gender", "sport", "contact_sport").agg(
        F.count_distinct("school_name").cast("bigint").alias("schools"),
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.avg(s).alias("mean_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        analysis.weighted_mean(s, F.col("num_athletes")).alias("weighted_score"),
    )


def top_schools_by_conference(spark: SparkSession, folder: str) -> DataFrame:
    """The three best schools by mean score within each conference (ties may give more)."""
    f = fact_rows(spark, folder).where(F.col("academic_score").isNotNull())
    per_school = f.groupBy("school_conference", "school_name").agg(
        F.avg("academic_score").alias("mean_score"), F.count(F.lit(1)).cast("bigint").alias("scored_rows")
    )
    ranked = top_k_per_group(per_school, ["school_conference"], [F.col("mean_score").desc()], 3, ["school_conference", "school_name"])
    return ranked.select("school_conference", "rank", "school_name", "mean_score", "scored_rows")


def conference_contact_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per conference, teams in contact sports, teams in other sports and the contact share."""
    f = fact_rows(spark, folder)
    teams = f.groupBy("school_conference", "school_name", "gender", "sport").agg(
        F.max(F.coalesce(F.col("contact_sport") == "Y", F.lit(False)).cast("int")).alias("y"),
        F.max(F.coalesce(F.col("contact_sport") == "N", F.lit(False)).cast("int")).alias("n"),
    )
    out = teams.groupBy("school_conference").agg(
        F.sum("y").cast("bigint").alias("contact_teams"), F.sum("n").cast("bigint").alias("other_teams")
    )
    return out.withColumn(
        "contact_share", F.try_divide(F.col("contact_teams").cast("double"), (F.col("contact_teams") + F.col("other_teams")).cast("double"))
    )


def athlete_totals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Athlete totals rolled up from (year, gender, sport) to (year, gender), (year) and the grand total."""
    f = fact_rows(spark, folder)
    out = f.rollup("year", "gender", "sport").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("num_athletes"), F.lit(0)).cast("bigint").alias("athletes"),
    )
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return out.select("year", "gender", "sport", level.alias("level"), "rows", "athletes")


def approx_score_quantiles_by_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of scores per contact flag, from mergeable sketches."""
    return analysis.approx_quartiles(fact_rows(spark, folder), ["contact_sport"])


def _regression_rows(spark: SparkSession, folder: str) -> DataFrame:
    f = fact_rows(spark, folder)
    x = analysis.flag_indicator(F.col("contact_sport"))
    return f.select(x.alias("contact"), "gender", "year", "academic_score").where(
        F.col("contact").isNotNull() & F.col("gender").isNotNull() & F.col("academic_score").isNotNull()
    )


def contact_effect_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares effect of a contact sport on the score, controlling for gender and year."""
    return analysis.categorical_ols(_regression_rows(spark, folder), "academic_score", "contact", ["gender", "year"])


def contact_correlation_permutation_test(spark: SparkSession, folder: str) -> DataFrame:
    """Observed contact-score correlation and the permutation p-value of its absolute size."""
    return analysis.permutation_test(analysis.flag_score_pairs(fact_rows(spark, folder)))


def contact_gap_bootstrap_interval(spark: SparkSession, folder: str) -> DataFrame:
    """A 95% percentile-bootstrap interval for mean score of contact minus non-contact fact rows."""
    return analysis.bootstrap_gap(analysis.flag_score_pairs(fact_rows(spark, folder)))
