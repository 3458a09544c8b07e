"""Schools over time, from the yearly directory lists: versioned school rows, and scores around conference changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.keys import surrogate_key
from starload.operators.reshape import unpivot_periods
from starload.plans import athletics as A
from starload.plans.clean_star import TEAM, cleaned
from starload.session import broadcast_if_small, fresh_dir, materialize
from starload.sources.load_store import LoadStore

STORED = {
    "school_version_dim": "version_key bigint, school_id bigint, school_conference string, school_type string, valid_from int, valid_to int",
    "academic_score_snapshot_fact": "version_key bigint, gender string, sport string, contact_sport string, year int, num_athletes int, academic_score int",
}


def plain_text(text: Column) -> Column:
    """Lower case, with single spaces; null where nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " ")), F.lit(""))


def yearly_states(archive: DataFrame, **columns: str) -> DataFrame:
    """``school_id, year`` and the named columns, for the years in which all complete rows of a school agree."""
    rows = archive.select("school_id", "year", *(plain_text(F.col(source)).alias(name) for name, source in columns.items())).dropna(subset=list(columns)).distinct()
    state = F.struct(*columns)
    return rows.groupBy("school_id", "year").agg(F.min(state).alias("state"), F.max(state).alias("other")).where("state = other").select("school_id", "year", "state.*")


def state_changes(states: DataFrame, columns: list[str]) -> DataFrame:
    """The years whose state differs from the school's previous one, with that as ``previous``; a school's first year has none."""
    by_year = Window.partitionBy("school_id").orderBy("year")
    state = F.struct(*columns)
    return states.withColumn("previous", F.lag(state).over(by_year)).where(F.col("previous").isNull() | (F.col("previous") != state))


def school_versions(archive: DataFrame) -> DataFrame:
    """One row per unbroken run of a school's conference and type, with its first year and the year before the next run."""
    states = yearly_states(archive, school_conference="primary_conference", school_type="control")
    runs = state_changes(states, ["school_conference", "school_type"]).withColumnRenamed("year", "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy("school_id").orderBy("valid_from"))
    return runs.select(
        surrogate_key("school_version_dim", "school_id", "valid_from").alias("version_key"),
        "school_id", "school_conference", "school_type", "valid_from", (following - 1).alias("valid_to"))


def school_version_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load a star in which each score points at the version of its school that was valid in its year.

    Scores from before a school's first version stay out.  Returns the stored fact
    rows with their version's columns.
    """
    versions = broadcast_if_small(materialize(school_versions(A.read_source(spark, folder, "directory_archive"))))
    scores = cleaned(spark, folder).rows.select(*TEAM, "contact_sport", "year", "num_athletes", "academic_score")
    valid = (scores["school_id"] == versions["school_id"]) & (F.col("year") >= F.col("valid_from")) & (F.col("year") <= F.coalesce("valid_to", "year"))
    store = LoadStore(spark, fresh_dir(spark, "school_version_star"), STORED)
    fact = scores.join(versions, valid).select(*(field.split()[0] for field in STORED["academic_score_snapshot_fact"].split(", ")))
    store.append({"school_version_dim": versions, "academic_score_snapshot_fact": fact})
    stored = store.read("academic_score_snapshot_fact").join(broadcast_if_small(store.read("school_version_dim").drop("load_number")), "version_key")
    return stored.select(*TEAM, "contact_sport", "year", "num_athletes", "academic_score", "school_conference", "school_type", "valid_from", "valid_to")


def scores_around_changes(archive: DataFrame, scores: DataFrame) -> DataFrame:
    """Each change of a school's conference, with the mean of all valid scores since the change before and until the next one."""
    changes = state_changes(yearly_states(archive, to_conference="primary_conference"), ["to_conference"]).where("previous is not null")
    by_year = Window.partitionBy("school_id").orderBy("year")
    changes = changes.select(
        "school_id", F.col("year").alias("switch_year"), F.col("previous.to_conference").alias("from_conference"), "to_conference",
        F.coalesce(F.lag("year").over(by_year), F.lit(A.YEARS[0])).alias("since"), F.coalesce(F.lead("year").over(by_year), F.lit(A.YEARS[-1] + 1)).alias("until"))

    valid = {y: F.when(F.col(f"score_{y}").between(*A.SCORE_RANGE), F.col(f"score_{y}")) for y in A.YEARS}
    sums = scores.groupBy("school_id").agg(*(f(valid[y]).alias(f"{name}_{y}") for y in A.YEARS for name, f in (("total", F.sum), ("scores", F.count))))
    yearly = unpivot_periods(sums, [F.col("school_id").alias("scored_id")], A.YEARS, {"total": "total_{}", "scores": "scores_{}"})

    def mean(inside: Column) -> Column:
        return F.sum(F.when(inside, F.col("total"))) / F.nullif(F.sum(F.when(inside, F.col("scores"))), F.lit(0))

    year, switch = F.col("year"), F.col("switch_year")
    around = changes.join(yearly, (F.col("school_id") == F.col("scored_id")) & (year >= F.col("since")) & (year < F.col("until")), "left")
    means = around.groupBy("school_id", "switch_year", "from_conference", "to_conference").agg(mean(year < switch).alias("mean_before"), mean(year >= switch).alias("mean_after"))
    return means.withColumn("score_change", F.col("mean_after") - F.col("mean_before"))


def conference_switch_score_change(spark: SparkSession, folder: str) -> DataFrame:
    """Did schools score differently after they changed conference?"""
    return scores_around_changes(A.read_source(spark, folder, "directory_archive"), A.read_source(spark, folder, "team_scores"))
