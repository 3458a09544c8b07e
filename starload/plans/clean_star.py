"""A star that passes its own checks, loaded from the dirty score files, and analyses of its rows.

Names and labels are compared in normal form, impossible measures become null, and
each team has one row per year.  Lines that cannot load go to a quarantine table
with the reasons.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.keys import surrogate_key
from starload.functions.text import normalize_name
from starload.operators import checks
from starload.operators.incremental import last_per_key, new_records
from starload.operators.net_means import net_means
from starload.operators.reshape import unpivot_periods
from starload.plans import athletics as A
from starload.plans.deliveries import DELIVERY_ORDER
from starload.session import broadcast_if_small, fresh_dir, gather_keys, materialize, stored
from starload.sources.load_store import LoadStore

NAME_LENGTH = 100
TEAM = ["school_id", "gender", "sport"]
LOCATION = ["school_conference", "school_type"]

STORED = {
    "date_dim": "date_key bigint, year int",
    "location_dim": "location_key bigint, school_conference string, school_type string",
    "school_dim": "school_key bigint, school_id bigint, school_name string, school_conference string, school_type string",
    "sport_dim": "sport_key bigint, gender string, sport string, contact_sport string",
    "academic_score_snapshot_fact": "date_key bigint, location_key bigint, school_key bigint, sport_key bigint, num_athletes int, academic_score int",
    "quarantine": "school_id bigint, school_name string, sport_name string, reasons array<string>",
}
"""Tables of the stored star; the first column of a dimension is its key."""
DIMENSIONS = ["date_dim", "location_dim", "school_dim", "sport_dim"]
FACT = "academic_score_snapshot_fact"
FACT_KEY = ["date_key", "school_key", "sport_key"]
TEXT_LIMITS = {"school_name": NAME_LENGTH, "school_conference": 100, "sport": 100, "gender": 5, "contact_sport": 1}


class CleanScores(NamedTuple):
    """Rows that load, one per team and year, and lines that stay out, with ``reasons``.

    Where ``rows`` lacks teams that are stored already, ``locations`` has the conference and type of all schools with loading lines.
    """

    rows: DataFrame
    quarantine: DataFrame
    locations: DataFrame | None = None


def normal(text: Column) -> Column:
    """Normal form of a name or label, in which the curly apostrophe equals the straight one."""
    return normalize_name(F.translate(text, "’", "'"))


def contact_sports(lookup: DataFrame) -> DataFrame:
    """``sport, contact_sport``: each sport of the lookup in normal form, with its flag if all its Y or N flags agree."""
    flag = F.upper("contact_sport")
    flags = F.collect_set(F.when(flag.isin("Y", "N"), flag))
    return lookup.select(normal(F.col("sport")).alias("sport"), "contact_sport").groupBy("sport").agg(
        F.when(F.size(flags) == 1, F.element_at(flags, 1)).alias("contact_sport"))


def known_labels(labels: DataFrame, sports: DataFrame) -> DataFrame:
    """``sport_name, gender, sport, contact_sport`` of the team labels whose sport the lookup has.

    A label that is a sport as a whole has gender M if it is one word, else none.
    Any other label has its gender before the first space and its sport after it.
    """
    label = materialize(labels.select("sport_name").distinct().withColumn("label", normal(F.col("sport_name"))))
    whole = label.join(sports.select(F.col("sport").alias("whole")), F.col("label") == F.col("whole"), "left")
    head, tail = F.substring_index("label", " ", 1), F.regexp_replace("label", "^[^ ]* ?", "")
    split = whole.select(
        "sport_name", F.coalesce("whole", tail).alias("sport"),
        F.when(F.col("whole").isNotNull(), F.when(~F.contains("label", F.lit(" ")), "M"))
        .when(head == "men's", "M").when(head == "women's", "F").alias("gender"))
    return split.join(sports, "sport").select("sport_name", "gender", "sport", "contact_sport")


def listed_schools(names: DataFrame, directory: DataFrame) -> DataFrame:
    """``school_id, school_name, school_conference, school_type`` of the schools that the directory lists under any of their names.

    The row of the directory is a complete one where there is one; otherwise the first in text order.
    """
    def complete_first(*columns: str) -> Column:
        return F.min(F.struct(F.col("school_conference").isNull().alias("a"), F.col("school_type").isNull().alias("b"), *columns)).alias("best")

    listed = directory.withColumn("listed", normal(F.col("school_name"))).groupBy("listed").agg(complete_first("school_conference", "school_type"))
    listed = listed.select("listed", "best.school_conference", "best.school_type")
    named = names.select("school_id", "school_name").distinct().withColumn("name", normal(F.col("school_name")))
    schools = named.join(listed, F.col("name") == F.col("listed")).groupBy("school_id").agg(complete_first("school_name", "school_conference", "school_type"))
    return schools.select("school_id", F.substring("best.school_name", 1, NAME_LENGTH).alias("school_name"), "best.school_conference", "best.school_type")


def _valid_measures(lines: DataFrame) -> DataFrame:
    """Impossible scores and athlete counts as nulls."""
    low, high = A.SCORE_RANGE
    measures = {f"score_{y}": F.col(f"score_{y}").between(low, high) for y in A.YEARS} | {f"athletes_{y}": F.col(f"athletes_{y}") >= 0 for y in A.YEARS}
    return lines.withColumns({name: F.when(valid, F.col(name)) for name, valid in measures.items()})


def _team_keys() -> dict[str, Column]:
    """Keys of a team's school and sport; a school's key depends on its id only."""
    return {"school_key": surrogate_key("school_dim", "school_id"), "sport_key": surrogate_key("sport_dim", "gender", "sport")}


def clean_scores(lines: DataFrame, directory: DataFrame, lookup: DataFrame, latest_by: list[str] | None = None, known: DataFrame | None = None) -> CleanScores:
    """Clean the lines of a wide score file.

    Of repeated team-years the one with the larger score stays, then the one with
    more athletes; with ``latest_by`` the last line by those columns stays instead,
    nulls included.  A team's years are settled before they become rows.

    Teams in ``known`` (``school_key, sport_key``) get no rows.  Their lines, usually
    most of a repeated file, are left out before whole lines are moved.  The join with
    the new teams has no hint, so Spark broadcasts them only below its own limit.
    """
    labels = broadcast_if_small(materialize(known_labels(lines, materialize(contact_sports(lookup)))))
    schools = broadcast_if_small(materialize(listed_schools(lines, directory)))
    matched = (lines.join(labels.withColumnRenamed("sport_name", "known_label"), F.col("sport_name") == F.col("known_label"), "left")
               .join(schools.withColumnsRenamed({"school_id": "listed_id", "school_name": "listed_name"}), F.col("school_id") == F.col("listed_id"), "left"))
    reasons = F.array_compact(F.array(F.when(F.col("sport").isNull(), "sport_unknown"), F.when(F.col("listed_id").isNull(), "school_not_listed")))
    quarantine = matched.select("school_id", "school_name", "sport_name", reasons.alias("reasons")).where(F.size("reasons") > 0)

    about = [*TEAM, "listed_name", "school_conference", "school_type", "contact_sport"]
    measures = [f"{kind}_{y}" for y in A.YEARS for kind in ("score", "athletes")]
    loading = matched.where("sport is not null and listed_id is not null")
    locations = None
    if known is not None:
        listed = materialize(loading.select(*TEAM).distinct())
        locations = schools.join(listed, "school_id", "left_semi").select(*LOCATION).distinct()
        new = stored(new_records(known, listed.withColumns(_team_keys()), ["school_key", "sport_key"]).select(*(F.col(c).alias(f"new_{c}") for c in TEAM)), "new_teams")
        loading = loading.join(new, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in TEAM], "left_semi")
    loading = _valid_measures(loading)
    if latest_by:
        teams = last_per_key(gather_keys(loading.select(*about, *latest_by, *measures), TEAM), about, latest_by)
    else:
        best = [F.max(F.struct(f"score_{y}", f"athletes_{y}")).alias(f"best_{y}") for y in A.YEARS]
        teams = loading.groupBy(*about).agg(*best).select(*about, *(f"best_{y}.{kind}_{y}" for y in A.YEARS for kind in ("score", "athletes")))
    return CleanScores(unpivot_periods(teams, about, A.YEARS, A.MEASURES).withColumnRenamed("listed_name", "school_name"), quarantine, locations)


def cleaned(spark: SparkSession, folder: str) -> CleanScores:
    """The main score file, cleaned."""
    directory = materialize(A.directory_from_pages(spark, folder).select(*A.DIRECTORY_COLUMNS))
    return clean_scores(A.read_source(spark, folder, "team_scores"), directory, A.contact_lookup(spark, folder))


# ------------------------------------------------------------------ loading

def star_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The dimensions and the fact table of clean rows."""
    keyed = rows.withColumns({"date_key": surrogate_key("date_dim", "year"), "location_key": surrogate_key("location_dim", *LOCATION)} | _team_keys())
    return {name: keyed.select(*(field.split()[0] for field in STORED[name].split(", "))) for name in (*DIMENSIONS, FACT)}


def _check(tables: dict[str, DataFrame], stored: dict[str, DataFrame]) -> None:
    """Raise an error if a new row breaks a key, a reference or a column's length."""
    faults = {}
    for name in (*DIMENSIONS, FACT):
        key = FACT_KEY if name == FACT else [tables[name].columns[0]]
        limits = {c: n for c, n in TEXT_LIMITS.items() if c in tables[name].columns}
        faults[f"{name} keys"] = checks.key_violation_summary(tables[name], key).first()["violating_rows"]
        faults[f"{name} lengths"] = tables[name].where(checks.rows_over_limit(tables[name], limits)).count() if limits else 0
    members = [(d, tables[d].select(tables[d].columns[0]).unionByName(stored[d].select(tables[d].columns[0]))) for d in DIMENSIONS]
    faults |= checks.orphan_counts(tables[FACT], [(m.columns[0], m, m.columns[0]) for _, m in members]).first().asDict()
    if found := {check: n for check, n in faults.items() if n}:
        raise ValueError(f"nothing was written, rows that fail: {found}")


def append_clean(store: LoadStore, scores: CleanScores) -> int:
    """Add the members and team-years that the stored star lacks, as one load; stored rows and their keys never change.

    Keys, references and text lengths are checked before anything is written;
    dimensions are written before the fact table.  Returns the load's number.
    """
    built, stored = star_tables(materialize(scores.rows)), {name: store.read(name) for name in (*DIMENSIONS, FACT)}
    if scores.locations is not None:
        others = scores.locations.withColumn("location_key", surrogate_key("location_dim", *LOCATION))
        built["location_dim"] = built["location_dim"].unionByName(others)
    new = {}
    for name, table in built.items():
        key = FACT_KEY if name == FACT else [table.columns[0]]
        members = table if name == FACT else table.dropDuplicates()
        new[name] = materialize(new_records(stored[name], members, key))
    _check(new, stored)
    return store.append(new | {"quarantine": scores.quarantine})


def complete_teams(store: LoadStore) -> DataFrame:
    """``school_key, sport_key`` of the teams that the stored star has in every year: no line of theirs can add a row."""
    years = store.read("date_dim").where(F.col("year").isin(A.YEARS)).select("date_key")
    teams = store.read(FACT).join(F.broadcast(years), "date_key").groupBy("school_key", "sport_key").agg(F.count(F.lit(1)).alias("years"))
    return teams.where(F.col("years") == len(A.YEARS)).drop("years")


def stored_rows(store: LoadStore) -> DataFrame:
    """The stored fact rows with their natural attributes and the ``load_number`` that added them."""
    rows = store.read(FACT)
    for name in ("date_dim", "school_dim", "sport_dim"):
        rows = rows.join(broadcast_if_small(store.read(name).drop("load_number")), STORED[name].split()[0])
    return rows.select("school_id", "school_name", "school_conference", "school_type", "gender", "sport", "contact_sport", "year", "num_athletes", "academic_score", "load_number")


def clean_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned main score file into a new star and return its fact rows with their attributes."""
    store = LoadStore(spark, fresh_dir(spark, "clean_star"), STORED)
    append_clean(store, cleaned(spark, folder))
    return stored_rows(store).drop("load_number")


def star_append_load(spark: SparkSession, folder: str, loads: tuple[str, ...] = ("team_scores", "score_deliveries", "score_deliveries")) -> DataFrame:
    """Load several score files into one star, one after the other; each adds only what the star lacks.

    Returns the stored fact rows with the load that added each.
    """
    store = LoadStore(spark, fresh_dir(spark, "star"), STORED)
    directory = materialize(A.directory_from_pages(spark, folder).select(*A.DIRECTORY_COLUMNS))
    known = None
    for name in loads:
        latest_by = DELIVERY_ORDER if name == "score_deliveries" else None
        append_clean(store, clean_scores(A.read_source(spark, folder, name), directory, A.contact_lookup(spark, folder), latest_by, known))
        known = complete_teams(store)
    return stored_rows(store).select(*TEAM, "year", "num_athletes", "academic_score", "load_number")


# ------------------------------------------------------------------ analysis

def matched_difference(rows: DataFrame) -> DataFrame:
    """Contact teams against other teams of the same school, gender and year.

    ``schools, matches, mean_difference, standard_error``: each school counts once,
    with the mean over its matches, so a school's general level has no influence.
    """
    s = F.col("academic_score")
    means = rows.where("academic_score is not null and gender is not null").groupBy("school_id", "gender", "year").agg(
        *(F.avg(F.when(F.col("contact_sport") == flag, s)).alias(flag) for flag in ("Y", "N")))
    schools = means.where("Y is not null and N is not null").groupBy("school_id").agg(F.count(F.lit(1)).alias("matches"), F.avg(F.col("Y") - F.col("N")).alias("difference"))
    return schools.agg(
        F.count(F.lit(1)).alias("schools"), F.coalesce(F.sum("matches"), F.lit(0)).alias("matches"), F.avg("difference").alias("mean_difference"),
        (F.stddev_samp("difference") / F.sqrt(F.count(F.lit(1)))).alias("standard_error"))


def matched_contact_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Do contact teams score lower than the other teams of their own school, gender and year?"""
    return matched_difference(cleaned(spark, folder).rows)


def flag_sensitivity(rows: DataFrame) -> DataFrame:
    """The matched comparison again for each sport, once with the sport as a contact sport and once as none.

    ``sport, contact_sport``, then ``difference`` and ``matches`` ``_if_contact`` and
    ``_if_not``; every other sport keeps its flag.  Only the groups of a school,
    gender and year that have the sport are compared anew, from sums per sport, so
    the work grows with the rows and not with rows times sports.
    """
    rows = materialize(rows.select("school_id", "gender", "year", "sport", "contact_sport", "academic_score"))
    group, s = ["school_id", "gender", "year"], F.col("academic_score")
    flag = F.coalesce("contact_sport", F.lit("-"))
    parts = rows.where(s.isNotNull() & F.col("gender").isNotNull()).groupBy(*group, "sport", flag.alias("flag")).agg(F.sum(s).alias("total"), F.count(s).alias("n"))
    within = Window.partitionBy(*group)
    sides = {f"{side}_{c}": F.sum(F.when(F.col("flag") == side, F.col(c)).otherwise(0)).over(within) for side in "YN" for c in ("total", "n")}

    def compared(moved_to: str | None) -> Column:
        """``matched`` and ``difference`` of a group after its rows of this sport moved to one side."""
        def side(name: str, c: str) -> Column:
            if moved_to is None:
                return F.col(f"{name}_{c}")
            here = F.when(F.col("flag") == name, F.col(c)).otherwise(0)
            return F.col(f"{name}_{c}") - here + (F.col(c) if moved_to == name else 0)

        matched = (side("Y", "n") > 0) & (side("N", "n") > 0)
        gap = F.try_divide(side("Y", "total"), side("Y", "n")) - F.try_divide(side("N", "total"), side("N", "n"))
        return F.struct(matched.cast("int").alias("matched"), F.when(matched, gap).otherwise(0.0).alias("difference"))

    groups = materialize(parts.withColumns(sides).select(
        *group, "sport", compared(None).alias("now"), compared("Y").alias("if_contact"), compared("N").alias("if_not")))
    schools = groups.groupBy(*group).agg(F.first("now").alias("now")).groupBy("school_id").agg(
        F.sum("now.matched").alias("matches"), F.sum("now.difference").alias("difference"))
    schools = materialize(schools)
    mean = F.when(F.col("matches") > 0, F.col("difference") / F.col("matches")).otherwise(0.0)
    base = schools.agg(F.coalesce(F.sum((F.col("matches") > 0).cast("int")), F.lit(0)), F.coalesce(F.sum("matches"), F.lit(0)), F.coalesce(F.sum(mean), F.lit(0.0))).first()

    cases = ("if_contact", "if_not")
    changes = groups.groupBy("school_id", "sport").agg(*(
        F.sum(F.col(f"{case}.{c}") - F.col(f"now.{c}")).alias(f"{c}_{case}") for case in cases for c in ("matched", "difference"))).join(schools, "school_id")
    sums = []
    for case in cases:
        matches, total = F.col("matches") + F.col(f"matched_{case}"), F.col("difference") + F.col(f"difference_{case}")
        sums += [F.sum((matches > 0).cast("int") - (F.col("matches") > 0).cast("int")).alias(f"schools_{case}"), F.sum(f"matched_{case}").alias(f"matches_{case}"),
                 F.sum(F.when(matches > 0, total / matches).otherwise(0.0) - mean).alias(f"means_{case}")]
    found = rows.select("sport", "contact_sport").distinct().join(changes.groupBy("sport").agg(*sums), "sport", "left").na.fill(0)
    return found.select("sport", "contact_sport", *(column for case in cases for column in (
        F.try_divide(F.lit(base[2]) + F.col(f"means_{case}"), F.lit(base[0]) + F.col(f"schools_{case}")).alias(f"difference_{case}"),
        (F.lit(base[1]) + F.col(f"matches_{case}")).cast("bigint").alias(f"matches_{case}"))))


def contact_flag_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """How far the matched comparison hangs on the contact flag of any single sport."""
    return flag_sensitivity(cleaned(spark, folder).rows)


def sport_scores_net_of_school(spark: SparkSession, folder: str) -> DataFrame:
    """Which sports score low, apart from which schools offer them in which years?"""
    means = net_means(cleaned(spark, folder).rows, ["gender", "sport", "contact_sport"], ["school_id", "year"], "academic_score")
    return means.withColumnRenamed("linked_items", "linked_sports")
