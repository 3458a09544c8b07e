"""Jobs over the daily re-deliveries of the score file: profiles, new teams, corrections and versions.

Delivered lines are versions of team-year scores.  A version's order is: every
version of the main file first, then delivered lines by arrival time, file name
and line number.  Repeated landing lines (same file and line) are identical, so
they count once wherever versions are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.keys import encode_key
from starload.operators.incremental import first_per_key, last_per_key, new_records
from starload.operators.reshape import union_all, unpivot_periods
from starload.operators.versions import change_history, latest_versions
from starload.plans import athletics as A
from starload.session import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, broadcast_if_small, broadcast_size, fresh_dir, gather_keys, materialize, stored

DELIVERY_ORDER = ["received_at", "file_name", "line_number"]
LINE_KEY = ["file_name", "line_number"]


def stack_score_files(spark: SparkSession, folder: str) -> DataFrame:
    """The main score file and every delivery stacked by column name, with the source of each row."""
    main = A.read_source(spark, folder, "team_scores").withColumn("source", F.lit("team_scores"))
    sent = A.read_source(spark, folder, "score_deliveries").withColumn("source", F.lit("score_deliveries"))
    cols = ["source", *[f.name for f in A.SCORE_DELIVERIES_SCHEMA.fields]]
    return union_all([main, sent]).select(*cols)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each file line once.  Few lines are repeated, so they are moved together before any is left out."""
    return lines.repartition(*LINE_KEY).dropDuplicates(LINE_KEY)


def dedupe_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file line once, written as a table and read back."""
    lines = distinct_lines(A.read_source(spark, folder, "score_deliveries"))
    out = fresh_dir(spark, "delivery_lines")
    lines.write.parquet(out)
    return spark.read.parquet(out)


def new_team_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines whose (school, label) pair is unknown to the main score file (null equal to null)."""
    teams = A.read_source(spark, folder, "team_scores").select("school_name", "sport_name")
    sent = A.read_source(spark, folder, "score_deliveries").select("file_name", "line_number", "school_id", "school_name", "sport_name")
    return new_records(teams, sent, ["school_name", "sport_name"])


def delivery_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: date, arrival, lines, distinct and repeated lines, distinct teams, null scores.

    Lines and teams are counted apart: counting both kinds at once would keep
    several copies of every row in a task's memory.
    """
    d = A.read_source(spark, folder, "score_deliveries")
    nulls = sum(F.col(f"score_{y}").isNull().cast("int") for y in A.YEARS)
    lines = d.groupBy("file_name", "line_number").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("lines"), F.sum(nulls).alias("null_scores")
    )
    teams = d.select("file_name", "school_name", "sport_name").distinct()
    counted = lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"), F.sum("lines").alias("lines"),
        F.count("line_number").alias("distinct_lines"), F.sum("null_scores").alias("null_scores"),
    ).unionByName(teams.groupBy("file_name").agg(F.count(F.lit(1)).alias("teams")), allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("lines", "distinct_lines", "teams", "null_scores")]
    out = counted.groupBy("file_name").agg(F.min("received_at").alias("received_at"), *sums)
    return out.select(
        "file_name", A.file_date(F.col("file_name")).alias("file_date"), "received_at", "lines", "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"), "teams", "null_scores",
    )


def late_files(deliveries: DataFrame, days: int = 2) -> DataFrame:
    """Files whose arrival date is more than ``days`` calendar days after their business date."""
    per_file = deliveries.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    out = per_file.select(
        "file_name", A.file_date(F.col("file_name")).alias("file_date"), "received_at",
    ).withColumn("days_late", F.datediff(F.to_date("received_at"), F.col("file_date")).cast("int"))
    return out.where(F.col("days_late") > days)


def late_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Score files that arrived more than two days after their business date."""
    return late_files(A.read_source(spark, folder, "score_deliveries"))


def top_resending_schools(spark: SparkSession, folder: str) -> DataFrame:
    """The ten schools with the most delivered lines, with their files and share of all lines."""
    d = A.read_source(spark, folder, "score_deliveries")
    per_school = d.groupBy("school_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.count_distinct("file_name").cast("bigint").alias("files")
    )
    top = per_school.orderBy(F.col("lines").desc(), F.col("school_id").asc()).limit(10)
    return spark.sql(
        """
        SELECT CAST(row_number() OVER (ORDER BY lines DESC, school_id ASC) AS INT) AS rank,
               school_id, lines, files,
               lines / (SELECT count(*) FROM {deliveries}) AS share
        FROM {top}
        """,
        top=top,
        deliveries=d.select("school_id"),
    )


def approx_distinct_teams_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per business day: exact line count and an approximate count of distinct teams (HyperLogLog++)."""
    d = A.read_source(spark, folder, "score_deliveries")
    return d.groupBy(A.file_date(F.col("file_name")).alias("file_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct(encode_key("school_name", "sport_name"), 0.01).cast("double").alias("teams_estimate"),
    )


# ------------------------------------------------------------------ versions

VALUES = [template.format(y) for y in A.YEARS for template in A.MEASURES.values()]


def main_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One line per team of the main file, with each year's highest score (then most athletes, nulls lowest).

    Columns as in :func:`sent_lines`; file, line and arrival are null.
    """
    years = [F.max(F.struct(f"score_{y}", f"athletes_{y}")).alias(f"_{y}") for y in A.YEARS]
    best = A.parse_labels(A.read_source(spark, folder, "team_scores")).groupBy(*A.TEAM_KEY).agg(*years)
    unsent = [F.lit(None).cast(A.SCORE_DELIVERIES_SCHEMA[c].dataType).alias(c) for c in DELIVERY_ORDER]
    return best.select(*A.TEAM_KEY, *unsent, *[F.col(f"_{c[-4:]}.{c}") for c in VALUES])


def sent_lines(spark: SparkSession, folder: str, without: DataFrame | None = None) -> DataFrame:
    """The delivered lines with parsed team, file, line, arrival and the values of all years.

    Lines of the files that ``without`` names (by ``file_name``) are left out.
    """
    lines = A.read_source(spark, folder, "score_deliveries")
    if without is not None:
        lines = lines.join(broadcast_if_small(without.select("file_name")), "file_name", "left_anti")
    return team_lines(lines)


def team_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines with only their parsed team, file, line, arrival and values."""
    return A.parse_labels(lines).select(*A.TEAM_KEY, *DELIVERY_ORDER, *VALUES)


def line_scores(lines: DataFrame) -> DataFrame:
    """One row per line and year: the team-year key, the measures, and the line's file, number and arrival."""
    long = unpivot_periods(lines, [*A.TEAM_KEY, *DELIVERY_ORDER], A.YEARS, A.MEASURES)
    return long.select(*A.TEAM_YEAR_KEY, *A.MEASURES, "file_name", "line_number", "received_at")


def team_versions(spark: SparkSession, folder: str, without: DataFrame | None = None) -> DataFrame:
    """All versions of every team-year: the main file's, then those of each delivered line (see :func:`line_scores`)."""
    return line_scores(main_lines(spark, folder).unionByName(sent_lines(spark, folder, without)))


def latest_scores(versions: DataFrame) -> DataFrame:
    """The last version of every team-year: ``key, num_athletes, academic_score, updated_by``."""
    last = latest_versions(versions, A.TEAM_YEAR_KEY, DELIVERY_ORDER)
    return last.select(*A.TEAM_YEAR_KEY, *A.MEASURES, F.col("file_name").alias("updated_by"))


# Chosen line numbers are listed per file and run of this many lines, as two-byte offsets in the run.
LINE_RUN = 1024


def candidate_lines(lines: DataFrame, choose: Callable[..., DataFrame]) -> DataFrame:
    """The delivered lines that ``choose`` (first or last per key) can take for a team; few others are left.

    Whole lines are wide, and most are not taken.  So the choice is first made over
    the team's MD5, file, line number and arrival only.  The numbers of the chosen
    lines, listed per file, are broadcast to where the lines are read, so the other
    lines are never moved.  All lines are returned when the lists are too large for that.
    """
    number = F.coalesce("line_number", F.lit(-1))
    file, run = F.coalesce("file_name", F.lit("")), F.floor(number / LINE_RUN)
    offset = F.pmod(number, F.lit(LINE_RUN)).cast("smallint")
    short = gather_keys(lines.select(F.unhex(F.md5(encode_key(*A.TEAM_KEY))).alias("_team"), *DELIVERY_ORDER), ["_team"])
    chosen = choose(short, ["_team"], DELIVERY_ORDER).groupBy(file.alias("_file"), run.alias("_run")).agg(F.collect_set(offset).alias("_offsets"))
    chosen = materialize(chosen)
    rows, size = broadcast_size(chosen.drop("_offsets"))
    size += 3 * (chosen.agg(F.sum(F.size("_offsets"))).first()[0] or 0)
    if rows > BROADCAST_ROW_LIMIT or size > BROADCAST_BYTE_LIMIT:
        return lines
    listed = (file == F.col("_file")) & (run == F.col("_run")) & F.array_contains("_offsets", offset)
    return lines.join(F.broadcast(chosen), listed, "left_semi")


def last_lines(lines: DataFrame) -> DataFrame:
    """Each team's last line."""
    return last_per_key(gather_keys(lines, A.TEAM_KEY), A.TEAM_KEY, DELIVERY_ORDER)


def first_sent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's first delivered line, computed once."""
    lines = candidate_lines(sent_lines(spark, folder), first_per_key)
    return stored(first_per_key(gather_keys(lines, A.TEAM_KEY), A.TEAM_KEY, DELIVERY_ORDER), "first_lines")


def updated_scores(lines: DataFrame) -> DataFrame:
    """The scores of lines that are one per team: ``key, num_athletes, academic_score, updated_by``."""
    return line_scores(lines).select(*A.TEAM_YEAR_KEY, *A.MEASURES, F.col("file_name").alias("updated_by"))


def latest_line_scores(lines: DataFrame) -> DataFrame:
    """What :func:`latest_scores` gives for the versions in ``lines``.

    A line holds all years of its team, so each team's last line is chosen before
    the years become rows: one line per team is shuffled and not one row per year.
    """
    return updated_scores(last_lines(lines))


# Versions of one team are windowed in runs of one delivered file and at most
# this many of its lines, so a team resent very often is spread over many tasks.
HISTORY_CHUNK_LINES = 65_536


def team_year_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """One version row per change of a team-year's (athletes, score) across the deliveries.

    Most lines repeat the team's line before, so these are left out before the
    years become rows.
    """
    runs = [F.col("received_at"), F.col("file_name"), F.floor(F.col("line_number") / HISTORY_CHUNK_LINES)]
    lines = main_lines(spark, folder).unionByName(sent_lines(spark, folder))
    changed = change_history(lines, A.TEAM_KEY, DELIVERY_ORDER, VALUES, "received_at", chunk=runs).select(*lines.columns)
    hist = change_history(
        line_scores(materialize(changed)), A.TEAM_YEAR_KEY, DELIVERY_ORDER, list(A.MEASURES), "received_at", chunk=runs
    )
    return hist.select(
        *A.TEAM_YEAR_KEY, "num_athletes", "academic_score",
        F.col("file_name").alias("source_file"), F.col("line_number").alias("source_line"),
        F.col("received_at").alias("valid_from"), "valid_to", "is_current",
    )


def ignored_score_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered team-year values for known keys that no main-file row carries: what append-only loading ignores.

    A line holds all years of its team, so lines meet the main file as whole lines.
    Where the main file has one line of a team, the years are compared side by side;
    only teams with several different lines there are compared year by year.
    """
    main = A.parse_labels(A.read_source(spark, folder, "team_scores"))
    first, last = F.struct(*VALUES), F.struct(*[F.col(c).alias(f"_{c}") for c in VALUES])
    known = main.groupBy(*[F.col(k).alias(f"_k_{k}") for k in A.TEAM_KEY]).agg(F.min(first).alias("_first"), F.max(last).alias("_last"))
    known = known.select(*[f"_k_{k}" for k in A.TEAM_KEY], "_last.*", (~F.col("_first").eqNullSafe(F.col("_last"))).alias("_several"))
    sent = sent_lines(spark, folder)
    met = sent.join(broadcast_if_small(known), [sent[k].eqNullSafe(F.col(f"_k_{k}")) for k in A.TEAM_KEY])

    both = A.MEASURES | {f"_{name}": f"_{template}" for name, template in A.MEASURES.items()}
    years = unpivot_periods(met, [*A.TEAM_KEY, "file_name", "line_number", "_several"], A.YEARS, both)
    same = F.lit(True)
    for name in A.MEASURES:
        same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    changed = years.where(~same)
    several = known.where("_several").select(*[F.col(f"_k_{k}").alias(k) for k in A.TEAM_KEY])
    rest = main.join(several.alias("s"), [main[k].eqNullSafe(F.col(f"s.{k}")) for k in A.TEAM_KEY], "left_semi")
    pairs = unpivot_periods(rest, A.TEAM_KEY, A.YEARS, A.MEASURES).distinct()
    unknown = new_records(pairs.hint("merge"), changed.where("_several"), [*A.TEAM_YEAR_KEY, *A.MEASURES])
    out = changed.where("not _several").unionByName(unknown)
    return out.select("file_name", "line_number", *A.TEAM_YEAR_KEY, *A.MEASURES)


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """School and sport members first seen in deliveries, with the file that first brought each."""
    main = A.parse_labels(A.read_source(spark, folder, "team_scores"))
    sent = A.parse_labels(A.read_source(spark, folder, "score_deliveries"))
    out = []
    for kind, cols in (("school", ["school_name"]), ("sport", ["gender", "sport"])):
        first = first_per_key(sent.select(*cols, *DELIVERY_ORDER), cols, DELIVERY_ORDER)
        fresh = new_records(main.select(*cols), first, cols)
        out.append(
            fresh.select(
                F.lit(kind).alias("member_type"),
                (F.col("school_name") if kind == "school" else F.lit(None).cast("string")).alias("school_name"),
                (F.col("gender") if kind == "sport" else F.lit(None).cast("string")).alias("gender"),
                (F.col("sport") if kind == "sport" else F.lit(None).cast("string")).alias("sport"),
                F.col("file_name").alias("first_file"),
                F.col("received_at").alias("first_received"),
            )
        )
    return union_all(out)
