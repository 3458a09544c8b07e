"""The stream forms of the daily reload, over a landing folder of delivered files.

Each function takes the landing folder (one file per delivered score file, with
the columns of ``score_deliveries``) and a folder for its own state, processes
every file not yet processed, and returns the resulting table.  Running one again
after new files have landed processes only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.incremental import first_per_key, new_records
from starload.operators.reshape import unpivot_periods
from starload.operators.versions import is_stored, merge_into, read_merged
from starload.plans import athletics as A
from starload.plans.deliveries import DELIVERY_ORDER, VALUES, late_files, line_scores, main_lines, team_lines
from starload.session import broadcast_if_small, gather_keys, materialize
from starload.streaming.landing import stream_file_counts, stream_merge_latest, stream_unseen_rows

LONG_COLUMNS = ["school_name", "gender", "sport", "year", "num_athletes", "academic_score", "file_name", "line_number"]
CURRENT_COLUMNS = [*A.TEAM_YEAR_KEY, "num_athletes", "academic_score", "updated_by"]
CURRENT_BUCKETS = 16


def lines_of_new_teams(lines: DataFrame, target: DataFrame) -> DataFrame:
    """The lines of a batch whose team ``target`` lacks in some year: a line holds all years of its team, so no other can add a row.

    Teams are told apart by a hash.  Should a stored team share one with a new team, its
    lines stay too, and the append, which compares whole keys, leaves their rows out.
    A batch has a limited size, so its list of new teams stays small however much is delivered.
    """
    years = [F.bool_or(F.col("year") == y).alias(f"has_{y}") for y in A.YEARS]
    complete = target.groupBy(*A.TEAM_KEY).agg(*years).where(" and ".join(f"has_{y}" for y in A.YEARS))
    team = F.xxhash64(*A.TEAM_KEY)
    new = new_records(complete, lines.select(*A.TEAM_KEY).distinct(), A.TEAM_KEY).select(team.alias("new_team"))
    return lines.join(broadcast_if_small(materialize(new)), team == F.col("new_team"), "left_semi")


def unseen_team_years(spark: SparkSession, landing: str, team_long: DataFrame, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each landed file's unseen team-year rows to a target started from ``team_long``; returns the appended rows.

    The target table lives in ``{state}/target``, the stream's progress in
    ``{state}/checkpoint``.  The target is created on the first run only.
    """
    name = "unseen_" + state.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    if not spark.catalog.tableExists(name):
        start = team_long.select(*LONG_COLUMNS[:6], F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_number"))
        try:
            spark.read.parquet(f"{state}/target").schema
        except Exception:
            start.write.mode("append").parquet(f"{state}/target")  # a first run cut short leaves the folder without rows
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{state}/target'")

    def first_scores(batch: DataFrame) -> DataFrame:
        lines = lines_of_new_teams(team_lines(batch), batch.sparkSession.table(name))
        return line_scores(first_per_key(gather_keys(lines, A.TEAM_KEY), A.TEAM_KEY, DELIVERY_ORDER))

    stream_unseen_rows(
        spark, landing, A.SCORE_DELIVERIES_SCHEMA, first_scores, name, A.TEAM_YEAR_KEY, None, f"{state}/checkpoint", files_per_batch, columns=LONG_COLUMNS,
    )
    spark.catalog.refreshTable(name)
    return spark.table(name).where(F.col("file_name").isNotNull()).select(*LONG_COLUMNS)


def latest_team_year_scores(spark: SparkSession, landing: str, folder: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the current score table up to date from the landing stream; returns the current table.

    The table starts from the main file's winning versions (first run only) and
    each batch's last line per team, by arrival, file and line, replaces the
    stored one.  A line holds all years of its team, so the table stores one row
    per team, in ``{state}/teams``, and the years become rows when it is read.
    """
    path = f"{state}/teams"
    columns = [*A.TEAM_KEY, *VALUES, "file_name"]
    if not is_stored(spark, path):
        merge_into(spark, path, main_lines(spark, folder).select(*columns), A.TEAM_KEY, CURRENT_BUCKETS)

    stream_merge_latest(
        spark, landing, A.SCORE_DELIVERIES_SCHEMA, lambda batch: gather_keys(team_lines(batch), A.TEAM_KEY), path,
        A.TEAM_KEY, DELIVERY_ORDER, columns, CURRENT_BUCKETS, f"{state}/teams_checkpoint", files_per_batch,
    )
    current = read_merged(spark, path).withColumnRenamed("file_name", "updated_by")
    return unpivot_periods(current, [*A.TEAM_KEY, "updated_by"], A.YEARS, A.MEASURES).select(*CURRENT_COLUMNS)


def delivery_arrivals(spark: SparkSession, landing: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Running counts of delivered files, lines and late files per arrival day; returns the counts table."""

    def per_file(batch: DataFrame) -> DataFrame:
        counted = batch.groupBy("file_name").agg(
            F.min("received_at").alias("received_at"), F.count(F.lit(1)).cast("bigint").alias("lines")
        )
        late = late_files(batch).select("file_name", F.lit(True).alias("late"))
        return counted.join(late, "file_name", "left").select(
            "file_name", F.to_date("received_at").alias("arrival_date"), "lines", F.coalesce("late", F.lit(False)).alias("late")
        )

    def totals(files: DataFrame) -> DataFrame:
        return files.groupBy("arrival_date").agg(
            F.count_distinct("file_name").cast("bigint").alias("files"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.count_distinct(F.when(F.col("late"), F.col("file_name"))).cast("bigint").alias("late_files"),
        )

    stream_file_counts(spark, landing, A.SCORE_DELIVERIES_SCHEMA, per_file, totals, state, f"{state}/checkpoint", files_per_batch)
    return spark.read.parquet(f"{state}/totals")
