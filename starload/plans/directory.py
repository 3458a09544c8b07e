"""Jobs over the school directory: scraped pages, CSV snapshots and how they change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.keys import encode_key
from starload.plans import athletics as A
from starload.session import BROADCAST_ROW_LIMIT

TRIPLE = ["school_name", "school_conference", "school_type"]


def directory_html_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cell texts of every data row of the directory list table of every stored page."""
    return A.directory_cells(A.read_source(spark, folder, "directory_pages"))


def directory_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """School, conference and type of every scraped directory row, picked by position."""
    return A.directory_from_pages(spark, folder)


def directory_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """School, conference and type of every CSV snapshot row, with the snapshot date."""
    return A.directory_from_files(spark, folder)


def _snapshot_dates(rows: DataFrame) -> list[dt.date]:
    # The distinct snapshot dates are a handful of values, not data.
    return sorted(r[0] for r in rows.select("snapshot_date").distinct().collect() if r[0] is not None)


def school_conference_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's (conference, type) across snapshots, as a slowly changing dimension."""
    listed = A.directory_from_files(spark, folder)
    latest = listed.agg(F.max("snapshot_date").alias("_latest"))  # rows without a name count here
    rows = listed.where(F.col("school_name").isNotNull())
    per = rows.groupBy(*TRIPLE).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count_distinct("snapshot_date").cast("int").alias("snapshots"),
    )
    return spark.sql(
        "SELECT p.*, p.last_seen = (SELECT max(_latest) FROM {latest}) AS current FROM {per} p",
        per=per,
        latest=latest,
    )


def directory_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot after the first: schools added, removed, changed and unchanged against the one before."""
    rows = A.directory_from_files(spark, folder).where(F.col("school_name").isNotNull())
    dates = _snapshot_dates(rows)
    pairs = spark.createDataFrame(list(zip(dates[1:], dates[:-1], strict=True)), "snapshot_date date, prev_date date")
    if len(dates) <= BROADCAST_ROW_LIMIT:
        pairs = F.broadcast(pairs)
    sets = rows.groupBy("snapshot_date", "school_name").agg(
        F.array_sort(F.collect_set(encode_key("school_conference", "school_type"))).alias("pairs")
    )
    now = sets.join(pairs, "snapshot_date")
    before = sets.join(
        pairs.withColumnRenamed("snapshot_date", "next_date"), sets["snapshot_date"] == F.col("prev_date")
    ).select(F.col("next_date").alias("snapshot_date"), "school_name", F.col("pairs").alias("old_pairs"))
    both = now.select("snapshot_date", "school_name", "pairs").join(before, ["snapshot_date", "school_name"], "full")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    has_now, has_old = F.col("pairs").isNotNull(), F.col("old_pairs").isNotNull()
    counted = both.groupBy("snapshot_date").agg(
        count_if(has_now & ~has_old).alias("added"),
        count_if(~has_now & has_old).alias("removed"),
        count_if(has_now & has_old & (F.col("pairs") != F.col("old_pairs"))).alias("changed"),
        count_if(has_now & has_old & (F.col("pairs") == F.col("old_pairs"))).alias("unchanged"),
    )
    # Every compared snapshot gets a row, even one with nothing in it.
    zero = pairs.select("snapshot_date")
    return zero.join(counted, "snapshot_date", "left").select(
        "snapshot_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed", "unchanged")]
    )


def directory_source_differences(spark: SparkSession, folder: str, snapshot: str = "2015-01-05") -> DataFrame:
    """Triples found only in the scraped pages or only in the CSV snapshot of the same date."""
    pages = A.directory_from_pages(spark, folder).select(*TRIPLE).distinct()
    files = A.directory_from_files(spark, folder).where(F.col("snapshot_date") == F.lit(snapshot).cast("date")).select(*TRIPLE).distinct()
    return pages.subtract(files).withColumn("side", F.lit("pages")).unionByName(
        files.subtract(pages).withColumn("side", F.lit("files"))
    )
