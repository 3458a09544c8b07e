"""One record per school, put together from every source that names it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.reshape import union_all
from starload.plans import athletics as A
from starload.plans.clean_star import normal
from starload.session import materialize

VALUES = {"school_conference": "conference_source", "school_type": "type_source"}
"""Each value of the record, with the column that names its origin."""


def known_name(text: Column) -> Column:
    """Normal form of a text; null where nothing is left of it."""
    return F.nullif(normal(text), F.lit(""))


def master_records(named: DataFrame, lists: DataFrame) -> DataFrame:
    """``school_id, school_name``, and conference and type with their sources, for every id of ``named``.

    ``named`` has a row ``school_id, school_name`` for each mention of a school; the
    name on most rows stays.  ``lists`` has ``age, source, school_id, school_name,
    school_conference, school_type``, where a lower ``age``, then a later ``source``
    in text order, is newer.  A row without an id belongs to the one school that has
    its name; names that several schools share decide nothing.  Each value comes from
    the newest list that has exactly one for the school.
    """
    mentions = materialize(named.groupBy("school_id", "school_name").agg(F.count(F.lit(1)).alias("n")).withColumn("name", known_name(F.col("school_name"))))
    most = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), F.col("school_name").alias("school_name"))))
    schools = mentions.groupBy("school_id").agg(most["school_name"].alias("school_name"))
    owners = mentions.where("name is not null").groupBy("name").agg(F.min("school_id").alias("owner"), F.max("school_id").alias("other")).where("owner = other")

    listed = materialize(lists.distinct().withColumns({c: known_name(F.col(c)) for c in ("school_name", *VALUES)}))
    by_name = listed.where("school_id is null").join(owners, F.col("school_name") == F.col("name")).withColumn("school_id", F.col("owner"))
    rows = listed.where("school_id is not null").unionByName(by_name.select(*listed.columns))
    agreed = rows.groupBy("school_id", "age", "source").agg(*(F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in VALUES))
    newest = agreed.groupBy("school_id").agg(*(
        F.max(F.when(F.col(c).isNotNull(), F.struct(-F.col("age"), "source", c))).alias(f"newest_{c}") for c in VALUES))
    return schools.join(newest, "school_id", "left").select(
        "school_id", "school_name", *(F.col(f"newest_{c}.{part}").alias(name) for c, source in VALUES.items() for part, name in ((c, c), ("source", source))))


def school_master(spark: SparkSession, folder: str) -> DataFrame:
    """The master record of every school in the score files and the yearly directory lists.

    Directory snapshots are newest, then the scraped pages, then the yearly lists.
    """
    archive = A.read_source(spark, folder, "directory_archive")
    named = union_all([*(A.read_source(spark, folder, t).select("school_id", "school_name") for t in ("team_scores", "score_deliveries")),
                       archive.select("school_id", F.col("common_name").alias("school_name"))])

    def listing(rows: DataFrame, age: int, source: Column, school_id: Column, name: str, conference: str, control: str) -> DataFrame:
        return rows.select(F.lit(age).alias("age"), source.alias("source"), school_id.alias("school_id"), F.col(name).alias("school_name"),
                           F.col(conference).alias("school_conference"), F.col(control).alias("school_type"))

    unknown = F.lit(None).cast("bigint")
    return master_records(named, union_all([
        listing(A.read_source(spark, folder, "directory_rows"), 0, F.col("file_name"), unknown, "common_name", "primary_conference", "control"),
        listing(A.directory_from_pages(spark, folder), 1, F.lit("pages"), unknown, *A.DIRECTORY_COLUMNS),
        listing(archive, 2, F.col("year").cast("string"), F.col("school_id"), "common_name", "primary_conference", "control")]))
