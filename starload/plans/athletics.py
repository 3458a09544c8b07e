"""The college-athletics star: the only module that knows the sports schema.

Inputs, all Parquet tables in one folder:

* ``team_scores``: the wide score file, one line per team, ``athletes_{year}`` and
  ``score_{year}`` for 2004 to 2014;
* ``score_deliveries``: daily re-deliveries of that file, with ``file_name``,
  ``line_number`` and ``received_at`` of each delivered line;
* ``directory_rows``: the school directory as CSV snapshots;
* ``directory_pages``: the same directory as stored web pages;
* ``directory_archive``: one directory list for each score year;
* ``contact_lookup``: sport to contact flag.

Everything here builds lazy plans from :mod:`starload.operators`; the helpers take
the folder of the tables as an argument.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starload.functions.labels import parse_team_label
from starload.operators import dimensions as dims
from starload.operators.reshape import select_positions, unpivot_periods
from starload.session import materialize
from starload.sources.html_tables import html_table_rows

# Years of the wide score file, and the measures carried per year.
YEARS = list(range(2004, 2015))
MEASURES = {"num_athletes": "athletes_{}", "academic_score": "score_{}"}

# Positions (0-based) of school name, conference and type in a directory row.
DIRECTORY_POSITIONS = (1, 7, 5)
DIRECTORY_COLUMNS = ("school_name", "school_conference", "school_type")
# The directory list is the second table of a directory page.
DIRECTORY_TABLE_INDEX = 1

# Academic scores run from 0 to 1000; a value outside that range is a recording error.
SCORE_RANGE = (0, 1000)

TEAM_KEY = ["school_name", "gender", "sport"]
TEAM_YEAR_KEY = ["school_name", "gender", "sport", "year"]


def _score_fields() -> list[StructField]:
    out = []
    for y in YEARS:
        out.append(StructField(f"athletes_{y}", IntegerType()))
        out.append(StructField(f"score_{y}", IntegerType()))
    return out


TEAM_SCORES_SCHEMA = StructType(
    [
        StructField("school_id", LongType()),
        StructField("school_name", StringType()),
        StructField("sport_code", StringType()),
        StructField("sport_name", StringType()),
        StructField("division", StringType()),
        *_score_fields(),
    ]
)

SCORE_DELIVERIES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_number", IntegerType()),
        StructField("received_at", TimestampType()),
        *TEAM_SCORES_SCHEMA.fields,
    ]
)

DIRECTORY_ROWS_SCHEMA = StructType(
    [
        StructField(n, StringType())
        for n in (
            "institution", "common_name", "team_nickname", "city", "state", "control",
            "subdivision", "primary_conference", "joined", "file_name",
        )
    ]
)

DIRECTORY_PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("html", StringType()),
    ]
)

DIRECTORY_ARCHIVE_SCHEMA = StructType(
    [
        StructField("school_id", LongType()),
        StructField("year", IntegerType()),
        *[StructField(n, StringType()) for n in ("common_name", "control", "primary_conference")],
    ]
)

CONTACT_LOOKUP_SCHEMA = StructType([StructField("Sport", StringType()), StructField("Contact", StringType())])


SCHEMAS = {
    "team_scores": TEAM_SCORES_SCHEMA,
    "score_deliveries": SCORE_DELIVERIES_SCHEMA,
    "directory_rows": DIRECTORY_ROWS_SCHEMA,
    "directory_pages": DIRECTORY_PAGES_SCHEMA,
    "directory_archive": DIRECTORY_ARCHIVE_SCHEMA,
    "contact_lookup": CONTACT_LOOKUP_SCHEMA,
}


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def file_date(file_name) -> F.Column:
    """The ``YYYYMMDD`` business date inside a delivered file name."""
    return F.to_date(F.regexp_extract(file_name, r"(\d{8})", 1), "yyyyMMdd")


# ---------------------------------------------------------------- scores

def parse_labels(wide: DataFrame, label_col: str = "sport_name") -> DataFrame:
    """Add ``gender`` and ``sport`` parsed from the team label, keeping all columns."""
    gender, sport = parse_team_label(F.col(label_col))
    return wide.withColumns({"gender": gender, "sport": sport})


def long_rows(wide: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per wide row and year: school_name, sport, gender, num_athletes, academic_score, year.

    ``extra`` names further columns to carry along (for deliveries: file, line, arrival).
    """
    parsed = parse_labels(wide)
    return unpivot_periods(parsed, [*extra, "school_name", "sport", "gender"], YEARS, MEASURES)


def team_long(spark: SparkSession, folder: str) -> DataFrame:
    """The long rows of the main score file."""
    return long_rows(read_source(spark, folder, "team_scores"))


def delivery_long(spark: SparkSession, folder: str) -> DataFrame:
    """The long rows of every delivered line, with its file, line number and arrival time."""
    return long_rows(read_source(spark, folder, "score_deliveries"), ("file_name", "line_number", "received_at"))


# ---------------------------------------------------------------- directory

def directory_cells(pages: DataFrame) -> DataFrame:
    """``page_id, row_index, cells`` of the directory list table of every stored page."""
    return html_table_rows(pages, "html", "page_id", DIRECTORY_TABLE_INDEX)


def directory_from_cells(cells: DataFrame) -> DataFrame:
    """School, conference and type picked from the cell arrays by position."""
    return cells.select("page_id", "row_index", *select_positions(F.col("cells"), DIRECTORY_POSITIONS, DIRECTORY_COLUMNS))


def directory_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, row_index, school_name, school_conference, school_type`` of the scraped directory."""
    return directory_from_cells(directory_cells(read_source(spark, folder, "directory_pages")))


def directory_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV directory snapshots as ``file_name, snapshot_date, school_name, school_conference, school_type``."""
    rows = read_source(spark, folder, "directory_rows")
    return rows.select(
        "file_name",
        file_date(F.col("file_name")).alias("snapshot_date"),
        F.col("common_name").alias("school_name"),
        F.col("primary_conference").alias("school_conference"),
        F.col("control").alias("school_type"),
    )


def contact_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup renamed to ``sport, contact_sport``, values as stored."""
    return read_source(spark, folder, "contact_lookup").select(
        F.col("Sport").alias("sport"), F.col("Contact").alias("contact_sport")
    )


# ---------------------------------------------------------------- the star

@dataclass
class StarInputs:
    """What a star is built from: the long score rows, the directory rows and the lookup."""

    long: DataFrame
    directory: DataFrame
    lookup: DataFrame


def star_inputs(spark: SparkSession, folder: str, long: DataFrame | None = None) -> StarInputs:
    """The three sources of a full load (``long`` replaces the main file's long rows if given)."""
    return StarInputs(
        long=long if long is not None else team_long(spark, folder),
        directory=directory_from_pages(spark, folder).select(*DIRECTORY_COLUMNS),
        lookup=contact_lookup(spark, folder),
    )


def build_star(inputs: StarInputs, carry: tuple[str, ...] | list[str] = ()) -> dims.Star:
    """The four keyed dimensions and the fact rows.

    The directory (parsed once from the pages) and the distinct members of the
    score rows are materialised in the checkpoint folder: each is read by several
    dimensions and by the size checks that decide broadcasting.  The members (the
    years, the school names and the gender and sport pairs) come from one pass
    over the score rows with grouping sets, aggregated partially before the
    shuffle, so only as many rows as there are members are shuffled and stored.
    The fact rows are then one pass over the score rows; ``carry`` names further
    columns of the score rows to keep on them.
    """
    directory = materialize(inputs.directory)
    members = materialize(
        inputs.long.groupingSets([["year"], ["school_name"], ["gender", "sport"]], "year", "school_name", "gender", "sport")
        .agg(F.grouping_id().alias("_set"))
    )
    # grouping_id has one bit per grouping column (year, school_name, gender, sport), set when it is rolled up.
    date = dims.date_dim(members.where(F.col("_set") == 0b0111).select("year"))
    location = dims.location_dim(directory)
    school = dims.school_dim(members.where(F.col("_set") == 0b1011).select("school_name"), directory)
    sport = dims.sport_dim(members.where(F.col("_set") == 0b1100).select("gender", "sport"), inputs.lookup)
    fact_rows = dims.build_fact(inputs.long, date, location, school, sport, carry)
    return dims.Star(date, location, school, sport, fact_rows)


def star(spark: SparkSession, folder: str) -> dims.Star:
    """The star of the main score file, the scraped directory and the contact lookup."""
    return build_star(star_inputs(spark, folder))
