"""The star-schema warehouse: typed tables in a catalog namespace, appended by column name.

Tables are Parquet tables with declared types (``VARCHAR(n)`` and ``CHAR(1)``
included, which Spark enforces on write) created at an explicit location.
Dropping a table keeps its files; resetting the star drops the whole database
and its files.  Spark's catalog cannot enforce primary or
foreign keys on Parquet tables; the loads run :mod:`starload.operators.checks`
before they write.  A JDBC database can be read or appended instead by passing
``jdbc={"url": ..., "properties": {...}}``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The five tables of the star, dimensions first, with their column types.
STAR_TABLES: dict[str, list[tuple[str, str]]] = {
    "date_dim": [("date_key", "BIGINT"), ("year", "INT")],
    "location_dim": [
        ("location_key", "BIGINT"),
        ("school_name", "VARCHAR(100)"),
        ("school_conference", "VARCHAR(100)"),
        ("school_type", "STRING"),
    ],
    "school_dim": [
        ("school_key", "BIGINT"),
        ("school_name", "VARCHAR(100)"),
        ("school_conference", "VARCHAR(100)"),
        ("school_type", "STRING"),
    ],
    "sport_dim": [
        ("sport_key", "BIGINT"),
        ("sport", "VARCHAR(100)"),
        ("gender", "VARCHAR(5)"),
        ("contact_sport", "CHAR(1)"),
    ],
    "academic_score_snapshot_fact": [
        ("date_key", "BIGINT"),
        ("location_key", "BIGINT"),
        ("sport_key", "BIGINT"),
        ("school_key", "BIGINT"),
        ("academic_score", "INT"),
        ("num_athletes", "INT"),
    ],
}

# Primary keys of the star tables.
STAR_KEYS: dict[str, list[str]] = {
    "date_dim": ["date_key"],
    "location_dim": ["location_key"],
    "school_dim": ["school_key"],
    "sport_dim": ["sport_key"],
    "academic_score_snapshot_fact": ["date_key", "location_key", "sport_key", "school_key"],
}

# Fact key column, and the dimension it refers to.
STAR_REFERENCES: list[tuple[str, str]] = [
    ("date_key", "date_dim"),
    ("location_key", "location_dim"),
    ("school_key", "school_dim"),
    ("sport_key", "sport_dim"),
]


def text_limits(table: str) -> dict[str, int]:
    """Maximum lengths of the bounded text columns of a star table."""
    out = {}
    for name, typ in STAR_TABLES[table]:
        if typ.startswith(("VARCHAR(", "CHAR(")):
            out[name] = int(typ[typ.index("(") + 1 : -1])
    return out


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def reset_star(spark: SparkSession, namespace: str, location: str, tables: Sequence[str] = tuple(STAR_TABLES)) -> None:
    """Drop the star tables and the namespace if present, then create the namespace at ``location``."""
    for table in reversed(list(tables)):
        spark.sql(f"DROP TABLE IF EXISTS {_quote(namespace)}.{_quote(table)}")
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(namespace)}")
    spark.sql(f"CREATE DATABASE {_quote(namespace)} LOCATION '{location}'")


def create_star_tables(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the five typed star tables in ``namespace``, each in its own folder below ``location``."""
    for table, columns in STAR_TABLES.items():
        cols = ", ".join(f"`{c}` {t}" for c, t in columns)
        spark.sql(
            f"CREATE TABLE {_quote(namespace)}.{_quote(table)} ({cols}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{table}'"
        )


def read_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[str] | None = None,
    jdbc: Mapping | None = None,
) -> DataFrame:
    """Scan a whole warehouse table, optionally only some of its columns.

    With ``jdbc`` (``url``, ``properties`` and, for a large table, ``partition_column``
    with ``lower``, ``upper`` and ``partitions``) the table is read over JDBC; a
    partition column splits the scan into that many range queries run in parallel
    tasks (rows outside the bounds go to the first and last ranges, so none is lost).
    """
    if jdbc is not None:
        options = dict(jdbc.get("properties", {}))
        if jdbc.get("partition_column"):
            df = spark.read.jdbc(
                jdbc["url"], name, column=jdbc["partition_column"], lowerBound=jdbc["lower"],
                upperBound=jdbc["upper"], numPartitions=jdbc["partitions"], properties=options,
            )
        else:
            df = spark.read.jdbc(jdbc["url"], name, properties=options)
    else:
        df = spark.table(name)
    return df.select(*columns) if columns else df


def align_to(df: DataFrame, target: DataFrame | list[tuple[str, str]]) -> DataFrame:
    """Columns of ``df`` in the target's order and types; columns ``df`` lacks become typed nulls.

    A column of ``df`` that the target does not have is an error.
    """
    if isinstance(target, DataFrame):
        fields = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    else:
        fields = list(target)
    names = {n.lower() for n, _ in fields}
    extra = [c for c in df.columns if c.lower() not in names]
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")
    have = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(f"`{have[n.lower()]}`").cast(t) if n.lower() in have else F.lit(None).cast(t)).alias(n)
            for n, t in fields
        ]
    )


def append_table(df: DataFrame, name: str, spark: SparkSession | None = None, jdbc: Mapping | None = None) -> None:
    """Append ``df`` to an existing table by column name; columns it omits are filled with null.

    Over JDBC, ``writers`` in the ``jdbc`` mapping caps the connections opened at
    once (default 8), so a wide cluster does not overwhelm the database.
    """
    spark = spark or df.sparkSession
    if jdbc is not None:
        props = dict(jdbc.get("properties", {}))
        target = spark.read.jdbc(jdbc["url"], name, properties=props)
        aligned = align_to(df, target)
        aligned.coalesce(int(jdbc.get("writers", 8))).write.jdbc(jdbc["url"], name, mode="append", properties=props)
        return
    target = spark.table(name)
    align_to(df, target).write.insertInto(name)
