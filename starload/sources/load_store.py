"""Append-only tables whose loads become visible as a whole.

Each load writes its rows beside those of earlier loads, in folders of its own, and
is entered in the load log once all its tables are complete.  Readers take only the
folders that the log names.  A load that stops half-way thus changes nothing for
them, and its repetition starts afresh: nothing stored is ever moved or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "load_number int, attempt string, table_name string, inserted bigint"


class LoadStore:
    """The tables below one folder; ``schemas`` has the columns of each.  One load may run at a time."""

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, str]) -> None:
        self.spark, self.folder, self.schemas = spark, folder.rstrip("/"), schemas

    def _stored(self, name: str, schema: str) -> DataFrame:
        """The rows below a folder; none where the folder is missing."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        """``load_number, table_name, inserted`` of every complete load."""
        return self._stored("load_log", LOG_SCHEMA).drop("attempt")

    def read(self, table: str) -> DataFrame:
        """A table's rows with the ``load_number`` that brought them; a table that no load has written is empty."""
        complete = [r["attempt"] for r in self._stored("load_log", LOG_SCHEMA).select("attempt").distinct().collect()]
        rows = self._stored(table, f"{self.schemas[table]}, load_number int, attempt string")
        return rows.where(F.col("attempt").isin(complete)).drop("attempt")

    def append(self, tables: Mapping[str, DataFrame]) -> int:
        """Write the next load, one table after the other in the given order, then enter it in the log; returns its number."""
        number = 1 + (self.log().agg(F.max("load_number")).first()[0] or 0)
        attempt, report = f"a{uuid.uuid4().hex}", []
        for name, rows in tables.items():
            path = f"{self.folder}/{name}/load_number={number}/attempt={attempt}"
            rows.write.parquet(path)
            report.append((number, attempt, name, self.spark.read.schema(self.schemas[name]).parquet(path).count()))
        self.spark.createDataFrame(report, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/load_log")
        return number
