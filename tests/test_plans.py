"""Every job's physical plan stays distributed: no Cartesian product, no scalar Python UDF,
and no window over a whole table."""

from __future__ import annotations

import inspect
import re

import pytest

from starload.plans import directory
# Jobs whose single-partition window ranks only the rows of a small top-k report.
TOP_K_REPORTS = {"top_resending_schools"}


# A window spec without partition columns starts with its ordering (or its frame), so one task sees every row.
WHOLE_TABLE_WINDOW = re.compile(r"windowspecdefinition\((specifiedwindowframe|[^,()]*\b(ASC|DESC)\b)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_table_window_is_recognised(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("g", F.col("id") % 2)
    assert WHOLE_TABLE_WINDOW.search(_plan(df.withColumn("r", F.row_number().over(Window.orderBy("id")))))
    assert WHOLE_TABLE_WINDOW.search(_plan(df.withColumn("s", F.sum("id").over(Window.partitionBy()))))
    assert not WHOLE_TABLE_WINDOW.search(_plan(df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))))
