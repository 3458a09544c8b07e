"""Append-only loading: null-safe membership, replays, and batches equal to file-by-file loads."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from starload.operators.incremental import append_new, first_per_key, new_records
from starload.session import fresh_dir


def _table(spark, rows, schema):
    name = "t_" + uuid.uuid4().hex[:10]
    location = fresh_dir(spark, name)
    spark.createDataFrame(rows, schema).write.parquet(location)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return name


def test_new_records_null_safe_and_plain(spark):
    existing = spark.createDataFrame([("a",), (None,)], "k string")
    batch = spark.createDataFrame([("a",), (None,), ("b",), ("b",)], "k string")
    assert sorted(r["k"] for r in new_records(existing, batch, ["k"]).collect()) == ["b", "b"]
    assert sorted(new_records(existing, batch, ["k"], null_safe=False).collect(), key=str) == sorted(
        [r for r in batch.collect() if r["k"] != "a"], key=str
    )


def test_append_new_replays_insert_nothing(spark):
    table = _table(spark, [("a",), (None,)], "k string")
    batch = spark.createDataFrame([("a",), (None,), ("b",), ("b",)], "k string")
    assert append_new(batch, table, ["k"]).inserted == 2
    assert append_new(batch, table, ["k"]).inserted == 0
    deduped = _table(spark, [("a",), (None,)], "k string")
    ordered = batch.withColumn("n", F.monotonically_increasing_id())
    assert append_new(ordered, deduped, ["k"], dedupe_order=["n"], columns=["k"]).inserted == 1
    assert append_new(ordered, deduped, ["k"], dedupe_order=["n"], columns=["k"]).inserted == 0
    assert spark.table(deduped).count() == 3


def test_one_batch_equals_file_by_file(spark):
    rows = [
        ("f1", 1, "x", 10), ("f1", 2, "y", 11), ("f2", 1, "x", 12),
        ("f2", 2, None, 13), ("f3", 1, None, 14), ("f3", 2, "z", 15), ("f3", 3, "y", 16),
    ]
    schema = "file string, line int, k string, v int"
    start = [("-", 0, "z", 0)]
    one = _table(spark, [(k, v, f, l) for f, l, k, v in start], "k string, v int, file string, line int")
    batch = spark.createDataFrame(rows, schema).select("k", "v", "file", "line")
    append_new(batch, one, ["k"], dedupe_order=["file", "line"])
    each = _table(spark, [(k, v, f, l) for f, l, k, v in start], "k string, v int, file string, line int")
    for f in ("f1", "f2", "f3"):
        append_new(batch.where(F.col("file") == f), each, ["k"], dedupe_order=["file", "line"])
    a = sorted((tuple(r) for r in spark.table(one).collect()), key=str)
    b = sorted((tuple(r) for r in spark.table(each).collect()), key=str)
    assert a == b
    assert sorted(((r["k"], r["v"]) for r in spark.table(one).where("file <> '-'").collect()), key=str) == sorted(
        [("x", 10), ("y", 11), (None, 13)], key=str
    )


def test_first_per_key_keeps_columns_and_null_keys(spark):
    df = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), ("k", 5, "c")], "k string, o int, v string")
    out = sorted((tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect()), key=str)
    assert out == sorted([(None, 1, "a"), ("k", 5, "c")], key=str)
