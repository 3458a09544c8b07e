"""Current values per key and their change history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.operators.versions import change_history, is_stored, latest_versions, merge_into, read_merged
from starload.session import fresh_dir

SCHEMA = "k string, o int, v int"


def test_latest_versions_keeps_null_values(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, None), (None, 1, 7), (None, 3, 8)], SCHEMA)
    assert sorted((tuple(r) for r in latest_versions(df, ["k"], ["o"]).collect()), key=str) == sorted([("a", 2, None), (None, 3, 8)], key=str)


def test_merge_updates_inserts_and_is_idempotent(spark):
    path = fresh_dir(spark, "merge")
    start = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    merge_into(spark, path, start, ["k"], 4)
    updates = spark.createDataFrame([("b", 20), (None, None), ("c", 30)], "k string, v int")
    merge_into(spark, path, updates, ["k"], 4)
    once = sorted((tuple(r) for r in read_merged(spark, path).collect()), key=str)
    merge_into(spark, path, updates, ["k"], 4)
    twice = sorted((tuple(r) for r in read_merged(spark, path).collect()), key=str)
    assert once == twice == sorted([("a", 1), ("b", 20), (None, None), ("c", 30)], key=str)


def test_merge_deletes_and_empties_buckets(spark):
    path = fresh_dir(spark, "merge")
    start = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    assert not is_stored(spark, path)
    merge_into(spark, path, start, ["k"], 4)
    merge_into(spark, path, start.where("k = 'a'").withColumn("v", F.lit(9)), ["k"], 4, removed=start.where("k is null"))
    assert {tuple(r) for r in read_merged(spark, path).collect()} == {("a", 9), ("b", 2)}
    merge_into(spark, path, start.limit(0), ["k"], 4, removed=start)
    assert read_merged(spark, path).columns == ["k", "v"] and read_merged(spark, path).isEmpty()
    merge_into(spark, path, start, ["k"], 4)
    assert read_merged(spark, path).count() == 3


def test_merge_that_stops_half_way_changes_nothing(spark, monkeypatch):
    path = fresh_dir(spark, "merge")
    start = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    merge_into(spark, path, start, ["k"], 2)

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(type(spark), "createDataFrame", stop)  # the rows are written, the log entry is not
    with pytest.raises(RuntimeError, match="stopped"):
        merge_into(spark, path, updates, ["k"], 2)
    monkeypatch.undo()
    assert {tuple(r) for r in read_merged(spark, path).collect()} == {("a", 1), ("b", 2)}
    merge_into(spark, path, updates, ["k"], 2)
    assert {tuple(r) for r in read_merged(spark, path).collect()} == {("a", 1), ("b", 20), ("c", 30)}


def test_change_history_emits_changes_only(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, None), ("a", 4, None), ("a", 5, 5), ("b", 1, 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("t", __import__("pyspark.sql.functions", fromlist=["col"]).col("o"))
    out = sorted((r["k"], r["o"], r["v"], r["valid_to"], r["is_current"]) for r in change_history(df, ["k"], ["o"], ["v"], "t").collect())
    assert out == [("a", 1, 5, 3, False), ("a", 3, None, 5, False), ("a", 5, 5, None, True), ("b", 1, 1, None, True)]


def _brute_history(rows):
    """Per key, in order: keep a version whose value differs from the previous version's."""
    out = []
    for k in sorted({r[0] for r in rows}, key=str):
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        kept = [r for i, r in enumerate(seq) if i == 0 or r[2] != seq[i - 1][2]]
        for i, r in enumerate(kept):
            nxt = kept[i + 1][1] if i + 1 < len(kept) else None
            out.append((k, r[1], r[2], nxt, i + 1 == len(kept)))
    return sorted(out, key=str)


def test_chunked_history_equals_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for k in ["hot", "a", None]:
        n = 400 if k == "hot" else 30
        for o in rnd.sample(range(10_000), n):
            rows.append((k, o, rnd.choice([1, 1, 2, None])))
    df = spark.createDataFrame(rows, "k string, o int, v int").withColumn("t", F.col("o"))
    want = _brute_history(rows)
    # With hot_rows=100 only the "hot" key is ordered in runs; the others take the plain window.
    for chunk in ((), (F.floor(F.col("o") / 50),), (F.floor(F.col("o") / 1000), F.floor(F.col("o") / 7))):
        got = change_history(df, ["k"], ["o"], ["v"], "t", chunk=chunk, hot_rows=100)
        out = sorted(((r["k"], r["o"], r["v"], r["valid_to"], r["is_current"]) for r in got.collect()), key=str)
        assert out == want


def test_every_key_in_runs_equals_brute_force(spark):
    rows = [(k, o, (o // 3) % 2 if o % 5 else None) for k in ("x", None) for o in range(60)]
    df = spark.createDataFrame(rows, "k string, o int, v int").withColumn("t", F.col("o"))
    got = change_history(df, ["k"], ["o"], ["v"], "t", chunk=(F.floor(F.col("o") / 4),), hot_rows=0)
    out = sorted(((r["k"], r["o"], r["v"], r["valid_to"], r["is_current"]) for r in got.collect()), key=str)
    assert out == _brute_history(rows)
