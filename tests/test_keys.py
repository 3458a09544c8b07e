"""Surrogate keys are stable, unambiguous and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.functions.keys import encode_key, surrogate_key


def test_known_key_value(spark):
    df = spark.createDataFrame([("M", "Golf")], "g string, s string")
    assert df.select(surrogate_key("sport_dim", "g", "s")).first()[0] == 115294291431613652


def test_nulls_and_separators_do_not_collide(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a|b", "c"), ("a", "b|c"), ("", None), (None, "")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("d", "x", "y")).collect()]
    texts = [r[0] for r in df.select(encode_key("x", "y")).collect()]
    assert len(set(keys)) == 6 and len(set(texts)) == 6
    assert all(k is not None and k >= 0 for k in keys)


def test_keys_do_not_depend_on_order_or_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("name"))
    a = {r[0]: r[1] for r in df.select("name", surrogate_key("school_dim", "name")).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).orderBy(F.rand(3)).select("name", surrogate_key("school_dim", "name")).collect()}
    assert a == b and len(set(a.values())) == 5000
    other = {r[1] for r in df.select("name", surrogate_key("sport_dim", "name")).collect()}
    assert not other & set(a.values())
