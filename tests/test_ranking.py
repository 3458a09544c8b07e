"""Salted top-k per group against a plain rank over the whole group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starload.operators.ranking import top_k_per_group


def test_equals_plain_rank_with_a_hot_group_and_ties(spark):
    rnd = random.Random(7)
    rows = [("hot", f"s{i}", float(rnd.randint(0, 40))) for i in range(3000)]
    rows += [(g, f"t{i}", float(rnd.randint(0, 5))) for g in ("a", "b", None) for i in range(20)]
    rows += [("tie", f"u{i}", 1.0) for i in range(10)] + [("one", "v", None)]
    df = spark.createDataFrame(rows, "grp string, name string, score double")
    for k in (1, 3, 7):
        got = top_k_per_group(df, ["grp"], [F.col("score").desc()], k, ["grp", "name"], spread=16)
        w = Window.partitionBy("grp").orderBy(F.col("score").desc())
        want = df.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
