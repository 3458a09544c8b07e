"""Warehouse tables over JDBC, against an in-memory Derby database inside the test's own JVM."""

from __future__ import annotations

import uuid

from starload.sources.warehouse import append_table, read_table


def test_append_then_partitioned_read(spark):
    url = f"jdbc:derby:memory:star_{uuid.uuid4().hex[:8]};create=true"
    jdbc = {"url": url, "properties": {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}}
    seed = spark.createDataFrame([(1, "Golf", "N")], "sport_key bigint, sport string, contact_sport string")
    seed.write.jdbc(url, "sport_dim", mode="errorifexists", properties=jdbc["properties"])
    # The appended frame lacks contact_sport and carries a null sport; both must arrive as nulls.
    more = spark.createDataFrame([(k, f"Sport {k}") for k in range(2, 50)] + [(50, None)], "sport_key bigint, sport string")
    append_table(more.repartition(16), "sport_dim", jdbc={**jdbc, "writers": 3})
    ranged = {**jdbc, "partition_column": "sport_key", "lower": 10, "upper": 30, "partitions": 4}
    out = read_table(spark, "sport_dim", jdbc=ranged)
    assert out.rdd.getNumPartitions() == 4
    rows = sorted(tuple(r) for r in out.collect())
    assert len(rows) == 50
    assert rows[0] == (1, "Golf", "N") and rows[-1] == (50, None, None)
    assert read_table(spark, "sport_dim", columns=["sport"], jdbc=jdbc).where("sport IS NULL").count() == 1
