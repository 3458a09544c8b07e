"""Versioned keys: the current value per key (upsert), its change history, and merges into a stored table.

Parquet has no MERGE, so :func:`merge_into` rewrites only the parts that a batch
touches.  The stored table is cut into hash buckets of its key.  A merge writes the
touched buckets anew, in a folder of its own, and then enters them in the table's
merge log in one step; readers take each bucket from the last merge that the log
names for it.  A merge that stops half-way thus changes nothing, and can be
repeated.  Folders of replaced buckets stay until someone clears them away.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from starload.functions.keys import encode_key
from starload.operators.incremental import last_per_key, new_records
from starload.session import broadcast_if_small, materialize

BUCKET_COL = "_bucket"
MERGE_LOG_SCHEMA = "merge_number int, bucket int, attempt string"
# A key with more versions than this is ordered in runs rather than in one task.
HOT_KEY_ROWS = 100_000


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Hash bucket of a composite key (null parts encoded, so null-equal keys share a bucket)."""
    return F.pmod(F.xxhash64(encode_key(*keys)), F.lit(buckets)).cast("int")


def latest_versions(versions: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the version that is last by ``order``, even when its values are null."""
    return last_per_key(versions, keys, order)


def change_history(
    versions: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    valid_from: str,
    chunk: Sequence[Column] = (),
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """One row per version whose ``values`` differ (null equal to null) from the key's previous version.

    Adds ``valid_to`` (the next emitted row's ``valid_from``) and ``is_current``.
    A version equal to its predecessor is not emitted, so comparing with the
    previous version is the same as comparing with the previous emitted one.

    Each key's versions are ordered in a window partitioned by the key.  With
    ``chunk``, keys of more than ``hot_rows`` versions (found by a count that
    aggregates partially before its shuffle) are instead cut into consecutive runs:
    ``chunk`` are expressions whose values never decrease along ``order`` (for
    example the file and a block of line numbers).  Windows then run per key and
    run, so a hot key is spread over many tasks, and only one summary row per run
    (its last version, or its first emitted row) is ordered per key to link each
    run to the one before or after it.
    """
    if not chunk:
        return _history(versions, keys, order, values, valid_from, ())
    sizes = versions.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    hot = broadcast_if_small(
        materialize(sizes.where(F.col("__n") > hot_rows).select(*[F.col(f"`{k}`").alias(f"__h_{k}") for k in keys]))
    )
    cond = [versions[k].eqNullSafe(hot[f"__h_{k}"]) for k in keys]
    cold = _history(versions.join(hot, cond, "left_anti"), keys, order, values, valid_from, ())
    return cold.unionByName(_history(versions.join(hot, cond, "left_semi"), keys, order, values, valid_from, chunk))


def _history(
    versions: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    valid_from: str,
    chunk: Sequence[Column],
) -> DataFrame:
    """:func:`change_history` over the given versions, in runs when ``chunk`` is given."""
    if not chunk:
        w = Window.partitionBy(*keys).orderBy(*order)
        same = None
        for c in values:
            term = F.col(c).eqNullSafe(F.lag(F.col(c)).over(w))
            same = term if same is None else same & term
        flagged = versions.withColumn("__emit", (F.row_number().over(w) == 1) | ~same)
        emitted = flagged.where("__emit").drop("__emit")
        return emitted.withColumns(
            {"valid_to": F.lead(F.col(valid_from)).over(w), "is_current": F.lead(F.lit(1)).over(w).isNull()}
        )
    cnames = [f"__c{i}" for i in range(len(chunk))]
    v = versions.withColumns({n: c for n, c in zip(cnames, chunk, strict=True)})
    part = [*keys, *cnames]
    in_chunk = Window.partitionBy(*part).orderBy(*order)
    v = v.withColumn("__pos", F.row_number().over(in_chunk)).withColumns(
        {f"__p_{c}": F.lag(F.col(c)).over(in_chunk) for c in values}
    )
    # The last version of the previous chunk of the same key, for each chunk's first row.
    last = v.groupBy(*part).agg(F.max(F.struct(*order, *values)).alias("__last"))
    per_key = Window.partitionBy(*keys).orderBy(*cnames)
    prev_last = last.withColumn("__before", F.lag("__last").over(per_key))
    v = _join_summary(v, prev_last.select(*part, "__before"), part)
    first = F.col("__pos") == 1
    same = None
    for c in values:
        prev = F.when(first, F.col(f"__before.{c}")).otherwise(F.col(f"__p_{c}"))
        term = F.col(c).eqNullSafe(prev)
        same = term if same is None else same & term
    opens = first & F.col("__before").isNull()
    emitted = v.where(opens | ~same).drop("__pos", "__before", *[f"__p_{c}" for c in values])
    # The next emitted row: within the chunk, or the first emitted row of the next chunk that has one.
    emitted = emitted.withColumns(
        {"__next": F.lead(F.col(valid_from)).over(in_chunk), "__tail": F.lead(F.lit(1)).over(in_chunk).isNull()}
    )
    heads = emitted.groupBy(*part).agg(F.min(F.struct(*order, F.col(valid_from).alias("__vf"))).alias("__head"))
    heads = heads.withColumns(
        {"__after": F.lead(F.col("__head.__vf")).over(per_key), "__last_chunk": F.lead(F.lit(1)).over(per_key).isNull()}
    )
    out = _join_summary(emitted, heads.select(*part, "__after", "__last_chunk"), part)
    return out.withColumns(
        {
            "valid_to": F.when(F.col("__tail"), F.col("__after")).otherwise(F.col("__next")),
            "is_current": F.col("__tail") & F.col("__last_chunk"),
        }
    ).drop("__next", "__tail", "__after", "__last_chunk", *cnames)


def _join_summary(rows: DataFrame, summary: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left-join a one-row-per-group summary to ``rows`` on ``cols`` (null equal to null)."""
    side = summary.select(*[F.col(f"`{c}`").alias(f"__s_{c}") for c in cols], *[c for c in summary.columns if c not in cols])
    cond = [rows[c].eqNullSafe(side[f"__s_{c}"]) for c in cols]
    return rows.join(side, cond, "left").drop(*[f"__s_{c}" for c in cols])


def merge_into(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    buckets: int,
    removed: DataFrame | None = None,
) -> int:
    """Upsert ``updates`` (one row per key) into the table at ``path`` and delete the keys of ``removed``; returns the rows merged.

    Changed keys are updated and new keys inserted; all other keys keep their
    rows.  Re-running the same merge changes nothing.  The first merge creates the
    table; later ones must name the same ``keys`` and ``buckets``.
    """
    bucket = key_bucket(keys, buckets)
    staged = materialize(updates.withColumn(BUCKET_COL, bucket))
    replaced = staged.select(*keys, BUCKET_COL)
    if removed is not None:
        replaced = materialize(replaced.unionByName(removed.select(*keys).withColumn(BUCKET_COL, bucket)))
    touched = [r[0] for r in replaced.select(BUCKET_COL).distinct().collect()]
    if not touched:
        return 0
    merged = staged
    if is_stored(spark, path):
        current = _stored_buckets(spark, path).where(F.col(BUCKET_COL).isin(touched))
        merged = new_records(replaced, current, keys).unionByName(staged)

    attempt = f"a{uuid.uuid4().hex}"
    target = f"{path}/rows/attempt={attempt}"
    merged.hint("rebalance", BUCKET_COL).write.partitionBy(BUCKET_COL).parquet(target)
    filled = {r[0] for r in spark.read.schema(merged.schema).parquet(target).select(BUCKET_COL).distinct().collect()}
    number = 1 + (_merge_log(spark, path).agg(F.max("merge_number")).first()[0] or 0)
    entries = [(number, b, attempt if b in filled else None) for b in touched]
    spark.createDataFrame(entries, MERGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/merge_log")
    return staged.count()


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table written by :func:`merge_into`, without the bucket column."""
    return _stored_buckets(spark, path).drop(BUCKET_COL)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a merge into the table at ``path`` has been completed."""
    return not _merge_log(spark, path).isEmpty()


def _merge_log(spark: SparkSession, path: str) -> DataFrame:
    """The buckets that each complete merge wrote; ``attempt`` is null where a merge left a bucket without rows."""
    try:
        return spark.read.schema(MERGE_LOG_SCHEMA).parquet(f"{path}/merge_log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MERGE_LOG_SCHEMA)


def _stored_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The current rows with their bucket, read from one folder per bucket."""
    last = _merge_log(spark, path).groupBy("bucket").agg(F.max(F.struct("merge_number", "attempt")).alias("last")).select("bucket", "last.attempt")
    folders = [f"{path}/rows/attempt={r['attempt']}/{BUCKET_COL}={r['bucket']}" for r in last.where("attempt is not null").collect()]
    rows = spark.read.option("basePath", f"{path}/rows").parquet(*(folders or [f"{path}/rows"])).drop("attempt")
    return rows if folders else rows.where(F.lit(False))
