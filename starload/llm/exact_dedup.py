"""Exact deduplication against a persistent digest index.

The index is a catalog table with one row per distinct text, bucketed and sorted
by digest.  A batch is reduced to one row per digest, the unseen digests are
found by a sort-merge anti-join that reads the index in place, and are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.text import table, without
from starload.session import materialize

ROWS_PER_BUCKET = 4_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space as one space; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced.cast("binary"), 256))


def add_texts(found: DataFrame, index: str, buckets: int | None = None) -> None:
    """Append the digests of ``found`` (``digest, keep_id``, one row per digest) that the index lacks; create it if it is missing."""
    spark = found.sparkSession
    if spark.catalog.tableExists(index):
        buckets = next(int(r["data_type"]) for r in spark.sql(f"DESCRIBE EXTENDED {index}").collect() if r["col_name"] == "Num Buckets")
        unseen = found.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    else:
        buckets = buckets or 8 + found.count() // ROWS_PER_BUCKET
        unseen = found
    (unseen.select("digest", "keep_id").repartition(buckets, "digest")
     .write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))


def _verdicts(rows: DataFrame, sizes: DataFrame, index: str) -> DataFrame:
    """Join ``rows`` with the size of their group and the document that the index names for their text."""
    keepers = materialize(sizes.join(rows.sparkSession.table(index).hint("merge"), "digest"))
    return rows.join(keepers.hint("merge"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def deduplicate(docs: DataFrame, index: str, buckets: int | None = None) -> DataFrame:
    """Look up every row of ``docs`` in the digest index and add the texts that it lacks.

    Returns ``doc_id, keep_id, group_size, kept, digest`` per row.  ``keep_id`` is
    the document that stays for this text: the one that the index names, or for a
    new text the smallest ``doc_id`` of the batch.  ``group_size`` counts the
    batch's rows with this text.  Running a batch again gives the same result,
    so a job that died after the append can simply be repeated.

    ``buckets`` is used when the index is created; by default it follows the first
    batch's distinct texts.  Rows that repeat a ``doc_id`` with the same text count
    as one document.  Rows without an id have ``kept`` false unless no row with
    the text has an id; then ``keep_id`` is null and ``kept`` true.
    """
    rows = materialize(docs.select("doc_id", text_digest(docs["text"]).alias("digest")))
    found = materialize(rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    add_texts(found, index, buckets)
    return _verdicts(rows, found.drop("keep_id"), index)


def _fresh_verdicts(docs: DataFrame) -> DataFrame:
    """Verdicts within ``docs``, whose ids are numbers, by an index that is dropped once they are stored.

    The half with the smaller ids enters the index first, so the index names the
    smallest id of each text when the other half, with the rows without an id, is
    looked up.  ``group_size`` counts the rows of both.
    """
    index = f"text_digests_{uuid.uuid4().hex[:12]}"
    rows = materialize(docs.select("doc_id", text_digest(docs["text"]).alias("digest")))
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    first_half = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False)).alias("first_half")
    found = materialize(rows.groupBy("digest", first_half).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    add_texts(found.where("first_half"), index, 8 + found.count() // ROWS_PER_BUCKET)
    add_texts(found.where("not first_half"), index)
    verdicts = materialize(_verdicts(rows, found.groupBy("digest").agg(F.sum("group_size").alias("group_size")), index))
    docs.sparkSession.sql(f"DROP TABLE {index}")
    return verdicts


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every row of ``documents``."""
    return _fresh_verdicts(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row per distinct text, also where ids are missing or repeated."""
    verdicts = _fresh_verdicts(docs)
    dropped = verdicts.where(~F.col("kept")).select("doc_id")
    unclear = materialize(verdicts.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if unclear.isEmpty() and verdicts.where("doc_id is null").isEmpty():
        return without(docs, dropped)
    # An id that is missing or repeated does not tell which row stays, so there the text decides as well.
    ids = unclear.withColumnRenamed("doc_id", "unclear_id")
    asked = docs.join(ids, docs["doc_id"] == ids["unclear_id"], "left_semi").unionByName(docs.where("doc_id is null"))
    packed = asked.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text_digest(asked["text"]).alias("asked"))
    kept = verdicts.where("kept").select("doc_id", "digest")
    once = packed.join(kept, (F.col("asked") == F.col("digest")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left_semi").dropDuplicates(["asked"]).select("row.*")
    return without(docs.where("doc_id is not null"), dropped.union(unclear)).unionByName(once)
