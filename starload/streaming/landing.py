"""The daily reload as a file stream over a landing folder.

Delivered files land in a folder (one Parquet file per delivered file, or one
folder ``file_name=<name>/`` per delivered file).  Structured Streaming's file
source picks up each new file exactly once, oldest modification time first, and
keeps its progress in the checkpoint location, so a stopped job resumes where it
left off.  Each micro-batch is handed to ``foreachBatch``, whose handlers are
idempotent: if a batch is replayed after a failure between the write and the
commit of its progress, it changes nothing.

* :func:`stream_unseen_rows` appends rows whose key the target has not seen;
  a replayed batch finds its rows already there.
* :func:`stream_merge_latest` upserts each batch's last version per key into a
  stored current table; re-applying a batch leaves the same values.
* :func:`stream_file_counts` keeps one row per delivered file (overwritten on
  replay) and rewrites the running counts per arrival day from those rows.

No watermark applies: a key arriving late is still new, and a late file still
counts on the day it arrived.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.operators.incremental import append_new, last_per_key
from starload.operators.versions import merge_into
from starload.session import materialize

# Size of the files that one micro-batch takes unless the caller limits their number.
BATCH_BYTES = 1 << 30


def run_file_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Process every file now in ``landing`` that the checkpoint has not seen, then stop.

    ``files_per_batch`` caps the files per micro-batch.  When it is unset, a batch
    takes files up to ``BATCH_BYTES``: delivered files are small and many, and each
    batch has a fixed cost.  The call returns when the available files are processed.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    stream = reader.load(landing)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_unseen_rows(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    table: str,
    keys: Sequence[str],
    order: Sequence[str] | None,
    checkpoint: str,
    files_per_batch: int | None = None,
    columns: Sequence[str] | None = None,
) -> None:
    """Append to ``table`` the transformed rows of each landed file whose key it has not seen.

    Within a batch the first row per key by ``order`` is the candidate, so batches
    of any size give the rows that loading the files one by one would give.  Without
    ``order`` the transform must leave one row per key, chosen in that way.
    ``columns`` are the stored columns (defaults to all transformed columns).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(transform(batch), table, keys, dedupe_order=order, columns=columns)

    run_file_stream(spark, landing, schema, handle, checkpoint, files_per_batch)


def stream_merge_latest(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    buckets: int,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Merge each batch's last version per key (by ``order``) into the current table at ``path``.

    ``columns`` are the stored columns of the current table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = last_per_key(transform(batch), keys, order).select(*columns)
        merge_into(spark, path, latest, keys, buckets)

    run_file_stream(spark, landing, schema, handle, checkpoint, files_per_batch)


def stream_file_counts(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    per_file: Callable[[DataFrame], DataFrame],
    totals: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep one row per delivered file from ``per_file`` and the running ``totals`` computed from them.

    The per-file rows of a batch are written into ``{path}/files`` partitioned by
    batch id with dynamic overwrite, so a replayed batch replaces its own rows;
    the totals are then recomputed from all per-file rows (one row per file, so
    small) and written to ``{path}/totals``.
    """
    files_path, totals_path = f"{path}/files", f"{path}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = per_file(batch).withColumn("batch_id", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(files_path)
        materialize(totals(spark.read.parquet(files_path))).write.mode("overwrite").parquet(totals_path)

    run_file_stream(spark, landing, schema, handle, checkpoint, files_per_batch)
