"""Session-level helpers: the shared work folder, reliable materialisation and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# A join side is broadcast only when one pass over it proves it at or below both
# limits: rows, and bytes (exact text and binary lengths plus 8 bytes per other
# value and 16 per row).  Larger sides go through a shuffle join, where adaptive
# execution splits skewed partitions.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` or from the SparkContext.  Jobs keep
    their intermediate tables and stream progress there, so the folder must be on
    storage that every executor and the driver can reach.  When the session names
    none, a ``_checkpoints`` folder inside the catalog's warehouse folder (shared
    storage as well) is set as the session's checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable checkpoint storage and cut its lineage.

    A recomputation after a lost executor then reads the checkpoint instead of
    re-running the plan, and a table written from the result may be one the plan
    read from.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet folder and read it back; like :func:`materialize`, but smaller for wide rows."""
    out = fresh_dir(df.sparkSession, name)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def gather_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df``, moved so that those of one key lie together; very frequent keys take several partitions.

    Use it before a choice per key over wide rows with many keys.  Such a choice
    sorts the rows of each input partition first, and those of a large table do not
    fit into memory; the partitions made here have a bounded size.
    """
    return df.withColumn("__gather", F.hash(*keys)).hint("rebalance", "__gather").drop("__gather")


def broadcast_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and an upper estimate of its in-memory bytes, from one aggregation pass."""
    varlen = [f.name for f in df.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    fixed = 8 * (len(df.schema.fields) - len(varlen)) + 16
    text = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)).cast("bigint") for c in varlen]
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(sum(text[1:], text[0]) if text else F.lit(0).cast("bigint")).alias("text"),
    ).first()
    rows = int(stats["rows"])
    return rows, rows * fixed + int(stats["text"] or 0)


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when one pass proves it small, else leave it to a shuffle join.

    Call it on materialised or cheap inputs: the size check runs the plan.
    """
    rows, size = broadcast_size(df)
    return F.broadcast(df) if rows <= row_limit and size <= byte_limit else df
