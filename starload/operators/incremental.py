"""Incremental loading: append only rows whose key the target has not seen; never update or delete.

The membership test is one null-safe anti-join that reads only the target's key
columns.  Before a write, the rows to append are materialised in the checkpoint
folder: the anti-join reads the very table the rows are appended to, so without
that cut a recomputation after the append would find nothing new.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import materialize
from starload.sources.warehouse import append_table


def new_records(existing: DataFrame, incoming: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Incoming rows whose key is absent from ``existing``; duplicates within ``incoming`` are kept.

    Changed non-key values do not make a row new.  With ``null_safe`` (the
    default) a null key part matches a null, so replays do not re-insert rows
    with null keys.  The result has exactly the columns of ``incoming``.
    """
    seen = existing.select(*[F.col(k).alias(f"__seen_{k}") for k in keys])
    cond = None
    for k in keys:
        term = incoming[k].eqNullSafe(seen[f"__seen_{k}"]) if null_safe else incoming[k] == seen[f"__seen_{k}"]
        cond = term if cond is None else cond & term
    return incoming.join(seen, cond, "left_anti")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order`` (ascending); nulls in the key are equal.

    Implemented as a per-key minimum of a struct led by the order columns, which
    aggregates partially before the shuffle, so a key with very many rows costs
    one row per task.  All columns of ``df`` are shuffled: leave out what is not needed.
    """
    return _extreme_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row of each key by ``order``; see :func:`first_per_key`."""
    return _extreme_per_key(df, keys, order, F.max)


def _extreme_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], extreme: Callable[[Column], Column]) -> DataFrame:
    """The row of each key whose order columns, then other columns, are the minimum or maximum."""
    packed = [*order, *[c for c in df.columns if c not in keys and c not in order]]
    picked = df.groupBy(*keys).agg(extreme(F.struct(*[F.col(c).alias(f"_{n}") for n, c in enumerate(packed)])).alias("__row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"__row._{packed.index(c)}").alias(c) for c in df.columns])


@dataclass
class AppendResult:
    """What one incremental append did: the rows appended (materialised) and how many."""

    table: str
    rows: DataFrame
    inserted: int


def append_new(
    incoming: DataFrame,
    table: str,
    keys: Sequence[str],
    dedupe_order: Sequence[str] | None = None,
    existing: DataFrame | None = None,
    columns: Sequence[str] | None = None,
) -> AppendResult:
    """Append the rows of ``incoming`` with keys unseen in ``table``; skip the write when there are none.

    With ``dedupe_order`` only the first row per key (by those columns) of the
    batch is a candidate, so a batch of several files gives the same result as
    loading its files one by one in that order.  ``existing`` defaults to the
    table itself; the anti-join reads only its key columns.  ``columns`` selects
    the columns to append after the first-per-key choice (the order columns, for
    example, need not be stored).
    """
    spark = incoming.sparkSession
    if existing is None:
        # Another session (a stream's batch, another job) may have appended since
        # this session listed the table's files.
        spark.catalog.refreshTable(table)
    target = existing if existing is not None else spark.table(table)
    candidates = first_per_key(incoming, keys, dedupe_order) if dedupe_order else incoming
    if columns:
        candidates = candidates.select(*columns)
    fresh = materialize(new_records(target.select(*keys), candidates, keys))
    inserted = fresh.count()
    if inserted:
        append_table(fresh, table)
    return AppendResult(table, fresh, inserted)


@dataclass
class Feed:
    """One routed source of a daily load: rows, the transform to table rows, the target and its keys."""

    name: str
    source: Callable[[], DataFrame]
    transform: Callable[[DataFrame], DataFrame]
    table: str
    keys: Sequence[str]
    dedupe_order: Sequence[str] | None = None
    fits: Callable[[DataFrame], Column] | None = None
    references: Sequence[tuple[str, str]] = ()


def load_feeds(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    """Load each feed incrementally, in the given order.

    Rows for which the feed's ``fits`` test is false (values that the table's
    column types cannot hold) are set aside and counted instead of failing the
    load, and so are rows whose ``references`` (column, table) find no row with
    that key in the stored table: a dimension row set aside by an earlier feed
    must not leave fact rows pointing at nothing.  Returns ``feed, table_name, inserted, rejected`` per feed.
    """
    report = []
    for feed in feeds:
        rows = materialize(feed.transform(feed.source()))
        rejected = 0
        if feed.fits is not None:
            ok = F.coalesce(feed.fits(rows), F.lit(False))
            rejected = rows.where(~ok).count()
            rows = rows.where(ok)
        if feed.references:
            kept = rows
            for col, table in feed.references:
                spark.catalog.refreshTable(table)
                known = spark.table(table).select(F.col(col).alias("__ref")).distinct()
                kept = kept.join(known, kept[col] == known["__ref"], "left_semi")
            kept = materialize(kept)
            rejected += rows.count() - kept.count()
            rows = kept
        result = append_new(rows, feed.table, feed.keys, feed.dedupe_order)
        report.append((feed.name, feed.table.split(".")[-1], result.inserted, rejected))
    return spark.createDataFrame(report, "feed string, table_name string, inserted bigint, rejected bigint")
