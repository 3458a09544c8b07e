"""Shared helpers: corpus tables, row filters by document id, and word hashes over Arrow text in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import broadcast_if_small, materialize

PIECE_BYTES = 1 << 21
"""Text bytes that a task looks at together; a single longer text forms a piece of its own."""

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
SPACES = b" \t\n\v\f\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``; rows without an id stay.

    The ids are broadcast only when a count proves them few; otherwise both sides
    are shuffled by id.
    """
    # The ids are stored first: the count would otherwise work out the decisions a second time.
    ids = broadcast_if_small(materialize(dropped.select(F.col("doc_id").alias("_dropped_id")).distinct()), byte_limit=32 << 20)
    return docs.join(ids, docs["doc_id"] == ids["_dropped_id"], "left_anti")


class Piece(NamedTuple):
    """Consecutive texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` are the UTF-8 bytes of row ``first + i``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a text column into pieces of about ``limit`` bytes without copying the text; null counts as empty."""
    if len(column) == 0:
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield Piece(first, at[first : last + 1] - at[first], raw[at[first] : at[last]])
        first = last


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(size, BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``powers`` for at least ``size`` positions; few distinct table sizes keep the cache useful."""
    return powers(1 << max(int(size).bit_length(), 21))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(lower: bool, seed: int = 7) -> np.ndarray:
    """A random odd 64-bit value per byte; ``lower`` gives A-Z the values of a-z."""
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


class Words(NamedTuple):
    """Words of a piece: byte positions, 64-bit hashes, and ``rows[i]:rows[i + 1]`` as the words of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def find_words(piece: Piece, is_word: np.ndarray, values: np.ndarray) -> Words:
    """Maximal runs of word bytes in each text, with a hash of their bytes."""
    data, offsets = piece.data, piece.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    edge_in, edge_out = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    edge_in[filled] = inside[filled + 1]
    if len(filled) > 1:
        edge_out[filled[1:] - 1] = inside[filled[1:]]
    starts, ends = np.flatnonzero(edge_in), np.flatnonzero(edge_out) + 1
    up, down = power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))
