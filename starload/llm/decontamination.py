"""Benchmark passages in training texts, found with an FM-index per shard.

A shard is a bounded block of texts inside a task.  Its words are numbered by the
benchmark's vocabulary; words that no benchmark item has can be in no match, so a
run of them is one separator, and stretches too short for any window are left
out.  The shard's suffixes are sorted, the Burrows-Wheeler transform goes into a
wavelet tree, and all benchmark windows are searched backwards at once through
its ranks.  Matching
rows are located by walking to sampled suffix positions, and the words that they
cover are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starload.llm.text import Piece, Words, byte_values, find_words, pieces, table
from starload.session import materialize

WINDOW = 10
SHARD_BYTES = 2 << 20
PART_BYTES = 2 << 20
SAMPLE_STEP = 4

IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
VALUES = byte_values(lower=True)


class Windows(NamedTuple):
    """Distinct windows of the benchmark, as rows of word numbers padded with 0 in front, and the items that hold them."""

    vocabulary: np.ndarray  # sorted word hashes; word number k + 2 is vocabulary[k]
    words: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def benchmark_windows(rows: list[tuple[str, str]], size: int = WINDOW) -> Windows:
    """Windows of ``size`` consecutive words of each item; a shorter item is one window, one without words has none."""
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in rows:
        for piece in pieces(pa.array([text or ""], pa.string())):
            hashes = find_words(piece, IS_WORD, VALUES).hashes.tolist()
            for i in range(max(1, len(hashes) - size + 1) if hashes else 0):
                found.setdefault(tuple(hashes[i : i + size]), set()).add(item)
    vocabulary = np.unique(np.array([h for w in found for h in w], np.uint64))
    words = np.zeros((len(found), size), np.int64)
    for row, window in zip(words, found):
        row[size - len(window) :] = np.searchsorted(vocabulary, np.array(window, np.uint64)) + 2
    return Windows(vocabulary, words, np.array([len(w) for w in found], np.int64), [sorted(i) for i in found.values()])


class WaveletTree:
    """Ranks of symbols in a sequence: per bit of the symbols, the sequence stably sorted by the higher bits."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels, self.bits = [], bits
        for bit in reversed(range(bits)):
            ones = (sequence >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, counts, len(sequence) - counts[-1]))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position given with it."""
        starts = np.zeros_like(ends)
        for bit, counts, zeros in self.levels:
            one = ((symbols >> bit) & 1).astype(bool)
            starts = np.where(one, zeros + counts[starts], starts - counts[starts])
            ends = np.where(one, zeros + counts[ends], ends - counts[ends])
        return ends - starts


class FMIndex:
    """Search index of a sequence of symbols from 1 on."""

    def __init__(self, sequence: np.ndarray, alphabet: int):
        text = np.concatenate([sequence, [0]]).astype(np.int64)
        size, reach = len(text), 1
        order, rank = np.argsort(text, kind="stable"), text
        # Prefix doubling, until no two suffixes are alike.
        while True:
            following = np.zeros(size, np.int64)
            following[: max(0, size - reach)] = rank[reach:] + 1
            key = rank * (max(size, alphabet) + 2) + following
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            rank = np.empty_like(order)
            rank[order] = fresh
            reach *= 2
            if fresh[-1] == size - 1:
                break
        self.size = size
        self.sampled = np.where(order % SAMPLE_STEP == 0, order, -1)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet + 1))])
        self.tree = WaveletTree(self.last, max(1, int(alphabet).bit_length()))

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that start with each window; a window's leading zeros are not part of it."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), self.size, np.int64)
        for symbols in windows.T[::-1]:
            live = np.flatnonzero((symbols > 0) & (low < high))
            s = symbols[live]
            low[live] = self.before[s] + self.tree.rank(s, low[live])
            high[live] = self.before[s] + self.tree.rank(s, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in these rows: steps back through the text until a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(self.sampled[rows] < 0)):
            symbols = self.last[rows[open_]]
            rows[open_] = self.before[symbols] + self.tree.rank(symbols, rows[open_])
            steps[open_] += 1
        return self.sampled[rows] + steps


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``starts`` and hold ``counts`` numbers."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def find_windows(words: Words, known: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where windows occur, and which windows; none crosses from one text into the next."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(known.words) or not len(words.hashes):
        return none
    at = np.minimum(np.searchsorted(known.vocabulary, words.hashes), len(known.vocabulary) - 1)
    hit = known.vocabulary[at] == words.hashes
    breaks = np.zeros(len(hit) + 1, bool)
    breaks[words.rows] = True
    starts = np.flatnonzero(hit & (breaks[:-1] | ~np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit & (breaks[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
    long_enough = ends - starts >= known.lengths.min()
    starts, sizes = starts[long_enough], (ends - starts)[long_enough]
    if not len(starts):
        return none
    # Each stretch is followed by a separator, which is no word of any window.
    source = ranges(starts, sizes + 1)
    sequence = at[np.minimum(source, len(at) - 1)] + 2
    sequence[np.cumsum(sizes + 1) - 1] = 1
    index = FMIndex(sequence, len(known.vocabulary) + 1)
    low, high = index.search(known.words)
    found = np.flatnonzero(low < high)
    counts = (high - low)[found]
    return source[index.locate(ranges(low[found], counts))], np.repeat(found, counts)


def benchmark_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[Windows]:
    """The benchmark's windows in parts of about ``part_bytes`` of text, one after the other; an item is never split."""
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = size // part_bytes + 1
    for part in range(count):
        yield benchmark_windows([tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == part).collect()])


FOUND = "n_words long, n_hit long, spans array<struct<start long, end long>>, items array<string>"


def search(rows: DataFrame, benchmark: DataFrame, rest: bool = False, part_bytes: int = PART_BYTES) -> DataFrame:
    """Where benchmark windows occur in each ``text`` of ``rows``, which has one further column, ``row``.

    Returns ``row``, ``text``, ``n_words``, ``n_hit`` (words inside any window's
    occurrence), ``spans`` (to remove, as byte offsets in the UTF-8 text) and
    ``items`` (ids of the items found, sorted as strings).  With ``rest`` the text is
    what the spans leave, each stretch on a line of its own; otherwise it is null.
    A benchmark of more than ``part_bytes`` is searched for part by part, so that no
    more than one part has to fit into a task; the findings are stored in between.
    """
    spark = rows.sparkSession
    found = rows.select("row", "text", F.expr("cast(array() as array<struct<start long, end long>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    row_type = found.schema["row"]
    known = benchmark_parts(benchmark, part_bytes)
    part = next(known)
    while part is not None:
        following = next(known, None)
        found = _search_part(found, spark.sparkContext.broadcast(part), row_type, "whole" if following else "rest" if rest else "none")
        if following:
            found = materialize(found)
        part = following
    return found


def _search_part(rows: DataFrame, shared: Broadcast, row_type: StructField, text: str) -> DataFrame:
    """Add the findings of one benchmark part to those in ``spans`` and ``items``."""

    def shard(piece: Piece, known: Windows, spans: pa.ListArray, items: pa.ListArray) -> dict[str, list]:
        words = find_words(piece, IS_WORD, VALUES)
        at, window = find_windows(words, known)
        size, texts = len(words.hashes), len(piece.offsets) - 1
        base, earlier = np.repeat(piece.offsets[:-1], np.diff(spans.offsets.to_numpy())), spans.flatten()
        begin = np.searchsorted(words.starts, earlier.field("start").to_numpy() + base)
        end = np.searchsorted(words.ends, earlier.field("end").to_numpy() + base, "right")
        marks = np.bincount(np.concatenate([at, begin]), minlength=size + 1) - np.bincount(np.concatenate([at + known.lengths[window], end]), minlength=size + 1)
        covered = np.concatenate([[False], np.cumsum(marks)[:size] > 0, [False]])
        sums = np.concatenate([[0], np.cumsum(covered[1:-1])])
        breaks = np.zeros(size + 1, bool)
        breaks[words.rows] = True
        starts = np.flatnonzero(covered[1:-1] & (breaks[:-1] | ~covered[:-2]))
        ends = np.flatnonzero(covered[1:-1] & (breaks[1:] | ~covered[2:]))
        removed: list[list] = [[] for _ in range(texts)]
        for row, a, b in zip(np.searchsorted(words.rows, starts, "right") - 1, words.starts[starts], words.ends[ends]):
            removed[row].append({"start": int(a - piece.offsets[row]), "end": int(b - piece.offsets[row])})
        names = [set(i) for i in items.to_pylist()]
        pairs = np.unique((np.searchsorted(words.rows, at, "right") - 1) * max(1, len(known.items)) + window)
        for row, w in zip(*divmod(pairs, max(1, len(known.items)))):
            names[row].update(known.items[w])
        return {"n_words": np.diff(words.rows), "n_hit": np.diff(sums[words.rows]), "spans": removed, "items": list(map(sorted, names))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text"), SHARD_BYTES):
                row, whole, spans, items = (batch.column(c).slice(piece.first, len(piece.offsets) - 1) for c in ("row", "text", "spans", "items"))
                found = shard(piece, shared.value, spans, items)
                left = whole if text == "whole" else remaining(whole, found["spans"]) if text == "rest" else pa.nulls(len(whole), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [row, left, pa.array(found["n_words"], pa.int64()), pa.array(found["n_hit"], pa.int64()),
                     pa.array(found["spans"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(found["items"], pa.list_(pa.string()))], ["row", "text", "n_words", "n_hit", "spans", "items"])

    schema = StructType([row_type, StructField("text", StringType()), *StructType.fromDDL(FOUND)])
    return rows.select("row", "text", "spans", "items").mapInArrow(run, schema)


def remaining(texts: pa.Array, spans: list[list[dict]]) -> pa.Array:
    """The texts without the bytes of their spans; a line break stands where something was cut."""
    if not any(spans):
        return texts
    left = texts.to_pylist()
    for i, cuts in enumerate(spans):
        if cuts:
            data = left[i].encode()
            edges = [0, *(edge for cut in cuts for edge in (cut["start"], cut["end"])), len(data)]
            stretches = [data[a:b].decode().strip() for a, b in zip(edges[::2], edges[1::2])]
            left[i] = "\n".join(filter(None, stretches))
    return pa.array(left, texts.type)


def scan(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` of each document, as :func:`search` finds them.

    Null and empty texts have no words.  Repeated rows are searched and returned one
    by one.  Benchmark rows without words match nothing; a null ``item_id`` counts as
    an empty string.
    """
    return search(docs.select(F.col("doc_id").cast("long").alias("row"), "text"), benchmark, part_bytes=part_bytes).select(
        F.col("row").alias("doc_id"), "n_words", "n_hit", "spans", "items")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and from which items."""
    found = scan(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def cut_passages(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of their texts; a text of nothing else goes.

    All other rows stay as they are, repeated ones and those with null or empty
    texts included.  A column ``n_chars`` follows the new length of a cut text.
    """
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("row"), "text")
    found = search(packed, benchmark, rest=True, part_bytes=part_bytes).where("n_hit = 0 or n_hit < n_words")

    def column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        value = F.col(f"row.c{others.index(name)}")
        if name == "n_chars":
            value = F.when(F.col("n_hit") > 0, F.char_length("text").cast(docs.schema[name].dataType)).otherwise(value)
        return value.alias(name)

    return found.select(*map(column, docs.columns))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the passages that they share with the benchmark table of the folder."""
    return cut_passages(docs, table(spark, folder, "benchmark"))
