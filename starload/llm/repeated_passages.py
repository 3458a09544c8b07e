"""Removal of long passages that repeat anywhere in the corpus, by prefix-free parsing.

A rolling hash picks trigger positions from the text alone: in every window of
``LENGTH`` bytes the smallest hash of ``GRAM`` bytes is its trigger.  Windows in a
row that have the same trigger form a phrase.  Equal windows have equal triggers,
wherever they stand, so the phrases of one trigger string hold all windows that
can be equal.  Grouping the phrases by hashes of their trigger string and content
brings equal ones together, so no suffix array is needed:

- a trigger string that occurs once has no repeated window;
- a phrase that equals its neighbour in this grouping is repeated as a whole, so
  copies and repetitive text never reach the level of single windows;
- only of phrases that differ although their triggers agree, mostly at the ends
  of passages, the single windows are sorted and compared with their neighbours.

Phrases and windows that repeat within the block of texts a task looks at are
found there: they leave as merged spans, and one row stands for them in the
sort.  A passage in a third of all texts, or a long run of one character, then
costs one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.decontamination import ranges
from starload.llm.text import Piece, byte_values, mixed, pieces, power_tables, table
from starload.session import materialize

LENGTH, GRAM = 200, 64
VALUES = byte_values(lower=False, seed=23)
BROADCAST_SPANS = 1_000_000
"""Up to this many spans (24 bytes each) are sent to the tasks; more are joined through a shuffle."""


class Hashes:
    """Hashes of any substring of a piece, from prefix sums."""

    def __init__(self, piece: Piece):
        up, self.down = power_tables(len(piece.data))
        self.sums = np.zeros(len(piece.data) + 1, np.uint64)
        np.cumsum(VALUES[piece.data] * up[: len(piece.data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    size = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:size], from_start[width - 1 : width - 1 + size])


def phrases(piece: Piece) -> tuple[np.ndarray, ...]:
    """Phrases of a piece: text number, first window, windows after it, trigger hash and content hash."""
    size = len(piece.data)
    long_enough = np.diff(piece.offsets) >= LENGTH
    if not long_enough.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = Hashes(piece)
    at = np.arange(size - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # The low bits hold the position from the end, so that of equal hashes the last is the trigger.
    bits = np.uint64(size.bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    smallest = sliding_minimum((grams & ~low) | (low - at.astype(np.uint64)), LENGTH - GRAM + 1)
    first = piece.offsets[:-1][long_enough]
    window = ranges(first, piece.offsets[1:][long_enough] - LENGTH - first + 1)
    trigger = (low - (smallest[window] & low)).astype(np.int64)
    cut = np.flatnonzero((trigger[1:] != trigger[:-1]) | (window[1:] != window[:-1] + 1))
    begin, end = window[np.concatenate([[0], cut + 1])], window[np.concatenate([cut, [len(window) - 1]])]
    anchor = trigger[np.concatenate([[0], cut + 1])]
    content = mixed(hashes.of(begin, end + LENGTH) + ((anchor - begin) * 1000 + end - begin).astype(np.uint64))
    text = np.searchsorted(piece.offsets, begin, "right") - 1
    return text, begin - piece.offsets[text], end - begin, grams[anchor], content


def _one_per_class(ids: np.ndarray, text: np.ndarray, first: np.ndarray, more: np.ndarray,
                   known: np.ndarray, group: np.ndarray, member: np.ndarray) -> pa.RecordBatch:
    """One row per ``group`` and ``member`` hash of a piece, and a ``span`` row per run of those found more than once.

    The input is sorted by text and position.  A span row has a group of its own.
    """
    _, kept, label, counts = np.unique(mixed(group ^ mixed(member)), return_index=True, return_inverse=True, return_counts=True)
    repeated = counts[label] > 1
    covered = np.flatnonzero(repeated & ~known)
    start, end, owner = first[covered], (first + more)[covered] + LENGTH, text[covered]
    fresh = np.ones(len(covered) + 1, bool)
    fresh[1:-1] = (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])
    start, end, owner = start[fresh[:-1]], end[fresh[1:]], ids[owner[fresh[:-1]]]
    spread = mixed(mixed(owner.astype(np.uint64)) + start.astype(np.uint64))
    columns = {
        "doc_id": (ids[text[kept]], owner), "first": (first[kept], start), "more": (more[kept], end - start - LENGTH),
        "known": ((known | repeated)[kept], np.ones(len(start), bool)), "span": (np.zeros(len(kept), bool), np.ones(len(start), bool)),
        "group": (group[kept].view(np.int64), spread.view(np.int64)), "member": (member[kept].view(np.int64), np.zeros(len(start), np.int64))}
    return pa.RecordBatch.from_pydict({name: np.concatenate(parts) for name, parts in columns.items()})


CLASSES = "doc_id long, first long, more long, known boolean, span boolean, group long, member long"


def _phrases_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases, grouped by trigger, with their content."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for piece in pieces(batch.column("text")):
            text, first, more, trigger, content = phrases(piece)
            yield _one_per_class(ids[piece.first :], text, first, more, np.zeros(len(text), bool), trigger, content)


def _windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the phrases listed with each text, grouped by content, with their trigger."""
    for batch in batches:
        ids, listed = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("phrases")
        for piece in pieces(batch.column("text")):
            part = listed.slice(piece.first, len(piece.offsets) - 1)
            text = np.repeat(np.arange(len(part)), np.diff(part.offsets.to_numpy()))
            first, more, trigger, known = (c.to_numpy(zero_copy_only=False) for c in part.flatten().flatten())
            start = ranges(first + piece.offsets[text], more + 1)
            phrase = np.repeat(np.arange(len(text)), more + 1)
            yield _one_per_class(
                ids[piece.first :], text[phrase], start - piece.offsets[text[phrase]], np.zeros(len(start), np.int64),
                known[phrase].astype(bool), Hashes(piece).of(start, start + LENGTH), trigger[phrase].view(np.uint64))


def _with_lists(docs: DataFrame, rows: DataFrame, how: str, name: str, columns: list[str]) -> DataFrame:
    """``docs`` with the rows of each document as an array; a small ``rows`` is broadcast after a count."""
    lists = rows.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))
    side = F.broadcast(lists) if rows.count() <= BROADCAST_SPANS else lists
    return docs.join(side, docs["doc_id"] == side["_id"], how).select("doc_id", "text", name)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: the maximal byte runs covered by strings of ``LENGTH`` bytes that also start elsewhere."""
    order = Window.partitionBy("span", "group").orderBy("member")
    beside = {"before": F.lag("member").over(order), "after": F.lead("member").over(order)}
    equal = F.coalesce(F.col("member") == F.col("before"), F.lit(False)) | F.coalesce(F.col("member") == F.col("after"), F.lit(False))

    found = docs.mapInArrow(_phrases_of, CLASSES).withColumns(beside)
    found = materialize(found.where("span or before is not null or after is not null").withColumn("known", F.col("known") | equal))
    # One or two phrases stand for all equal ones when others with their trigger differ.
    unclear = found.where("before != member or after != member").select("doc_id", "first", "more", F.col("group").alias("trigger"), "known")
    windows = _with_lists(docs, unclear, "inner", "phrases", ["first", "more", "trigger", "known"]).mapInArrow(_windows_of, CLASSES)
    single = windows.withColumns(beside).where(F.col("span") | (~F.col("known") & equal))

    covered = found.where("known").unionByName(single).select(
        "doc_id", F.col("first").alias("start"), (F.col("first") + F.col("more") + LENGTH).alias("end"))
    along = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    runs = covered.withColumn("fresh", (F.col("start") > F.coalesce(reach, F.lit(-1))).cast("int"))
    runs = runs.withColumn("run", F.sum("fresh").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            spans = [[(s["start"], s["end"]) for s in row or []] for row in part.column("spans").to_pylist()]
            kept = []
            for text, cuts in zip(part.column("text").to_pylist(), spans):
                data, left, out = (text or "").encode(), 0, []
                for start, end in cuts:
                    out.append(data[left:start])
                    left = end
                kept.append(b"".join([*out, data[left:]]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("spans"), pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, spans, kept`` for every row: the byte spans removed (null if none) and the remaining UTF-8 bytes.

    Every byte goes that lies in a string of ``LENGTH`` bytes which also starts at
    another place in the corpus, in the same text or another, overlaps included; no
    occurrence is spared.  Null counts as empty, and shorter texts stay whole.
    Ids must be distinct; rows that repeat an id have to repeat its text.  Rows
    without an id stay whole and are not compared with others.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = materialize(repeated_spans(docs.where("doc_id is not null")))
    return _with_lists(docs, spans, "left", "spans", ["start", "end"]).mapInArrow(
        _cut, "doc_id long, spans array<struct<start long, end long>>, kept binary")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans that repeated passages take up in each document, and a digest of what remains."""
    removed = F.aggregate(F.coalesce("spans", F.array().cast("array<struct<start long, end long>>")), F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
