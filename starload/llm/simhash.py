"""Near duplicates by SimHash fingerprints, found with the general pigeonhole principle.

The 64 bits are dealt to m parts.  If two fingerprints differ in at most d bits and
the parts have thresholds that add up to d - m + 1, then some part differs in no
more bits than its threshold.  So only fingerprints that nearly agree in a part are
compared.  Bits that tend to differ together go to the same part, which leaves the
other parts more selective, and the thresholds (-1 leaves a part out) are the
cheapest ones by the comparisons that the bits' statistics predict.

A part with threshold t is looked up under its own value and under that value with
up to t of its ones cleared: two values that differ in t bits meet where each has
lost the ones that the other lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, exp, inf, lgamma
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import join_tops, linked_components
from starload.llm.text import SPACES, Piece, byte_values, find_words, pieces, table
from starload.session import broadcast_if_small, materialize

WORDS, SEED, BITS = 4, 42, 64
DISTANCE = 4
"""Most bits in which linked fingerprints differ."""
SHINGLES_AT_ONCE = 1 << 16
PACK_ROWS = 400_000
"""Looked-up values that one task compares."""
HOT_VALUE = 20_000
"""Fingerprints with one value beyond which they are cut into blocks that are compared pair by pair, each pair in a task."""
ROW_COST = 200
"""What it costs to store and sort a looked-up value, in comparisons."""

IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False
VALUES = byte_values(lower=True)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _shingle_hashes(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, repeats included, and the text that each belongs to."""
    words = find_words(piece, IS_WORD, VALUES)
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    spaced = np.full(len(ends) + int(lengths.sum()), 32, np.uint8)
    letters = np.ones(len(spaced), bool)
    letters[ends] = False
    spaced[letters] = LOWER[piece.data[IS_WORD[piece.data]]]

    counts = np.diff(words.rows)
    shingles = np.where(counts > 0, np.maximum(counts - WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = words.rows[owner] + np.arange(len(owner)) - (np.cumsum(shingles) - shingles)[owner]
    last = np.minimum(first + WORDS, words.rows[owner + 1]) - 1
    text, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    spans = zip((ends - lengths)[first].tolist(), ends[last].tolist())
    return np.fromiter((digest(text[i:j], SEED) for i, j in spans), np.uint64, len(owner)), owner


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values, "<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)


def text_fingerprints(piece: Piece) -> np.ndarray:
    """The fingerprint of each text: the bits that are set in over half of its shingles' hashes."""
    hashes, owner = _shingle_hashes(piece)
    texts = len(piece.offsets) - 1
    ones = np.zeros((texts, BITS), np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = owner[at : at + SHINGLES_AT_ONCE]
        heads = np.flatnonzero(np.diff(part, prepend=-1))
        ones[part[heads]] += np.add.reduceat(_bits(hashes[at : at + SHINGLES_AT_ONCE]), heads, axis=0, dtype=np.int64)
    majority = 2 * ones > np.bincount(owner, minlength=texts)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs``; a text without words has fingerprint 0, and so has null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                found = text_fingerprints(piece)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(piece.first, len(found)), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


class Part(NamedTuple):
    """Bits of a fingerprint, and in how many of them two values may differ to be compared."""

    bits: list[int]
    threshold: int


def _bit_statistics(values: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how often each two bits are set together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros(BITS * BITS + 1, np.int64)
        for batch in batches:
            bits = _bits(batch.column("fingerprint").to_numpy().view(np.uint64)).astype(np.float64)
            together[:-1] += (bits.T @ bits).astype(np.int64).ravel()
            together[-1] += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(together))), pa.array(together)], ["cell", "n"])

    cells = dict(values.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect())
    found = np.array([cells.get(cell, 0) for cell in range(BITS * BITS + 1)])
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def _share_within(threshold: int, width: int, mean: float, variance: float) -> float:
    """Share of all pairs that differ in at most ``threshold`` of ``width`` bits, by the beta-binomial law of this mean and variance."""
    rate = mean / width
    if threshold >= width or rate <= 0:
        return 1.0
    clustering = min(max((variance / (width * rate * (1 - rate)) - 1) / max(width - 1, 1), 1e-6), 1 - 1e-6)
    a, b = rate * (1 / clustering - 1), (1 - rate) * (1 / clustering - 1)
    whole = lgamma(a) + lgamma(b) - lgamma(a + b)
    return sum(comb(width, k) * exp(lgamma(k + a) + lgamma(width - k + b) - lgamma(width + a + b) - whole) for k in range(threshold + 1))


def _allot(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to ``total``; ``costs[i][t + 1]`` is the cost of threshold t for part i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        longer: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, more in enumerate(part, -1):
                if cost + more < longer.get(spent + threshold, (inf,))[0]:
                    longer[spent + threshold] = cost + more, [*chosen, threshold]
        best = longer
    return best.get(total, (inf, []))


def plan_parts(count: int, together: np.ndarray, distance: int = DISTANCE) -> list[Part]:
    """Parts and thresholds with the least predicted work for ``count`` fingerprints with these bit statistics."""
    both = together / max(count, 1)
    set_ = both.diagonal()
    only = set_[:, None] - both
    differ = 2 * (both * (1 - both - only - only.T) + only * only.T)
    tied = np.abs(differ - np.outer(differ.diagonal(), differ.diagonal()))
    plans = []
    for parts in range(1, distance + 2):
        free, groups = list(range(BITS)), []
        for width in (len(part) for part in np.array_split(np.arange(BITS), parts)):
            group = [free.pop(0)]
            while len(group) < width:
                group.append(free.pop(int(np.argmax(tied[np.ix_(group, free)].sum(0)))))
            groups.append(group)
        costs = []
        for group in groups:
            mean = differ.diagonal()[group].sum()
            variance = differ[np.ix_(group, group)].sum() - mean**2
            rows = np.cumsum([comb(len(group) // 2, k) for k in range(distance + 1)])
            costs.append([0.0, *(count * (ROW_COST * float(rows[t]) + count / 2 * _share_within(2 * t, len(group), mean, variance)) for t in range(distance + 1))])
        plans.append((*_allot(costs, distance - parts + 1), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    return [Part(group, threshold) for group, threshold in zip(groups, thresholds) if threshold >= 0]


def looked_up(values: np.ndarray, parts: list[Part]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Part number, the values looked up in it and the fingerprints that have them."""
    for number, part in enumerate(parts):
        own = values & np.uint64(sum(1 << b for b in part.bits))
        for cleared in range(part.threshold + 1):
            for ones in combinations(part.bits, cleared):
                mask = np.uint64(sum(1 << b for b in ones))
                has = own & mask == mask
                yield number, own[has] ^ mask, values[has]


def _near(batch: pa.Table, distance: int) -> pa.Table:
    """Links that connect the near fingerprints among those with equal values, as a spanning forest."""
    part, value, found = (batch.column(name).to_numpy() for name in ("part", "value", "fingerprint"))
    order = np.lexsort((value, part))
    part, value, found = part[order], value[order], found[order].view(np.uint64)
    nodes, node = np.unique(found, return_inverse=True)
    top = np.arange(len(nodes))
    heads = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(value, prepend=0) != 0) | (np.arange(len(part)) == 0))
    ends = np.repeat(np.append(heads[1:], len(part)), np.diff(np.append(heads, len(part))))
    step, at = 1, np.arange(len(part))
    while len(at := at[at + step < ends[at]]):
        near = at[np.bitwise_count(found[at] ^ found[at + step]) <= distance]
        join_tops(top, node[near], node[near + step])
        step += 1
    linked = np.flatnonzero(top != np.arange(len(nodes)))
    return pa.table({"a": nodes[top[linked]].view(np.int64), "b": nodes[linked].view(np.int64)})


def near_links(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values with no more than ``distance`` differing bits between them."""
    count, together = _bit_statistics(values)
    parts = plan_parts(count, together, distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, own, found in looked_up(batch.column("fingerprint").to_numpy().view(np.uint64), parts):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), number)), pa.array(own.view(np.int64)), pa.array(found.view(np.int64))], ["part", "value", "fingerprint"])

    rows = values.select("fingerprint").mapInArrow(run, "part long, value long, fingerprint long")
    sizes = materialize(rows.groupBy("part", "value").count())
    packs = 1 + int(sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]) // PACK_ROWS
    hot = broadcast_if_small(sizes.where(F.col("count") > HOT_VALUE).select("part", "value", (F.floor(F.col("count") / HOT_VALUE) + 1).alias("blocks")))
    key = F.xxhash64("part", "value")
    placed = rows.join(hot, ["part", "value"], "left").withColumns({
        "blocks": F.coalesce("blocks", F.lit(1)),
        "pack": F.when(F.col("blocks").isNull(), F.pmod(key, F.lit(packs))).otherwise(-1 - F.abs(F.shiftright(key, 1)))})
    placed = placed.withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = placed.where("blocks = 1 or block != other").select("pack", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "part", "value", "fingerprint")
    return materialize(pairs.groupBy("pack", "i", "j").applyInArrow(lambda batch: _near(batch, distance), "a long, b long"))


def fingerprint_groups(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null and empty
    texts, and texts of white space only, have fingerprint 0 and are linked like
    any other.  Rows without an id have a fingerprint and take part; their
    ``component_id`` is null only if no row that links lead to has an id.  Rows
    that repeat an id or a text are linked with each other.
    """
    rows = materialize(fingerprints(docs))
    classes = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = linked_components(near_links(classes, distance)).withColumnRenamed("node", "fingerprint")
    joined = materialize(classes.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(joined.join(firsts, "component").select("fingerprint", "component_id"))
    return rows.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document; the fingerprint is written as 16 hexadecimal digits."""
    found = fingerprint_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
