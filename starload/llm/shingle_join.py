"""Exact Jaccard join of texts on word shingles, with filters under several token orders.

Two sets of Jaccard similarity t differ in at most (1 - t) / (1 + t) of their
joint size.  Take one more order of all shingles than that, where order k puts the
shingles of class k first.  Each difference disturbs the beginning of one order
only, so two similar sets begin alike under at least one of them.  Texts that do
are linked into groups.

Similar sets also share a shingle among the first n - ceil(t * n) + 1 under ANY
order.  So inside a group, only pairs that share such a prefix shingle under each
of ``ORDERS`` further orders are candidates, and only those are compared in full.

No pair of texts is ever a row before it is known to be linked, and a group of
linked texts returns a spanning tree, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.components import linked_components
from starload.llm.decontamination import ranges
from starload.llm.text import SPACES, Piece, byte_values, find_words, mixed, pieces, table, without
from starload.session import broadcast_if_small, materialize

WORDS, PERCENT = 4, 85
"""Words of a shingle and least similarity of linked texts, unless the caller names others."""
CORPUS_WORDS, CORPUS_PERCENT = 5, 80
"""The same for the removal of near duplicates from a corpus, which also takes looser copies, such as a text with a long addition."""
ORDERS = 2
BLOCK_SHINGLES = 1_000_000
"""Shingles that one task compares with each other at once."""

IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False
VALUES = byte_values(lower=True)

Emit = Callable[[np.ndarray, list[np.ndarray]], list]


def shingle_sets(piece: Piece, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    words = find_words(piece, IS_WORD, VALUES)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    rolled = mixed(sum(padded[k : k + len(words.hashes)] * factors[k] for k in range(size)))
    for first, last in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if last - first >= size:
            yield np.unique(rolled[first : last - size + 1])
        else:
            few = words.hashes[first:last]
            yield mixed((few * factors[: len(few)]).sum(keepdims=True) + np.uint64(len(few))) if len(few) else few


def _over_sets(docs: DataFrame, schema: str, words: int, emit: Emit) -> DataFrame:
    """Apply ``emit`` to the ids and sets of ``words``-word shingles of bounded pieces of ``docs``; it returns one array per column."""
    target = docs.sparkSession.createDataFrame([], schema).schema
    names = target.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for piece in pieces(batch.column("text")):
                columns = emit(ids[piece.first : piece.first + len(piece.offsets) - 1], list(shingle_sets(piece, words)))
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return docs.select("doc_id", "text").mapInArrow(run, target)


def _summaries(ids: np.ndarray, sets: list[np.ndarray]) -> list:
    """Size and a 128-bit digest of each set."""
    high = [int(s.sum()) if len(s) else 0 for s in sets]
    low = [int(mixed(s + np.uint64(11)).sum()) if len(s) else 0 for s in sets]
    return [ids, np.array([len(s) for s in sets], np.int64), np.array(high, np.uint64).view(np.int64), np.array(low, np.uint64).view(np.int64)]


def _size_bounds(largest: int, percent: int) -> np.ndarray:
    """Lower bounds of size classes such that similar sets lie in the same class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array([*bounds, bounds[-1] * 100 // percent + 1, 1 << 62])


def beginnings(sets: list[np.ndarray], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of how each set begins under every order, and the sets' numbers.

    Sets of neighbouring size classes use the larger one's orders, so a set has the
    signatures of its own class and of the next.  A class with few shingles of the
    set often agrees by chance, in any two texts with a phrase in common.  So a set
    has only its largest classes as signatures (of equal size, those with the
    highest hash), one more than its differences to any similar set.  Of two similar
    sets, take the one whose smallest signature is the larger: the other agrees in
    one of its classes, and has that as a signature too.  An order whose class of
    shingles a set lacks says nothing; where so many are missing that a similar set
    could agree on those alone, the set's prefix shingles are signatures as well.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = _size_bounds(int(sizes.max(initial=1)), percent)
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    place, content = mixed(shingles ^ np.uint64(0x5DEECE66D)), mixed(shingles + np.uint64(77))
    found, sparse = [], np.zeros(len(sets), bool)
    for step in (0, 1):
        level = np.searchsorted(bounds, sizes, "right") - 1 + step
        most = 2 * (100 - percent) * (bounds[np.minimum(level + 1, len(bounds) - 1)] - 1) // (100 + percent)
        orders = most + 1 + most // 4 + (most > 0)
        first = np.cumsum(orders) - orders
        slot = first[owner] + (place % orders[owner].astype(np.uint64)).astype(np.int64)
        by_slot = np.argsort(slot, kind="stable")
        cuts = np.flatnonzero(np.diff(slot[by_slot], prepend=-1))
        text, order = owner[by_slot[cuts]], slot[by_slot[cuts]]
        key = ((order - first[text]) << 20 | level[text]).astype(np.uint64)
        signature = mixed(np.add.reduceat(content[by_slot], cuts) ^ mixed(key)) if len(cuts) else content
        # A similar set has at most 100 / percent times the size, so it differs in no more than this many shingles.
        differences = np.minimum(most, sizes * (100 - percent) // percent)
        sparse |= np.bincount(text, minlength=len(sets)) <= differences
        largest = np.lexsort((~signature, -np.diff(cuts, append=len(slot)), text))
        kept = largest[np.arange(len(text)) - np.searchsorted(text, text) <= differences[text]]
        found.append((signature[kept], text[kept]))
    few = sparse[owner]
    first_few = prefixes(shingles[few], sizes[sparse], 0, percent)
    found.append((mixed(shingles[few][first_few] + np.uint64(177)), owner[few][first_few]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def prefixes(shingles: np.ndarray, sizes: np.ndarray, order: int, percent: int) -> np.ndarray:
    """Which shingles (all sets' in a row) belong to the prefix of their set under one order."""
    seed = mixed(np.array([order + 101], np.uint64))[0]
    by_place = np.lexsort((mixed(shingles ^ seed), np.repeat(np.arange(len(sizes)), sizes)))
    inside = np.zeros(len(shingles), bool)
    inside[by_place] = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes) <= np.repeat(sizes - (percent * sizes + 99) // 100, sizes)
    return inside


def _candidate_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, component``: texts connected by common beginnings; texts alone are left out.

    Every text of a signature is linked to the first, which takes one row each.  A
    task first links its own texts and passes on one of them, so frequent signatures
    stay small.
    """
    def emit(ids: np.ndarray, sets: list[np.ndarray]) -> list:
        found, text = beginnings(sets, percent)
        order = np.argsort(found, kind="stable")
        found, text = found[order], ids[text[order]]
        same = found[1:] == found[:-1]
        head = np.concatenate([[True], ~same])[: len(found)]
        first = text[np.maximum.accumulate(np.where(head, np.arange(len(text)), 0))]
        links = np.unique(np.stack([first[~head], text[~head]]), axis=1)
        before = pa.array(np.concatenate([links[0], np.zeros(head.sum(), np.int64)]), mask=np.arange(links.shape[1] + head.sum()) >= links.shape[1])
        return [np.concatenate([mixed(links[1].astype(np.uint64)), found[head]]).view(np.int64), np.concatenate([links[1], text[head]]), before]

    group = Window.partitionBy("signature", F.col("before").isNull()).orderBy("doc_id")
    found = _over_sets(docs, "signature long, doc_id long, before long", words, emit)
    links = found.withColumn("before", F.coalesce("before", F.first("doc_id").over(group))).where("before != doc_id")
    return linked_components(materialize(links.select(F.col("before").alias("a"), F.col("doc_id").alias("b")).distinct()))


def _split_large(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """``groups`` with those too large for one task cut into texts connected by their rarest shingles.

    The more texts there are, the more of them are tied together by chance phrases,
    and all blocks of a group are compared with each other.  Similar sets share a
    prefix shingle under any order, so also with the rarest first.  There a text
    without similar ones has mostly shingles of its own, which tie it to nothing.
    """
    def emit(ids: np.ndarray, sets: list[np.ndarray]) -> list:
        sizes = np.array([len(s) for s in sets], np.int64)
        return [np.repeat(ids, sizes), np.repeat(sizes, sizes), np.concatenate(sets).view(np.int64)]

    total = groups.groupBy("component").agg(F.sum("n_shingles").alias("total")).where(2 * F.col("total") >= BLOCK_SHINGLES)
    large = materialize(groups.join(total.select("component"), "component", "left_semi"))
    if large.isEmpty():
        return groups
    wanted = broadcast_if_small(large.select("node"), byte_limit=32 << 20)
    rows = _over_sets(docs.join(wanted, docs["doc_id"] == wanted["node"], "left_semi"), "doc_id long, size long, shingle long", words, emit)
    shared = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shingle")
    text = Window.partitionBy("doc_id")
    place = F.col("size") - F.count("*").over(text) + F.row_number().over(text.orderBy("texts", "shingle"))
    prefix = materialize(shared.withColumn("place", place).where(f"place <= size - ({percent} * size + 99) div 100 + 1").select("shingle", "doc_id"))
    links = prefix.join(prefix.groupBy("shingle").agg(F.min("doc_id").alias("a")), "shingle").where("a != doc_id")
    split = linked_components(materialize(links.select("a", F.col("doc_id").alias("b")).distinct()))
    small = groups.join(total.select("component"), "component", "left_anti")
    return materialize(small.unionByName(split.join(large.select("node", "n_shingles"), "node")))


def _links(batch: pa.Table, percent: int) -> pa.Table:
    """Each linked text of one block pair with the smallest id that links lead to there."""
    batch = batch.sort_by("doc_id")
    ids, side = batch.column("doc_id").to_numpy(), batch.column("side").to_numpy()
    lists = batch.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(ids)), sizes)
    shingles = lists.flatten().to_numpy().view(np.uint64)
    _, token = np.unique(shingles, return_inverse=True)

    def index(inside: np.ndarray) -> tuple[np.ndarray, ...]:
        """Texts of each shingle, where its texts begin and how many they are, over some of the entries."""
        counts = np.bincount(token[inside], minlength=token.max(initial=0) + 1)
        entries = np.flatnonzero(inside)
        return inside, owner[entries[np.argsort(token[entries], kind="stable")]], np.cumsum(counts) - counts, counts

    def shared(i: int, table: tuple[np.ndarray, ...]) -> np.ndarray:
        """How many entries each text has in common with text ``i``."""
        inside, texts, first, counts = table
        own = token[ends[i] - sizes[i] : ends[i]][inside[ends[i] - sizes[i] : ends[i]]]
        own = own[counts[own] > 1]
        return np.bincount(texts[ranges(first[own], counts[own])], minlength=len(ids))

    filters, whole = [index(prefixes(shingles, sizes, k, percent)) for k in range(ORDERS)], index(np.ones(len(shingles), bool))
    ends = np.cumsum(sizes)
    root = list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    both = side.min() != side.max() if len(side) else False
    for i in range(len(ids)):
        if both and side[i]:
            continue
        near = np.logical_and.reduce([shared(i, f) > 0 for f in filters])
        near[i] = False
        if not near.any():
            continue
        common = shared(i, whole)
        near &= 100 * common >= percent * (sizes[i] + sizes - common)
        for j in np.flatnonzero(near & (side == 1) if both else near).tolist():
            if (a := top(i)) != (b := top(j)):
                root[max(a, b)] = min(a, b)
    tops = np.array([top(i) for i in range(len(ids))], np.int64)
    linked = np.flatnonzero(tops != np.arange(len(ids)))
    return pa.table({"a": ids[tops[linked]], "b": ids[linked]})


def _linked(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, component`` for the texts that links lead from one to another, inside the groups.

    Small groups share a task.  A large group is cut into blocks, and each pair of
    blocks is compared in a task of its own.
    """
    def emit(ids: np.ndarray, sets: list[np.ndarray]) -> list:
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        return [ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))]

    sizes = materialize(groups.groupBy("component").agg(F.sum("n_shingles").alias("total")))
    packs = 1 + int(sizes.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]) // BLOCK_SHINGLES
    placed = groups.join(sizes, "component").select(
        F.col("node").alias("_node"), (F.floor(2 * F.col("total") / BLOCK_SHINGLES) + 1).alias("blocks"),
        F.when(F.col("total") * 2 < BLOCK_SHINGLES, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(-1 - F.abs("component")).alias("pack"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("_node"), F.col("blocks")))
    wanted = broadcast_if_small(placed, byte_limit=32 << 20)
    kept = docs.join(wanted.select("_node"), docs["doc_id"] == wanted["_node"], "left_semi")
    sets = _over_sets(kept, "doc_id long, shingles array<long>", words, emit).join(wanted, F.col("doc_id") == F.col("_node"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).select(
        "pack", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "doc_id", "shingles")
    links = materialize(pairs.groupBy("pack", "i", "j").applyInArrow(lambda batch: _links(batch, percent), "a long, b long"))
    if placed.where("blocks > 1").isEmpty():  # every group was compared in one task, which has seen all of its links
        return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return linked_components(links)


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Texts are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` hundredths.  ``component_id`` is the smallest
    ``doc_id`` that links lead to.  Texts with equal sets are linked.  Null and empty texts, and texts of white space only,
    have no shingles and no links.  Rows that repeat an id count as one document.
    Rows without an id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rows = materialize(_over_sets(docs, "doc_id long, n_shingles long, high long, low long", words, _summaries))
    digest = ["n_shingles", "high", "low"]
    classes = materialize(rows.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("class_id")))
    single = docs.dropDuplicates(["doc_id"]) if rows.count() > rows.select("doc_id").distinct().count() else docs
    copies = rows.join(classes.hint("merge"), digest, "left").where("class_id is null or class_id != doc_id").select("doc_id")
    single = without(single, materialize(copies))
    kept = classes.select(F.col("class_id").alias("node"), "n_shingles")

    groups = materialize(_candidate_groups(single, words, percent).join(kept, "node"))
    components = _linked(single, _split_large(single, groups, words, percent), words, percent)
    final = materialize(classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        *digest, F.coalesce("component", "class_id").alias("component_id")))
    return rows.join(final.hint("merge"), digest, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate texts over all ``documents``."""
    return near_duplicate_groups(table(spark, folder, "documents"), WORDS, PERCENT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id."""
    return without(docs, near_duplicate_groups(docs, CORPUS_WORDS, CORPUS_PERCENT).where("doc_id != component_id"))
