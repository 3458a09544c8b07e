"""Ranked search of whole texts for the terms of query texts, by the Best Position Algorithm.

Each task holds the impact lists of its own documents: for every query term, the
documents that have it by descending impact.  A query reads its lists from the top.
Each new document is looked up in all lists of the query at once, which gives its
score and its position in each list.  The best position of a list is the last one
before which every document has been seen.  No unseen document can score more than
the impacts at the best positions add up to, so the search stops when that sum is
below the score at the last wanted rank.  Ties are thus seen in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.text import Piece, byte_values, find_words, pieces, table
from starload.session import materialize

IS_TERM = np.ones(256, bool)
IS_TERM[:128] = [chr(b).isalnum() for b in range(128)]
VALUES = byte_values(lower=True)

WANTED = 10
QUERY_TERMS_AT_ONCE = 1_000_000
"""Terms of queries that the tasks hold together; more queries take further passes over the documents."""
FIRST_READ = 64
"""Positions of each list that a query reads first; each further read is twice as long."""


class Queries(NamedTuple):
    """Query ids, their terms as numbers of ``vocabulary`` (sorted hashes), and where each query's terms begin."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray


def text_terms(piece: Piece, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text in all, then text, term number and occurrences of each term of the vocabulary that it has."""
    words = find_words(piece, IS_TERM, VALUES)
    lengths = np.diff(words.rows)
    number = np.searchsorted(vocabulary, words.hashes)
    known = np.flatnonzero(vocabulary[np.minimum(number, len(vocabulary) - 1)] == words.hashes) if len(vocabulary) else number[:0]
    text = np.repeat(np.arange(len(lengths)), lengths)[known]
    pairs, counts = np.unique(text * max(len(vocabulary), 1) + number[known], return_counts=True)
    return lengths, pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1), counts


def _query_terms(queries: DataFrame) -> DataFrame:
    """``query, term``: the distinct term hashes of each query id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                words = find_words(piece, IS_TERM, VALUES)
                rows = np.repeat(np.arange(piece.first, piece.first + len(piece.offsets) - 1), np.diff(words.rows))
                yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(rows)), pa.array(words.hashes.view(np.int64))], ["query", "term"])

    kind = dict(queries.dtypes)["query"]
    return queries.mapInArrow(run, f"query {kind}, term long").distinct()


def _gathered(pairs: DataFrame) -> Queries:
    found = pairs.sort("query").toArrow()
    hashes = found.column("term").to_numpy().view(np.uint64)
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    coded = found.column("query").combine_chunks().dictionary_encode(null_encoding="encode")
    number = coded.indices.to_numpy()
    order = np.lexsort((terms, number))
    return Queries(coded.dictionary, vocabulary, terms[order], np.searchsorted(number[order], np.arange(len(coded.dictionary) + 1)))


def _corpus_statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the number of documents with each term of the vocabulary."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                lengths, _, term, _ = text_terms(piece, vocabulary)
                totals[:size] += np.bincount(term, minlength=size)[:size]
                totals[size:] += [np.count_nonzero(lengths), lengths.sum()]
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["cell", "n"])

    cells = docs.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size + 2, np.int64)
    totals[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return int(totals[size]), int(totals[size + 1]), totals[:size]


class ImpactLists:
    """The documents of a task that have each query term, by descending impact."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int, terms: int) -> None:
        self.docs = docs
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.first = np.searchsorted(term[order], np.arange(terms + 1))
        place = np.arange(len(order))
        key = term[order] * docs + self.doc
        by_key = np.argsort(key)
        self.keys, self.places = key[by_key], place[by_key]

    def best(self, terms: np.ndarray, wanted: int, bound: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores above 0 among which are the ``wanted`` best for the terms, ties included.

        Documents that score less than ``bound`` may be missing.
        """
        terms = terms[self.first[terms] < self.first[terms + 1]]
        first, last = self.first[terms], self.first[terms + 1]
        best = first.copy()  # the first position of each list whose document is unseen
        seen, done = np.zeros(int((last - first).sum()), bool), np.zeros(self.docs, bool)
        base = np.cumsum(last - first) - (last - first) - first
        found, scores, read = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], FIRST_READ
        while (best < last).any():
            fresh = np.unique(np.concatenate([self.doc[i : min(i + read, j)] for i, j in zip(best, last)]))
            fresh = fresh[~done[fresh]]
            done[fresh] = True
            wanted_keys = terms[:, None] * self.docs + fresh
            at = np.minimum(np.searchsorted(self.keys, wanted_keys), len(self.keys) - 1)
            has = self.keys[at] == wanted_keys
            places = self.places[at]
            found.append(fresh)
            scores.append(np.where(has, self.impact[places], 0).sum(0))
            seen[(places + base[:, None])[has]] = True
            for k, (i, j) in enumerate(zip(best, last)):
                unseen = ~seen[i + base[k] : j + base[k]]
                best[k] = i + int(unseen.argmax()) if unseen.any() else j
            # An unseen document comes no earlier than the best position, so it has at most the impact there.
            threshold = int(self.impact[best[best < last]].sum())
            reached = np.concatenate(scores)
            if len(reached) >= wanted:
                bound = max(bound, int(np.partition(reached, -wanted)[-wanted]))
            if threshold < bound:
                break
            read *= 2
        found, scores = np.concatenate(found), np.concatenate(scores)
        return found[scores > 0], scores[scores > 0]


def _search(docs: DataFrame, queries: Queries, wanted: int, kind: str) -> DataFrame:
    """Each task's best documents of every query."""
    documents, length, frequency = _corpus_statistics(docs, queries.vocabulary)
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            held = []
            for piece in pieces(batch.column("text")):
                lengths, text, term, count = text_terms(piece, queries.vocabulary)
                damping = 100 - 90 + (90 * lengths[text] * documents) // max(length, 1)
                held.append((text + piece.first, term, weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * damping))))
            lists = ImpactLists(*(np.concatenate(column) for column in zip(*held)), len(ids), len(queries.vocabulary))
            for q, (scores, found) in enumerate(top):
                bound = int(scores[-1]) if len(scores) == wanted else 0
                doc, score = lists.best(queries.terms[queries.first[q] : queries.first[q + 1]], wanted, bound)
                score, found = np.concatenate([scores, score]), np.concatenate([found, ids[doc]])
                order = np.lexsort((found, -score))[:wanted]
                top[q] = score[order], found[order]
        owner = np.repeat(np.arange(len(top)), [len(scores) for scores, _ in top])
        columns = [np.concatenate([t[k] for t in top]) if top else np.zeros(0, np.int64) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(owner)), *map(pa.array, columns)], ["query", "doc_id", "score"])

    return docs.where("doc_id is not null").mapInArrow(run, f"query {kind}, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, wanted: int = WANTED) -> DataFrame:
    """``query, rank, doc_id, score``: the ``wanted`` best documents of each query, equal scores by ascending ``doc_id``.

    ``docs`` has ``doc_id, text``; ``queries`` has ``query`` and ``text``.  Only
    documents with a score above 0 are ranked.  Null and empty texts have no
    terms, and queries without terms have no result.  Rows of one query id make up one query, null included.  Each row of
    ``docs`` is a document of its own, also where ids repeat; rows without an id
    count in the statistics but are not ranked.
    """
    kind = dict(queries.dtypes)["query"]
    pairs = materialize(_query_terms(queries.select("query", "text")))
    blocks = 1 + pairs.count() // QUERY_TERMS_AT_ONCE
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in range(blocks):
        part = _search(docs, _gathered(pairs.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)), wanted, kind)
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted).select("query", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` item best."""
    items = table(spark, folder, "benchmark").withColumnRenamed("item_id", "query")
    return search(table(spark, folder, "documents"), items).withColumnRenamed("query", "item_id")
