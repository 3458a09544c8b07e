"""Spelling variants: words of a corpus one edit apart, found by pivotal bigrams.

All bigrams have one order, rarest first.  A word's prefix is its first three
bigrams in that order, and its pivots are two bigrams of the prefix that don't
overlap.  One edit spoils at most one of two disjoint bigrams.  So of two words one
edit apart, the one whose prefix ends earlier has a pivot among the prefix bigrams
of the other.  The edit lies on one side of it: the bigram is as far from the other
end of the word as before, and the letters up to that end are the same.  Only words
that meet in this way are compared, and of these only words of nearly the same
letters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.text import table
from starload.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
MISSPELT = 97
"""One occurrence in so many loses a letter, so that rare slips stand beside each frequent word."""
LEAST_LENGTH, LEAST_COUNT = 5, 3
AHEAD = 2
"""How many times more frequent than a variant the form must be that it is traced to."""
WORDS_AT_ONCE = 500_000


def slipped(doc_id: int | None, word: str) -> str:
    """``word`` as the document has it: without one letter where the checksum of document and word says so."""
    mark = crc32(f"{doc_id}:{word}".encode())
    at = mark % len(word)
    return word if mark % MISSPELT else word[:at] + word[at + 1 :]


def corpus_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the words of at least ``LEAST_LENGTH`` letters and ``LEAST_COUNT`` occurrences in all texts."""
    runs = re.compile(LETTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

        total: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if not text.is_valid:
                    continue
                for word, n in Counter(runs.findall(text.as_buffer().to_pybytes().lower().decode())).items():  # bytes: only A-Z change
                    if len(word) >= LEAST_LENGTH and len(word := slipped(doc_id, word)) >= LEAST_LENGTH:
                        total[word] += n
                if len(total) > WORDS_AT_ONCE:
                    yield counted()
                    total.clear()
        yield counted()

    counts = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def pivots(grams: list[tuple[int, int]], wanted: int = 2) -> tuple[int, ...]:
    """Places of ``wanted`` disjoint bigrams with the least total frequency; ``grams`` has place and frequency, by place."""
    places = [place for place, _ in grams]
    before = [bisect_right(places, place - 2) for place in places]
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())] * (len(grams) + 1)
    for _ in range(wanted):
        longer: list[tuple[float, tuple[int, ...]]] = [(float("inf"), ())]
        for (place, frequency), earlier in zip(grams, before):
            cost, chosen = best[earlier]
            longer.append(min(longer[-1], (cost + frequency, (*chosen, place))))
        best = longer
    return best[-1][1]


def prefix_and_pivots(word: str, rank: dict[str, int], frequency: list[int]) -> tuple[int, list[int], tuple[int, ...]]:
    """Rank of the last bigram of the word's prefix, the places under which others find the word, and those of its pivots.

    Where the last bigram occurs many times, its first five places do: a pivot is one
    of the first three in its word, and an edit adds at most two before it.
    """
    order = sorted((rank[word[i : i + 2]], i) for i in range(len(word) - 1))
    last = order[2][0]
    return last, [i for r, i in order[:7] if r <= last], pivots(sorted((i, frequency[r]) for r, i in order[:3]))


def letter_set(word: str) -> int:
    """The word's letters as bits of a signed 64-bit number; one edit changes at most two of them."""
    bits = 0
    for letter in set(word):
        bits |= 1 << ord(letter) % 63
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``, both ways, for all pairs of ``words`` with exactly one letter inserted, deleted or replaced.

    Words need at least ``LEAST_LENGTH`` letters.  The bigram counts go to the
    driver: 90 different letters make no more than 8,100 bigrams.
    """
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, 2)))
    counts = sorted((r["count"], r["gram"]) for r in words.select(gram.alias("gram")).groupBy("gram").count().collect())
    rank, frequency = {gram: k for k, (_, gram) in enumerate(counts)}, [n for n, _ in counts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                last, prefix, chosen = prefix_and_pivots(word, rank, frequency)
                shape = word, letter_set(word), last
                for places, lengths, pivot in ((prefix, (0,), False), (chosen, (-1, 0, 1), True)):
                    sides = [side for i in places for side in ("<" + word[: i + 2], ">" + word[i:])]
                    rows += [(*shape, f"{len(word) + longer}{side}", pivot) for side in sides for longer in lengths]
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows) if rows else [[]] * len(columns), columns)], schema=columns)

    columns = pa.schema([("word", pa.string()), ("letters", pa.int64()), ("last", pa.int32()), ("key", pa.string()), ("pivot", pa.bool_())])
    found = materialize(words.select("word").mapInArrow(run, "word string, letters long, last int, key string, pivot boolean"))
    one, other = (found.where(side).select("key", *(F.col(c).alias(f"{name}_{c}") for c in ("word", "letters", "last"))) for side, name in (("pivot", "a"), ("not pivot", "b")))
    # The cheap tests come first, so that few pairs are compared letter by letter.
    close = F.expr("a_last <= b_last and bit_count(a_letters ^ b_letters) <= 2 and levenshtein(a_word, b_word, 1) = 1")
    met = one.join(other.hint("merge"), (one["key"] == other["key"]) & close).select(F.col("a_word").alias("a"), F.col("b_word").alias("b"))
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the corpus.

    ``form`` is the most frequent word one edit away, if it is at least ``AHEAD``
    times as frequent; of equally frequent ones the first in code-point order.
    ``root`` is where following the forms ends.  Null and empty texts have no
    words.  Every row counts, so a repeated row counts its words again.
    """
    words = materialize(corpus_words(docs))
    counted = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words).join(counted, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    ahead = -F.col("best.less") >= AHEAD * F.col("n")
    forms = materialize(words.join(best, "word", "left").select(
        "word", F.when(ahead, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(ahead, -F.col("best.less")).alias("form_n")))

    # Each step doubles the way that a root has come.  Counts double from form to form, so six steps do for any count.
    roots = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants over the words of all ``documents``."""
    return spelling_variants(table(spark, folder, "documents"))
