"""Toxicity scores from a weighted finite-state grammar over clauses.

Every word gets a class: insult, threat, target, negation, reporting verb, or
other.  A chain of transducers then rewrites the class string of a text clause by
clause: threats and insults that meet a target become attacks, negated and
reported ones become milder events.  Each event has a severity, and a logistic model turns
the severity of a text into a score.  The insult lexicon (words and word
beginnings) and the model are learned from labelled texts; the function words and
severities below are given, so that labels with few threats or denials teach nothing odd about them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.text import table, without
from starload.session import materialize

TRAINING_ROWS = 12_000
"""At most this many labelled texts, spread by a hash of their ids, train a model."""

# Function words in English, German, French and Spanish, by role in a clause.
TARGETS = "you your yours yourself he she him her they them their these those du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre ils elles usted ustedes tú ti él ella ellos ellas"
NEGATIONS = "not no never nobody isn aren wasn don doesn nicht kein keine nie niemals ne pas jamais aucun nunca jamás ni"
REPORTS = "said says say quoted wrote writes claimed reported called according sagte sagt schrieb behauptet laut dit disait écrit selon dijo dice escribió según"
THREATS = "kill killing hurt destroy shoot stab burn töten umbringen schlagen tuer frapper brûler matar golpear quemar"
CLASSES = {word: code for code, words in (("u", TARGETS), ("n", NEGATIONS), ("r", REPORTS), ("T", THREATS)) for word in words.split()}

STEMS = (4, 5, 6, 7)
"""Lengths of the word beginnings that may enter the lexicon, for languages that inflect and compound."""

EVIDENCE = 30.0

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")

# Each transducer rewrites events inside one clause ("." ends it): I, J are insults (strong, weak), T is a threat.
TRANSDUCERS = (
    (re.compile(r"(?<=n)([^.]{0,3}?)[IJT]"), r"\1m"),  # denied
    (re.compile(r"(?<=r)([^.]{0,12}?)[IJT]"), r"\1q"),  # reported
    (re.compile(r"(?<=u)([^.]{0,4}?)T|T(?=[^.]{0,4}u)"), r"\1H"),  # a threat with a target
    (re.compile(r"(?<=u)([^.]{0,4}?)I|I(?=[^.]{0,4}u)"), r"\1A"),  # an insult with a target
)
SEVERITY = {"A": 1.0, "I": 0.8, "H": 0.8, "J": 0.4, "q": 0.3, "m": 0.2, "T": 0.1}
"""Output weight of each event: direct ones above reported and denied ones, threats with a target above those without."""


class Model(NamedTuple):
    """``lexicon`` maps words, and beginnings marked with ``*``, to an insult class; ``weights`` end with the bias."""

    lexicon: dict[str, str]
    weights: list[float]


class Coder(dict):
    """Class of each word, worked out once per distinct word."""

    LIMIT = 500_000

    def __init__(self, lexicon: dict[str, str]):
        super().__init__({c: "." for c in ".!?;\n"})
        self.lexicon = lexicon

    def __missing__(self, word: str) -> str:
        if len(self) > self.LIMIT:
            self.clear()
            self.update({c: "." for c in ".!?;\n"})
        code = CLASSES.get(word) or self.lexicon.get(word) or next(
            (self.lexicon[k] for n in STEMS if (k := word[:n] + "*") in self.lexicon), "x")
        self[word] = code
        return code


def clause_events(text: str, coder: Coder) -> list[float]:
    """Features of a text: the severity of its events together on a log scale, and in proportion to its length."""
    codes = "".join(map(coder.__getitem__, TOKEN.findall(text.lower())))
    if not any(c in codes for c in "IJT"):
        return [0.0, 0.0]
    size = len(codes)
    for pattern, output in TRANSDUCERS:
        codes = pattern.sub(output, codes)
    severity = sum(weight * codes.count(event) for event, weight in SEVERITY.items())
    return [math.log1p(severity), severity / (20 + size) * 10]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean texts of this task that hold each word or word beginning."""
    found: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(TOKEN.findall((text or "").lower()))
            found[toxic].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
    terms = list(found[1])  # a term without any toxic text is of no use
    yield pa.RecordBatch.from_pydict(
        {"term": pa.array(terms, pa.string()), "toxic": pa.array([found[1][t] for t in terms], pa.int64()),
         "clean": pa.array([found[0][t] for t in terms], pa.int64())})


def learn_lexicon(labelled: DataFrame) -> dict[str, str]:
    """Insult terms: those far more common in toxic texts than in clean ones, a word beginning only when several words share it.

    A term must be ten times as common, and its counts must be too uneven for
    chance (log-likelihood ratio of at least ``EVIDENCE``).
    """
    toxic, clean = (labelled.where(f"toxic = {k}").count() for k in (1, 0))
    share, n = max(toxic, 1) / max(toxic + clean, 1), F.col("toxic") + F.col("clean")
    surplus = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * share))
                   + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0.0))
    lift = ((F.col("toxic") + 0.1) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    terms = (labelled.select("text", "toxic").mapInArrow(_term_counts, "term string, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((lift >= 10) & (surplus >= EVIDENCE)).select("term", lift.alias("lift"), "toxic"))
    # The sample is bounded, and so is the number of its terms that reach the evidence.
    found = {r["term"]: (r["lift"], r["toxic"]) for r in terms.collect()}
    whole = [t for t in found if not t.endswith("*")]
    lexicon: dict[str, str] = {}
    for term in sorted(found, key=lambda t: (len(t.rstrip("*")), t)):
        lift_here, texts = found[term]
        if any(term[:n] + "*" in lexicon for n in STEMS if n < len(term)):
            continue
        if term.endswith("*") and any(w.startswith(term[:-1]) and found[w][1] >= 0.7 * texts for w in whole):
            continue  # one word makes up most of this beginning, and enters by itself
        lexicon[term] = "I" if lift_here >= 40 else "J"
    return lexicon


def fit_weights(features: np.ndarray, toxic: np.ndarray, penalty: float = 1e-2) -> list[float]:
    """Ridge-penalised logistic regression by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (toxic - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def _features(lexicon: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(lexicon)
        for batch in batches:
            rows = [clause_events(t or "", coder) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "features": pa.array(rows, pa.list_(pa.float64()))})

    return run


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model to ``doc_id, text, toxic``; at most ``rows`` texts are used, rows without a label or text are not.

    Without any toxic or any clean text the model knows no insults and scores
    every text alike.
    """
    sample = labelled.where("toxic in (0, 1) and text is not null").select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("_at"))
    sample = materialize(sample.orderBy("_at", "toxic").limit(rows).select("text", "toxic").repartition(8))
    lexicon = learn_lexicon(sample)
    found = sample.mapInArrow(_features(lexicon), "toxic int, features array<double>").collect()
    if not found:
        return Model({}, [0.0, 0.0, -3.0])
    return Model(lexicon, fit_weights(np.array([r["features"] for r in found]), np.array([r["toxic"] for r in found], float)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every text, from 0 to 1; null and empty texts get the score of a text without events."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, weights = Coder(model.lexicon), np.array(model.weights)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                x = np.array([clause_events(t or "", coder) for t in part.column("text").to_pylist()])
                z = x @ weights[:-1] + weights[-1]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that never trains a model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _trained(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of the labelled rows that are not held out; texts are read only for the sampled labels."""
    known = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic")
    few = known.orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    return train(docs.select("doc_id", "text").join(F.broadcast(few), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled rows that are not held out."""
    docs = table(spark, folder, "documents")
    return score(docs, _trained(docs, table(spark, folder, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more."""
    return without(docs, score(docs, _trained(docs, table(spark, folder, "labels"))).where("score >= 0.5"))
