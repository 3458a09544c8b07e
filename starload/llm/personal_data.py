"""Personal data in texts: exact rules, and a linear-chain CRF over word shapes that finds further forms.

The rules find mail addresses, IP addresses, card numbers and phone numbers.  The
words around every digit and at sign also go through a conditional random field,
whose features are the shapes of a word and its neighbours.  It is trained from a
small table of labelled forms, which holds forms that the rules miss and numbers
that only look like personal data, and decoded by the Viterbi algorithm, many
sequences at a time.  What it finds beside the rules' spans is added if the digits
or parts are possible for its kind.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.text import pieces, table

KINDS = ("email", "ip", "card", "phone")
CONTEXT = 40
"""Characters around a digit or at sign whose words belong to the sequence."""

TRAINING_SEQUENCES = 3_000

FORMS = {
    "email": "a@a.a|a.a@a.a|a9@a.a|a99@a.a|a.a99@a.a|a_a@a.a|a@a-a.a|a@a.a.a|a @ a.a|a.a @ a.a|A.A@a.a",
    "ip": "9.9.9.9|99.9.9.9|99.99.99.99|999.999.9.9|999.999.9.99|999.999.9.999|999.99.99.999|99.999.999.99|999.99.9.9|99.9.9.99",
    "card": "9999999999999999|9999 9999 9999 9999|9999-9999-9999-9999|9999.9999.9999.9999|9999/9999/9999/9999|9999 999999 99999",
    "phone": "+9 (999) 999-9999|+9 (999) 999-999|+99 999 9999999|+99 99 99999999|(999) 999-9999|(999)999-9999|999-999-9999|999.999.9999|999/999-9999|999 999 9999|"
             "999 999-9999|9-999-999-9999|9 999 999 9999|9999 9999999|9999/9999999|9999-9999999|99999 999999|99999/999999|999 9999 9999|999/99999999|"
             "99 99 99 99 99|99.99.99.99.99|9999 999 9999999|(9999) 999999|(99999) 999999",
    "": "9999-99-99|99.99.9999|99/99/9999|9999-99-99 99:99|99.99.9999 99:99:99|9999-99-99a99:99:99a|9999-9999|9999|99|9|999|9,999,999.99|9.999.999,99|$9,999.99|99.9%|"
        "999-9-99-999999-9|999-9-999-99999-9|999-9999999999|9-999-99999-9|#999999999|A-999999999|99999999999999|9999999999|999999999|999 999 999|9999 9999|a@|@a|@a99|9.9|9.9.9|99:99|99x99",
}
"""Word forms by kind, with 9 for digits and a or A for letters; those without a kind are dates, amounts, book and order numbers and the like."""

CUES = {cue: "<call>" for cue in "call phone telephone tel mobile cell fax dial ring sms whatsapp telefon teléfono téléphone handy anruf".split()} | {
    cue: "<item>" for cue in "order invoice isbn item serial ref reference ticket tracking article version page account id no nr number bestellung rechnung pedido commande".split()}
"""Words that tell a phone number from another number; they keep a shape of their own."""

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]+")

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def possible(kind: int, text: str) -> bool:
    """Whether the text can be of this kind: address parts up to 255, card digits with a check digit, and so on."""
    digits = re.sub("[^0-9]", "", text)
    if kind == 0:
        return "@" in text[1:-1]
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def rule_spans(text: str) -> list[Span]:
    """Spans of each kind from left to right, without overlaps inside a kind; matches that are not possible are dropped."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if possible(kind, m[0])]
    return spans


def sequences(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of the words around digits and at signs; stretches that touch are one sequence."""
    reach: list[list[int]] = []
    for mark in MARK.finditer(text):
        if reach and mark.start() - CONTEXT <= reach[-1][1]:
            reach[-1][1] = mark.end() + CONTEXT
        else:
            reach.append([mark.start() - CONTEXT, mark.end() + CONTEXT])
    done = 0
    for start, end in reach:
        while start > done and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        words = [m.span() for m in re.compile(r"\S+").finditer(text, max(start, done), end)]
        done = end
        if words:
            yield words


def shape(word: str) -> str:
    """Letters as a or A, digits as 9, without a mark at the end; long words are shortened and ``CUES`` have their own shapes."""
    word = word.rstrip(".,;:!?") or word
    if cue := CUES.get(word.lower()):
        return cue
    word = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0][0].isupper() else "a", word[:64])
    return re.sub("[0-9]", "9", word)[:24]


class Crf(NamedTuple):
    """Weights per word shape (own, that of the word before, that of the word after) and per step between labels."""

    shapes: dict[str, int]  # from 2 on; 0 is any other shape, 1 the edge of a sequence
    weights: np.ndarray  # [3, shapes, labels]
    steps: np.ndarray  # [labels, labels]


def _numbered(shapes: dict[str, int], rows: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Shape numbers, padded with edges on both sides, and the lengths."""
    lengths = np.array([len(r) for r in rows])
    ids = np.ones((len(rows), lengths.max() + 2), np.int64)
    for i, row in enumerate(rows):
        ids[i, 1 : len(row) + 1] = [shapes.get(s, 0) for s in row]
    return ids, lengths


def _emissions(weights: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return weights[0][ids[:, 1:-1]] + weights[1][ids[:, :-2]] + weights[2][ids[:, 2:]]


def decode(model: Crf, rows: list[list[str]]) -> list[np.ndarray]:
    """The likeliest labels of each sequence of shapes, by the Viterbi algorithm over all sequences at once."""
    ids, lengths = _numbered(model.shapes, rows)
    emitted = _emissions(model.weights, ids)
    best, labels = emitted[:, 0], model.steps.shape[0]
    back = np.empty((*emitted.shape[:2], labels), np.int8)
    for t in range(1, emitted.shape[1]):
        options = best[:, :, None] + model.steps
        live = (t < lengths)[:, None]
        back[:, t] = np.where(live, options.argmax(1), np.arange(labels))
        best = np.where(live, options.max(1) + emitted[:, t], best)
    path = np.empty(emitted.shape[:2], np.int8)
    path[:, -1] = best.argmax(1)
    for t in range(emitted.shape[1] - 1, 0, -1):
        path[:, t - 1] = back[np.arange(len(rows)), t, path[:, t]]
    return [p[:n] for p, n in zip(path, lengths)]


def train(rows: list[tuple[list[str], list[int]]], rounds: int = 60, penalty: float = 1e-3) -> Crf:
    """Fit a CRF to sequences of word shapes and their labels (0: none, k: ``KINDS[k - 1]``).

    Maximises the conditional likelihood with forward-backward sums and AdaGrad.
    Without rows the model labels nothing.
    """
    labels = len(KINDS) + 1
    if not rows:
        weights = np.zeros((3, 2, labels))
        weights[0, :, 0] = 1
        return Crf({}, weights, np.zeros((labels, labels)))
    shapes = {s: i + 2 for i, s in enumerate(sorted({s for r, _ in rows for s in r}))}
    ids, lengths = _numbered(shapes, [r for r, _ in rows])
    n, size = len(rows), lengths.max()
    gold = np.zeros((n, size), np.int64)
    for i, (_, row) in enumerate(rows):
        gold[i, : len(row)] = row
    inside = np.arange(size) < lengths[:, None]
    one = np.eye(labels)[gold] * inside[:, :, None]
    weights, steps = np.zeros((3, len(shapes) + 2, labels)), np.zeros((labels, labels))
    seen = [np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)]

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)

    for _ in range(rounds):
        emitted = _emissions(weights, ids)
        ahead, behind = np.empty_like(emitted), np.zeros_like(emitted)
        ahead[:, 0] = emitted[:, 0]
        for t in range(1, size):
            ahead[:, t] = np.where(inside[:, t, None], total(ahead[:, t - 1, :, None] + steps, 1) + emitted[:, t], ahead[:, t - 1])
        for t in range(size - 2, -1, -1):
            behind[:, t] = np.where(inside[:, t + 1, None], total(steps + (emitted[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
        norm = total(ahead[:, -1], 1)
        share = np.exp(ahead + behind - norm[:, None, None]) * inside[:, :, None]
        off = one - share
        up = np.zeros_like(weights)
        for k, part in enumerate((ids[:, 1:-1], ids[:, :-2], ids[:, 2:])):
            for label in range(labels):
                up[k, :, label] = np.bincount(part.ravel(), off[:, :, label].ravel(), minlength=len(shapes) + 2)
        pair = ahead[:, :-1, :, None] + steps + (emitted[:, 1:] + behind[:, 1:])[:, :, None, :] - norm[:, None, None, None]
        both = inside[:, 1:, None, None]
        step_up = (one[:, :-1, :, None] * one[:, 1:, None, :] * both).sum((0, 1)) - np.where(both, np.exp(np.minimum(pair, 0)), 0).sum((0, 1))
        for value, change, past in ((weights, up, seen[0]), (steps, step_up, seen[1])):
            change = change / n - penalty * value / n
            past += change**2
            value += 0.5 * change / np.sqrt(past)
    return Crf(shapes, weights, steps)


def labelled_sequences(rows: int = TRAINING_SEQUENCES, seed: int = 3) -> list[tuple[list[str], list[int]]]:
    """The labelled table: shapes and true labels of word sequences, each with one or two of ``FORMS`` among other words.

    A phone form often follows a word like "call"; the same digits after a word
    like "order" are no personal data.
    """
    rng = random.Random(seed)
    forms = [(k, form.split()) for k, kind in enumerate(("", *KINDS)) for form in FORMS[kind].split("|")]
    phone, made = KINDS.index("phone") + 1, []
    for i in range(rows):
        words, labels = [], []
        for kind, form in [forms[i % len(forms)], *rng.sample(forms, rng.random() < 0.3)]:
            before = [rng.choice("aaaaA") for _ in range(rng.randrange(8))]
            if kind in (0, phone) and rng.random() < 0.4:
                item = kind == 0 or rng.random() < 0.2
                before.append("<item>" if item else "<call>")
                kind = 0 if item else kind
            words += before + form
            labels += [0] * len(before) + [kind] * len(form)
        after = [rng.choice("aaaaA") for _ in range(rng.randrange(8))]
        made.append((words + after, labels + [0] * len(after)))
    return made


def find_personal_data(docs: DataFrame, model: Crf) -> DataFrame:
    """``doc_id, base, added``: spans (``kind, start, end``; characters, end exclusive) by the rules and beyond them.

    Spans are ordered by kind as in ``KINDS``, then start.  Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                part = batch.slice(piece.first, len(piece.offsets) - 1)
                texts = [t or "" for t in part.column("text").to_pylist()]
                marked = [i for i, t in enumerate(texts) if MARK.search(t)]
                base: list[list[Span]] = [[] for _ in texts]
                added: list[list[Span]] = [[] for _ in texts]
                chains = []
                for i in marked:
                    base[i] = rule_spans(texts[i])
                    chains += [(i, words) for words in sequences(texts[i])]
                chains.sort(key=lambda c: len(c[1]))
                for at in range(0, len(chains), 256):  # of similar length, so that little is padding
                    group = chains[at : at + 256]
                    found = decode(shared.value, [[shape(texts[i][a:b]) for a, b in words] for i, words in group])
                    for (i, words), labels in zip(group, found):
                        added[i] += _beyond(texts[i], words, labels, base[i])
                rows = ([[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in sorted(r)] for r in c] for c in (base, added))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(r, pa.list_(span)) for r in rows)], ["doc_id", "base", "added"])

    spans = "array<struct<kind string, start long, end long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, base {spans}, added {spans}")


def _beyond(text: str, words: list[tuple[int, int]], labels: np.ndarray, base: list[Span]) -> Iterator[Span]:
    """Runs of one label as spans, without outer punctuation, if possible for the kind and apart from the rules' spans."""
    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    for first, last in zip(cuts, cuts[1:]):
        if kind := int(labels[first]):
            start, end = words[first][0], words[last - 1][1]
            while start < end and not (text[start].isalnum() or text[start] in "(+"):
                start += 1
            while end > start and not text[end - 1].isalnum():
                end -= 1
            if end > start and not any(s < end and start < e for _, s, e in base) and possible(kind - 1, text[start:end]):
                yield kind - 1, start, end


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the rules' spans, and all spans with those that the CRF adds."""
    docs = table(spark, folder, "documents")
    model = train(labelled_sequences())
    kind_order = F.create_map(*(F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)))
    merged = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        kind_order[s["kind"]].alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    kinds = F.col("base")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs, model).select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), _listed(merged).alias("spans"),
        F.size("added").cast("bigint").alias("n_added"))
