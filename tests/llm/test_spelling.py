"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from starload.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_all_pairs(texts: dict) -> dict:
    n: Counter = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{i}:{run}".encode())
            n[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return out


@pytest.fixture(scope="module")
def misspelt() -> dict:
    """Invented words with random edits, over a small alphabet so that bigrams repeat inside words."""
    rng = random.Random(9)
    stems = ["".join(rng.choice("abÀé") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        for copies in (40, 15, 6, 3):
            words += [stem] * copies
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "a", "bé"]) + stem[at + rng.randint(0, 1) :]
    rng.shuffle(words)
    texts = {i: " ".join(words[i * 40 : i * 40 + 40]) for i in range(len(words) // 40 + 1)}
    return texts | {900: None, 901: "", 902: "Aaaaa AAAAA aaaaa-ÀAAAA_ÀAAAA àaaaa×a÷a", 903: "z" * 5000 + " " + "z" * 5000, 904: "z" * 5000 + "!" + "z" * 4999}


def test_variants_equal_all_pairs(spark, misspelt):
    docs = spark.createDataFrame([(i, t, "x") for i, t in misspelt.items()], "doc_id long, text string, word string").repartition(3)
    out = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(docs).collect()}
    assert out == variants_by_all_pairs(misspelt)
    assert any(root not in (word, form) for word, (form, root, *_) in out.items())
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_pivots_are_the_cheapest_disjoint_bigrams():
    rng = random.Random(4)
    for _ in range(300):
        grams = [(p, rng.randrange(9)) for p in sorted(rng.sample(range(12), rng.randint(3, 7)))]
        costs = [a[1] + b[1] for a, b in itertools.combinations(grams, 2) if b[0] - a[0] >= 2]
        chosen = spelling.pivots(grams)
        assert chosen[1] - chosen[0] >= 2 and sum(dict(grams)[p] for p in chosen) == min(costs)
