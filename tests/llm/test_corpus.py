"""Operators over whole texts against brute-force versions on the small corpus."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from starload.llm import components, decontamination, exact_dedup, license_scan, personal_data, piece_codec, repeated_passages, shingle_join, toxicity


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def rows(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_dedup_keeps_the_smallest_id_and_remembers(spark, docs, texts):
    index = "digests_of_test"
    spark.sql(f"DROP TABLE IF EXISTS {index}")
    first = rows(exact_dedup.deduplicate(docs, index))
    plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in texts.items()}
    for i, text in plain.items():
        equal = [j for j, other in plain.items() if other == text]
        assert (first[i]["keep_id"], first[i]["group_size"], first[i]["kept"]) == (min(equal), len(equal), i == min(equal))
        assert bytes(first[i]["digest"]) == hashlib.sha256(text.encode()).digest()
    assert {i: r["keep_id"] for i, r in rows(exact_dedup.deduplicate(docs, index)).items()} == {i: r["keep_id"] for i, r in first.items()}
    later = spark.createDataFrame([(0, texts[1]), (99, "new")], "doc_id long, text string")
    assert {i: r["keep_id"] for i, r in rows(exact_dedup.deduplicate(later, index)).items()} == {0: 1, 99: 99}
    assert spark.table(index).count() == len(set(plain.values())) + 1
    spark.sql(f"DROP TABLE {index}")


def test_exact_copies_of_a_whole_table_across_both_halves(spark):
    made = [(i, f"text {i % 7}" if i % 3 else f"only {i}") for i in range(40)] + [(None, "text 1"), (None, "no id"), (5, "text 5")]
    out = exact_dedup._fresh_verdicts(spark.createDataFrame(made, "doc_id long, text string").repartition(4)).collect()
    groups = {}
    for i, text in made:
        groups.setdefault(text, []).append(i)
    wanted = [(i, min((j for j in groups[t] if j is not None), default=None), len(groups[t])) for i, t in made]
    assert sorted(map(str, wanted)) == sorted(str((r["doc_id"], r["keep_id"], r["group_size"])) for r in out)
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in out)


def test_exact_dedup_stage_keeps_one_of_repeated_rows(spark, docs, texts):
    out = exact_dedup.drop_exact_copies(spark, docs.union(docs), "")
    assert out.columns == docs.columns
    plain = {re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts.values()}
    assert out.count() == len(plain)


def test_exact_dedup_stage_takes_columns_of_any_name(spark):
    made = [(1, "a", 5, "x"), (1, "b", 6, "y"), (2, "a", 7, "z")]
    out = exact_dedup.drop_exact_copies(spark, spark.createDataFrame(made, "doc_id long, text string, _id long, digest string"), "")
    assert sorted(map(tuple, out.collect())) == made[:2]


def test_exact_dedup_stage_keeps_texts_without_an_id_beside_repeated_rows(spark):
    made = [(1, "a"), (1, "a"), (None, "b"), (None, "a"), (2, "c"), (2, "a"), (3, "d")]
    out = exact_dedup.drop_exact_copies(spark, spark.createDataFrame(made, "doc_id long, text string"), "")
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "a"), (2, "c"), (3, "d"), (None, "b")]


def test_shingle_join_equals_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall("[^\x20\x09-\x0d]+", lower(t))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    out = rows(shingle_join.near_duplicate_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in out.items()} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert group[4] == 1 and group[9] == 8


def test_corpus_loses_a_text_with_a_long_addition(spark):
    base = " ".join(f"w{k}" for k in range(500))
    docs = spark.createDataFrame([(1, base), (2, base + "".join(f" more{k}" for k in range(100)))], "doc_id long, text string")  # similarity 0.832
    assert {r["component_id"] for r in shingle_join.near_duplicate_groups(docs).collect()} == {1, 2}
    assert [r["doc_id"] for r in shingle_join.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_other_shingles_and_limit_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    made = []
    for _ in range(12):
        words = [f"t{w}" for w in rng.integers(0, 10**6, int(rng.integers(6, 300)))]
        made += [" ".join([*words, *(f"end{w}" for w in rng.integers(0, 10**6, int(share * len(words))))]) for share in (0, 0.1, 0.2, 0.24, 0.3)]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in map(str.split, made)]
    group = list(range(len(sets)))
    for _ in range(5):
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if 100 * len(one & other) >= 80 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    out = rows(shingle_join.near_duplicate_groups(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), 5, 80))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in out.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 85])
def test_unrelated_sets_share_no_beginning(percent):
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(1, 1 << 62, size, dtype=np.uint64)) for size in range(2, 900)]
    signatures, owner = shingle_join.beginnings(sets, percent)
    assert len(set(signatures.tolist())) == len(set(zip(signatures.tolist(), owner.tolist())))


def test_texts_with_a_phrase_in_common_are_not_compared(spark):
    """Each text has a phrase of the next one, in a chain that would otherwise tie all of them together."""
    rng = np.random.default_rng(5)
    own, phrases = ([[f"{kind}{w}" for w in rng.integers(0, 10**9, size)] for _ in range(401)] for kind, size in (("o", 250), ("p", 12)))
    chain = [" ".join([*phrases[k], *own[k], *phrases[k + 1]]) for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    groups = shingle_join._candidate_groups(docs, 5, 80).groupBy("component").count()
    assert sum(r["count"] for r in groups.collect()) < 40


def test_large_groups_of_texts_with_common_phrases_are_cut_before_the_comparison(spark, monkeypatch):
    """Long common phrases tie all texts together; only those with a real copy may be compared, and each copy must be found."""
    rng = np.random.default_rng(7)
    own, phrases = ([[f"{kind}{w}" for w in rng.integers(0, 10**9, size)] for _ in range(101)] for kind, size in (("o", 100), ("p", 50)))
    made = [" ".join([*phrases[k], *own[k], *phrases[k + 1]]) for k in range(100)]
    made += [f"{text} copy{k}" for k, text in enumerate(made[:10])]
    docs, compared, real = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), [], shingle_join._linked
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 600)
    monkeypatch.setattr(shingle_join, "_linked", lambda docs, groups, *rest: compared.append(groups.count()) or real(docs, groups, *rest))
    out = rows(shingle_join.near_duplicate_groups(docs, 5, 80))
    assert {i: r["component_id"] for i, r in out.items()} == {i: i - 100 if i >= 100 else i for i in range(110)}
    assert compared == [20]


def test_sets_at_the_limit_share_a_beginning():
    rng = np.random.default_rng(6)
    for size in [*range(1, 60), 150, 700]:
        for _ in range(20):
            a = rng.integers(1, 1 << 62, size + size // 4, dtype=np.uint64)
            signatures, owner = shingle_join.beginnings([np.unique(a[:size]), np.unique(a)], 80)
            assert set(signatures[owner == 0]) & set(signatures[owner == 1])


def test_similar_sets_share_a_beginning():
    rng = np.random.default_rng(3)
    for size in (7, 12, 40, 150, 700):
        for _ in range(20):
            a = rng.integers(1, 1 << 62, size, dtype=np.uint64)
            lost = int(0.15 * size)
            signatures, owner = shingle_join.beginnings([np.unique(a), np.unique(a[lost:])])
            assert set(signatures[owner == 0]) & set(signatures[owner == 1])


def test_components_in_one_step_equal_those_in_rounds(spark, monkeypatch):
    links = spark.createDataFrame([(k, k + 1) for k in range(9, 20)] + [(5, 30), (30, 12), (40, 41), (40, 41), (-3, 42)], "a long, b long")
    expected = {(k, 5) for k in [5, 30, *range(9, 21)]} | {(40, 40), (41, 40), (-3, -3), (42, -3)}
    assert {tuple(r) for r in components.linked_components(links).collect()} == expected
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 0)
    assert {tuple(r) for r in components.linked_components(links).collect()} == expected
    assert components.linked_components(links.limit(0)).count() == 0


def without_repeats(texts: dict[int, str | None]) -> dict[int, bytes]:
    """What is left of each text when every 200-byte string that starts more than once is removed."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    kept = {}
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept[i] = np.frombuffer(t, np.uint8)[~gone].tobytes()
    return kept


def test_repeated_passages_equal_all_windows(docs, texts):
    out = rows(repeated_passages.remove_repeated_passages(docs))
    assert {i: bytes(r["kept"]) for i, r in out.items()} == without_repeats(texts)


def test_long_runs_and_frequent_passages(spark):
    notice = " ".join(f"clause{k}" for k in range(40))
    made = {1: "a" * 5000, 2: "b" + "a" * 250, 3: None, 4: "ab" * 150 + "c"} | {i: f"intro{i} {notice} end{i}" for i in range(10, 60)}
    frame = spark.createDataFrame([*made.items(), (None, notice)], "doc_id long, text string").repartition(2)
    out = {i: bytes(r["kept"]) for i, r in rows(repeated_passages.remove_repeated_passages(frame)).items()}
    assert out == without_repeats(made) | {None: notice.encode()}


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_benchmark_windows_equal_brute_force(spark, docs, texts, part_bytes):
    items = [(1, " ".join(texts[17].split()[20:45])), (2, "Two WORDS"), (3, None), (4, "..."), (5, texts[14][3000:3400]), (5, "ab c")]
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t))
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    out = rows(decontamination.scan(docs, spark.createDataFrame(items, "item_id long, text string"), part_bytes))
    for i, text in texts.items():
        w, found = words(text), set()
        hit = [False] * len(w)
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit[k : k + len(window)] = [True] * len(window)
                    found |= ids
        assert (out[i]["n_words"], out[i]["n_hit"], out[i]["items"]) == (len(w), sum(hit), sorted(found)), i


def test_cutting_benchmark_passages(spark):
    question = "Which of these seven rivers flows north past the old city of Bree"
    benchmark = spark.createDataFrame([(1, question), (2, None)], "item_id long, text string")
    made = [(1, f"Öne before.  {question.upper()}? And after", 0, "x"), (2, question, 0, None), (None, None, 7, "z"), (4, "", 7, None), (5, " clean  text\n", 7, "y"), (5, " clean  text\n", 7, "y")]
    docs = spark.createDataFrame(made, "doc_id long, text string, n_chars int, row string")
    for part_bytes in (1 << 20, 10):
        out = decontamination.cut_passages(docs, benchmark, part_bytes)
        cut = "Öne before.\n? And after"
        assert out.schema == docs.schema and Counter(map(tuple, out.collect())) == Counter([(1, cut, len(cut), "x"), *made[2:]])
    assert decontamination.cut_passages(docs.limit(0), benchmark).collect() == []
    assert decontamination.cut_passages(docs, benchmark.limit(0)).count() == len(made)


def test_pipeline_from_end_to_end(spark, data_dir):
    from sentencepiece import SentencePieceProcessor

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))

    def windows(text):
        w = words(text)
        return {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9) if w else 0)}

    folder = f"{data_dir}/sf0.001"
    given = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    benchmark = set().union(*(windows(r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()))
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    kept = {r["doc_id"]: library.decode(np.frombuffer(r["ids"], "<u4").tolist()) for r in corpus_pipeline.run(spark, folder).collect()}
    assert 0 < len(kept) < len(given) and kept.keys() <= given.keys()
    assert len(set(kept.values())) == len(kept)
    assert not any(windows(text) & benchmark for text in kept.values())
    assert any(windows(given[i]) & benchmark for i in kept)  # such a document stays, without the passage


def test_piece_codec_equals_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    out = rows(piece_codec.encode_decode(docs, file))
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(out[i]["ids"], "<u4").tolist() == ids and out[i]["decoded"] == library.decode(ids)


def test_personal_data_rules_and_model(spark):
    # Made-up addresses and numbers.
    text = "write to a.b@mail.example.com or b@c@d.org, host 10.0.0.300 10.2.3.4, call +1 (555) 010-2000 now, card 4111 1111 1111 1111"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    training = [(["a", "9999999999999999", "a"], [0, 3, 0]), (["a", "a", "a@a.a"], [0, 0, 1])] * 20
    model = personal_data.train(training)
    assert [p.tolist() for p in personal_data.decode(model, [["a", "a", "a@a.a"], ["a", "9999999999999999", "a"]])] == [[0, 0, 1], [0, 3, 0]]
    out = rows(personal_data.find_personal_data(docs, model))
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in out[1]["base"]] == [
        ("email", "a.b@mail.example.com"), ("email", "c@d.org"), ("ip", "10.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2000")]
    assert out[2]["base"] == out[3]["base"] == [] and personal_data.train([]).shapes == {}


def test_personal_data_model_finds_forms_beyond_the_rules(spark):
    # Made-up numbers and addresses, none of them from the training table.
    found = {
        1: ("please call (555) 010-2000 before noon", "(555) 010-2000"), 2: ("our office is at 555.010.2764, ask for the desk", "555.010.2764"),
        3: ("Telefon: 0171 5550123 oder per Post", "0171 5550123"), 4: ("you reach us under 555-010-7788.", "555-010-7788"),
        5: ("write to jane.roe @ example.com today", "jane.roe @ example.com"), 6: ("the card 4111.1111.1111.1111 was used", "4111.1111.1111.1111"),
    }
    other = ["order 5550102764 was sent", "ISBN 978-3-16-148410-0 is a book", "from 2021-03-04 12:30 to 2021-03-05 13:45", "it cost 1,234,567.89 in 1999", "see invoice 555 010 2764 for it"]
    texts = {i: t for i, (t, _) in found.items()} | {10 + i: t for i, t in enumerate(other)}
    out = rows(personal_data.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), personal_data.train(personal_data.labelled_sequences())))
    assert {i: [texts[i][s["start"] : s["end"]] for s in r["added"]] for i, r in out.items()} == {i: [found[i][1]] if i in found else [] for i in texts}


def test_toxicity_learns_from_labels(spark):
    # Made-up insults, so that only the labels can teach them.
    clean = [(i, f"you walk to the river with friend number {i}. it is a fine day", 0) for i in range(60)]
    toxic = [(100 + i, f"you are a zorgle. what a zorgle you are, number {i}", 1) for i in range(40)]
    labelled = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled)
    asked = spark.createDataFrame([(1, "he said it rains"), (2, "you are a zorgle and what a zorgle you are"), (3, None), (4, "")], "doc_id long, text string")
    scores = {i: r["score"] for i, r in rows(toxicity.score(asked, model)).items()}
    assert scores[2] > 0.5 > max(scores[1], scores[3], scores[4])
    assert toxicity.train(labelled.limit(0)).lexicon == {}


def test_toxicity_grammar_weighs_clauses(spark):
    # Made-up insults in the labelled texts; threats, denials and reports occur only in the texts asked about.
    clean = [(i, f"you are at the river with friend number {i}. what a fine day it is", 0) for i in range(60)]
    toxic = [(100 + i, f"you are a zorgle. what a zorgle you are, number {i}", 1) for i in range(40)]
    model = toxicity.train(spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int"))
    asked = ["you are a zorgle", "you are not a zorgle", "he said you are a zorgle", "i will kill you there", "i will kill the process", "you are a friend"]
    scores = rows(toxicity.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model))
    direct, denied, reported, threat, no_target, friendly = (scores[i]["score"] for i in range(len(asked)))
    assert direct > reported > denied > friendly and threat > no_target > friendly
    assert direct > 0.5 > denied and threat > 0.5 > no_target


def test_toxicity_on_held_out_labels(spark, data_dir):
    out = toxicity.toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("toxic in (0, 1)").select("doc_id", "toxic")
    right, found = out.join(labels, "doc_id").selectExpr("avg(int(predicted = toxic))", "avg(if(toxic = 1, predicted, null))").first()
    assert right >= 0.98 and found >= 0.9


def test_license_scan_matches_lines(spark):
    docs = spark.createDataFrame(
        [(1, "Some text\nReleased under the MIT license\nAll rights reserved."), (2, "all rights are wrong"), (3, None), (4, "")], "doc_id long, text string")
    assert {(r["doc_id"], r["license"]) for r in license_scan.scan_licenses(docs).collect()} == {(1, "MIT"), (1, "all-rights-reserved")}


def test_license_scan_finds_embedded_and_wrapped_notices(spark):
    mit, bsd = (license_scan.TEMPLATES[name] for name in ("MIT-text", "BSD"))
    made = {
        1: "The small tool that we describe here was released under the MIT License by its authors last year.",
        2: "Intro line\n" + textwrap.fill(mit, 75, initial_indent=" * ", subsequent_indent=" * ") + "\nmore text follows here",
        3: "Some words before it. " + mit + ", including without limitation the rights to use, copy, modify, merge, publish and distribute copies.",
        4: textwrap.fill(bsd, 80) + "\n" + "river stone " * 300 + "\nAll rights reserved. All rights\nreserved.",
        5: "permission to use the software and the rights of any person in source form, released under the bridge",
    }
    out = license_scan.scan_licenses(spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"], r["n_matches"], r["dice"]) for r in out} == {
        (1, "MIT", 1, 1.0), (2, "MIT-text", 1, 1.0), (3, "MIT-text", 1, 1.0), (4, "BSD", 1, 1.0), (4, "all-rights-reserved", 2, 1.0)}


def test_license_scan_tells_versions_and_relatives_apart(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    made = {
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under the Apache License v2.0 by its authors": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 1.": "GPL-1.0",
        "released under the MIT Press imprint": None,
        gpl.format(3): "GPL-3.0-text", gpl.format(2).replace("software:", "software;"): "GPL-2.0-text",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0-text",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 2.5.": None,
    }
    out = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    names = list(made)
    assert {(names[r["doc_id"]], r["license"]) for r in out} == {(text, name) for text, name in made.items() if name}


def test_license_scan_equals_brute_force_dice(spark):
    notice, rng = "one two three four five [six seven] eight nine ten", random.Random(3)
    pairs = lambda words: set(zip(words, words[1:]))
    template = re.sub(r"[\[\]]", "", notice).split()

    def best(words: list[str]) -> float:
        stretches = (words[i:j] for i in range(len(words)) for j in range(i + 2, len(words) + 1))
        # A repeated pair of the template counts once, any other word pair each time.
        named = [w for w in stretches if ("six", "seven") in pairs(w)]
        size = lambda w: sum(p not in pairs(template) for p in zip(w, w[1:])) + len(pairs(w) & pairs(template))
        return max((2 * len(pairs(w) & pairs(template)) / (size(w) + 9) for w in named), default=0.0)

    texts = []
    for _ in range(150):
        words = [w for w in template for w in ([w] * (rng.random() > 0.08) + ["odd"] * (rng.random() < 0.08) + [w] * (rng.random() < 0.04))]
        texts.append(["start"] * rng.randrange(3) + words + ["end", "one"][: rng.randrange(3)])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = rows(license_scan.scan_licenses(docs, {"made up": notice}))
    wanted = {i: best(t) for i, t in enumerate(texts)}
    assert set(found) == {i for i, dice in wanted.items() if dice >= 0.8 - 1e-12} and 20 < len(found) < 130
    assert all(0.8 <= r["dice"] <= wanted[i] + 1e-12 for i, r in found.items())


@pytest.mark.parametrize("run", [
    shingle_join.near_duplicate_groups, repeated_passages.remove_repeated_passages, license_scan.scan_licenses,
    lambda d: exact_dedup._fresh_verdicts(d), lambda d: personal_data.find_personal_data(d, personal_data.train([]))])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.limit(0)).count() == 0
