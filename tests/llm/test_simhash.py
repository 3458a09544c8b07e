"""SimHash groups against fingerprints computed word by word and all pairs of them."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from starload.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(values: list[int], distance: int) -> list[int]:
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_all_pairs(spark, docs, texts):
    plain = {i: plain_fingerprint(t) for i, t in texts.items()}
    ids = list(plain)
    groups = all_pairs(list(plain.values()), simhash.DISTANCE)
    out = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.fingerprint_groups(docs).collect()}
    assert out == {i: (plain[i], ids[g]) for i, g in zip(ids, groups)}
    assert plain[5] == plain[6] == plain[7] == 0


@pytest.mark.parametrize("hot", [simhash.HOT_VALUE, 40])
def test_near_fingerprints_are_linked_also_in_large_groups(spark, monkeypatch, hot):
    monkeypatch.setattr(simhash, "HOT_VALUE", hot)
    rng = np.random.default_rng(2)
    values = [int(v) for v in rng.integers(0, 1 << 63, 60)]
    for base in (values[0], values[1], 0):
        for _ in range(120):  # copies with a few bits changed, all of them near a common one
            values.append(base ^ sum(1 << int(b) for b in rng.choice(64, int(rng.integers(1, 6)), replace=False)))
    values = sorted(set(values))
    rows = spark.createDataFrame([(v if v < 1 << 63 else v - (1 << 64),) for v in values], "fingerprint long")
    links = [(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.near_links(rows).collect()]
    assert all((a ^ b) and a in values and b in values for a, b in links)
    group = {v: v for v in values}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {v: new if g == old else g for v, g in group.items()}
    assert [values.index(g) for g in group.values()] == all_pairs(values, simhash.DISTANCE)


@pytest.mark.parametrize("count", [100, 10**6, 10**10])
def test_thresholds_leave_no_near_pair_out(count):
    rng = np.random.default_rng(1)
    bits = (rng.random((500, 64)) < rng.random(64)).astype(float)
    bits[:, 40:50] = bits[:, :1]  # bits that always agree
    parts = simhash.plan_parts(count, (bits.T @ bits) * count / 500)
    assert len({b for p in parts for b in p.bits}) == sum(len(p.bits) for p in parts)
    assert sum(p.threshold + 1 for p in parts) == simhash.DISTANCE + 1


def test_empty_table_and_repeated_rows(spark, docs):
    assert simhash.fingerprint_groups(docs.limit(0)).collect() == []
    twice = simhash.fingerprint_groups(docs.union(docs))
    assert sorted(map(tuple, twice.distinct().collect())) == sorted(map(tuple, simhash.fingerprint_groups(docs).collect()))
    rows = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (None, "other words")], "doc_id long, text string")
    assert sorted((r["component_id"] or 0) for r in simhash.fingerprint_groups(rows).collect()) == [0, 4, 4]
