import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelrank.llm import simhash
from reelrank.llm.components import connected_components


def brute_force_groups(marks, budget):
    """The smallest member reachable from each fingerprint, by comparing all of them."""
    lowest = {m: m for m in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= budget and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def signed(mark):
    return mark - (1 << 64) if mark >> 63 else mark


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The  quick\tbrown FOX the quick brown É fox"
    words = ["the", "quick", "brown", "fox", "the", "quick", "brown", "É", "fox"]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(7)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3.5)
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b"Two words") == xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" \n") == simhash.fingerprint(b"") == 0


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_join_finds_all_near_pairs(budget):
    rng = np.random.default_rng(budget)
    runs = []
    for size in (1, 2, 0, 300, 40):
        marks = rng.integers(0, 1 << 64, max(size // 20, 1), np.uint64, endpoint=False)
        for _ in range(size):
            marks = np.append(marks, rng.choice(marks) ^ np.uint64(1 << int(rng.integers(64))))
        runs.append(np.unique(marks)[:size])
    marks, bounds = np.concatenate(runs), np.cumsum([0, *map(len, runs)])
    expected = {(i, j) for a, b in zip(bounds, bounds[1:]) for i in range(a, b) for j in range(i + 1, b)
                if (int(marks[i]) ^ int(marks[j])).bit_count() <= budget}
    a, b = simhash.descend(marks, bounds, budget)
    assert len(a) == len(expected) and set(zip(a.tolist(), b.tolist())) == expected


@pytest.mark.parametrize("small_node", [2, 256])
def test_groups_match_brute_force(spark, monkeypatch, small_node):
    monkeypatch.setattr(simhash, "SMALL_NODE", small_node)
    rng = random.Random(5)
    marks = set()
    for size in [1] * 60 + [6] * 8 + [40]:
        mark = rng.getrandbits(64)
        for _ in range(size):
            marks.add(signed(mark))
            for _ in range(rng.randint(1, 4)):
                mark ^= 1 << rng.randrange(64)
    links = simhash.near_links(spark.createDataFrame([(m,) for m in marks], "fp long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {m: found.get(m, m) for m in marks} == brute_force_groups(marks, 3)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (900, 900)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_documents(spark):
    schema = "doc_id long, text string, fingerprint long, component string"
    text = " ".join(f"word{i}" for i in range(400))
    texts = [None, "", " \n", text, text.upper(), text + " end", "other words entirely here", None, text * 50]
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)] + [(3, text, 0, "again")], schema)
    rows = sorted((r.doc_id, r.component_id) for r in simhash.near_copies(docs).collect())
    expected = {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 6: 6, 7: 0}
    assert len(rows) == 10 and all((d, c) in rows for d, c in expected.items())
    assert simhash.near_copies(docs.limit(0)).collect() == []
    other = "an unrelated text about rivers and the towns that lie along them"
    unnamed = spark.createDataFrame([(None, text, 0, "")] * 2 + [(None, other, 0, ""), (6, other + " in spring", 0, "")], schema)
    left = simhash.without_near_copies(docs.union(unnamed))
    assert left.columns == docs.columns
    # A missing id counts as the smallest; different texts that share an id, or have none, all stay.
    kept = sorted((r.doc_id is not None, r.doc_id or 0, (r.text or "")[:5]) for r in left.collect())
    assert kept == [(False, 0, "an un"), (False, 0, "word0"), (True, 0, ""), (True, 6, "an un"), (True, 6, "other")]
