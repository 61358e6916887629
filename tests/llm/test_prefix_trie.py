import hashlib
import random
from collections import defaultdict

import pytest

from reelrank.llm.prefix_trie import subtree_totals, trie_report

SCHEMA = "conv_id long, turn long, role string, text string, node string, words string"


def brute_force(rows, conversations=()):
    """Every node of the trie by walking each conversation."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in conversations:
        turns.setdefault(conv, [])
    members, ends = defaultdict(set), defaultdict(list)
    for conv, own in turns.items():
        path = tuple((role, text) for *_, role, text in sorted(own))
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
        ends[path].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) if below else 1
        words = len(path[-1][1].split()) if path else 0
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in below)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def test_odd_rows(spark):
    rows = [(1, 1, "user", "hi there"), (1, 2, "bot", "yes"), (2, None, "user", "hi there"), (2, 5, "bot", "yes"), (2, 6, None, None),
            (3, 1, "user", "hi there"), (3, 2, "bot", "no  way\n"), (4, 1, "userhi", " there"), (5, 1, "", ""), (None, 1, "user", "lost"),
            (6, 1, "user", "same"), (6, 2, "user", "same"), (6, 2, "user", "same"), (-7, 1, "user", "hi there")]
    turns = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA)
    more = spark.createDataFrame([(9,), (1,), (9,), (None,)], "conv_id long")
    assert found(trie_report(turns, more)) == brute_force(rows, [9, 1])
    assert found(trie_report(turns)) == brute_force(rows)
    assert found(trie_report(turns.limit(0), more)) == brute_force([], [9, 1])
    assert trie_report(turns.limit(0)).collect() == []


def test_random_conversations_with_long_chains(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(300):
        # a third of all turns belong to one conversation, a third of the conversations are copies
        n, kinds = (900, 3) if conv == 7 else (4, 1) if conv % 3 == 0 else (rng.randrange(9), 2)
        rows += [(conv, i, "user" if i % 2 else "bot", f"{rng.randrange(kinds)} " * (1 + i % 3)) for i in range(n)]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA).repartition(5)
    assert found(trie_report(turns)) == brute_force(rows)


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_subtree_totals(spark, shape):
    rng = random.Random(5)
    parent = [None] + [{"path": i - 1, "star": 0, "random": rng.randrange(max(0, i - 4), i)}[shape] for i in range(1, 400)]
    level, total = [0] * 400, list(range(400))
    for i in range(1, 400):
        level[i] = level[parent[i]] + 1
    for i in range(399, 0, -1):
        total[parent[i]] += total[i]
    tree = spark.createDataFrame([(i, p, level[i], parent.count(i), i) for i, p in enumerate(parent)],
                                 "id long, parent long, level long, n_children long, size long")
    assert sorted(map(tuple, subtree_totals(tree, ["size"]).collect())) == list(enumerate(total))
