import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.periodic_runs import find_runs, periodic_runs, run_report


def brute_force(words):
    """Every run by comparing all words at all lags."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            stretch = words[i:i + length]
            shorter = any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, q))
            if length >= max(6, 4 * q) and not shorter:
                found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def runs_of(texts):
    codes = np.array([c for t in texts for c in t], np.int64)
    text_of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    begins = np.cumsum([0, *map(len, texts)])
    out = [[] for _ in texts]
    for start, length, period in find_runs(codes, text_of).tolist():
        out[text_of[start]].append((start - begins[text_of[start]], length, period))
    return out


repeats = st.builds(lambda a, block, n, cut: a + (block * n)[:len(block) * n - cut], st.lists(st.integers(0, 3), max_size=5),
                    st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 9), st.integers(0, 5))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(repeats, max_size=4).map(lambda parts: sum(parts, [])), max_size=5))
def test_all_runs_of_small_texts(texts):
    assert runs_of(texts) == [brute_force(t) for t in texts]


def test_long_texts():
    rng = random.Random(1)
    block = [rng.randrange(50) for _ in range(3000)]
    prose = [rng.randrange(40) for _ in range(60_000)]
    assert runs_of([[5] * 300_000, block * 7, prose])[:2] == [[(0, 300_000, 1)], [(0, 21_000, 3000)]]


def test_odd_rows(spark):
    texts = ["a b a b a b a b a b", None, "", " \n", "la la la la la la oh la la la la la la", "once only", "x " * 50_000, "no no no no no",
             "a\xa0b a\xa0b a\xa0b a\xa0b a\xa0b\ta\xa0b end"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "hm " * 6, None), (0, texts[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    split = lambda t: [w for w in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    key = lambda row: (row[0] is None, row[0] or 0)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=key)
    small = lambda t: brute_force(split(t)) if len(t or "") < 1000 else [(0, 50_000, 1)]
    assert got == sorted(((i, small(t), collapse(split(t), small(t))) for i, t, _ in rows), key=key)
    assert periodic_runs(docs.limit(0)).collect() == []


def test_report(spark):
    text = "a b a b a b a b x c c c c c c c c d d d d d d d d"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert sorted(map(tuple, run_report(docs).collect())) == [
        (1, 3, 9, 8, 1, 8000, digest("0,8,2\n9,8,1\n17,8,1\n"), digest("a b x c d")), (2, 0, None, None, None, None, digest(""), digest(""))]
