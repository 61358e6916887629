import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.quality_rules import MEASURES, RULES, judge, kept_documents, measure

SCHEMA = "doc_id long, text string, kept string, row int"
CLEAN = " ".join(f"word{i} and" for i in range(40))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=20), st.lists(st.sampled_from("a b é \n \t # | \x1c \xa0 aa 😀 \x0b".split(" ") + [" "] * 5),
                                                         max_size=60).map("".join)), min_size=1, max_size=5))
def test_figures(texts):
    found = measure(pa.array(texts, pa.string()))
    assert list(zip(*(found[k].tolist() for k in MEASURES))) == [expected(t) for t in texts]


def test_cascade(spark):
    texts = [None, "", "too few words", CLEAN, "again and again and " * 30, "!! ".join(CLEAN.split()), CLEAN.upper(),
             "*** ".join(CLEAN.split()), CLEAN, " ".join(f"word{i}" for i in range(200_000))]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)] + [(3, CLEAN, None, None)], SCHEMA)
    rows = judge(docs).collect()
    assert sorted(r.doc_id for r in rows if r.kept) == [3, 3, 8, 9]
    assert {r.doc_id for r in rows if r.base_failed} == {0, 1, 2, 4}
    assert {r.doc_id for r in rows if r.failed_rule} == {5, 6, 7}
    backwards = dict(reversed(RULES.items()))
    assert sorted((r.doc_id, r.kept) for r in judge(docs, rules=backwards).collect()) == sorted((r.doc_id, r.kept) for r in rows)
    assert sorted(map(str, kept_documents(docs).collect())) == sorted(map(str, docs.where("doc_id in (3, 8, 9)").collect()))
    assert judge(docs.limit(0)).collect() == []
