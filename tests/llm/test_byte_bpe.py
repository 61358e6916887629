import struct

import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.byte_bpe import (SPLIT_PATTERN, ByteBpe, decode_ids, document_byte_tokens, encode_texts, merges,
                                   read_ranks)
from reelrank.llm.encoding import tokenizer_file

PATH = tokenizer_file("byte_bpe_multi_50k.tiktoken")
BPE = ByteBpe(PATH)
LIBRARY = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(PATH), special_tokens={})
PIECES = ["word", "Word", " ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\xa0", " ", "\0", "'s", "'", "--", "---", "!?", "12", "é",
          "é", "ß", "😀", "<|endoftext|>", "中文", "aa", "a", ".", ",", ".\n", "$$", "\nWord"]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), st.text(max_size=12)), max_size=4))
def test_same_ids_as_the_library_and_back(texts):
    ids = BPE.encode(pa.array(texts, pa.string()))
    assert ids == [packed(LIBRARY.encode_ordinary(t)) for t in texts]
    assert [BPE.decode(i).decode() for i in ids] == texts
    assert ["".join(BPE.texts(i)) for i in ids] == texts
    for text, own in zip(texts, ids):
        assert BPE.starts(own).tolist() == [a for a, _ in BPE.tokenizer.encode(text).offsets]


def test_every_token_has_one_origin():
    ranks = read_ranks(PATH)
    found = merges(ranks)
    assert [a + b for a, b in found] == [t for t in sorted(ranks, key=ranks.get) if len(t) > 1]


def test_split_characters():
    ids = LIBRARY.encode_ordinary("𓀀")
    assert len(ids) > 1
    assert BPE.texts(packed(ids)) == [""] * (len(ids) - 1) + ["𓀀"]
    assert set(BPE.starts(packed(ids))) == {0}
    assert BPE.texts(packed(ids[:1])) == ["�"]


def test_odd_rows(spark):
    texts = ["one  two", None, "", "one  two", "ü " * 40_000, "x" * 100_000]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)] + [(None, "word", None, None), (0, "one  two", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, starts string")
    found = decode_ids(encode_texts(docs), by_token=True).collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found), key=key) == sorted(
        ((i, packed(LIBRARY.encode_ordinary(t or "")), (t or "").encode()) for i, t, *_ in rows), key=key)
    assert all("".join(r.tokens).encode() == bytes(r.decoded) and len(r.starts) == len(r.tokens) for r in found)
    assert encode_texts(docs.limit(0)).collect() == []


def test_whole_table(spark, sf0001):
    found = document_byte_tokens(spark, sf0001).collect()
    texts = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr(
        "doc_id", "coalesce(text, '') as text", "sha2(coalesce(text, ''), 256) as digest").collect()}
    assert len(found) == len(texts)
    for row in found:
        assert row.n_tokens == len(LIBRARY.encode_ordinary(texts[row.doc_id].text))
        assert row.decoded_sha256 == texts[row.doc_id].digest
