import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import token_counts
from reelrank.llm.encoding import ByteCounts, WordIds, tokenizer_file

BYTES = ByteCounts(tokenizer_file("byte_bpe_50k.json"))
WORDS = WordIds(tokenizer_file("word_bpe_49k.json"))
PIECES = ["word", "Word", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "\0", "'s", "'", ".", ",", "...", "!?", "12",
          "é", "é", "́", "ß", "İ", "ΑΣ", "😀", "<|endoftext|>", "<|", "ENDOFTEXT|>", "‍", "中文"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), st.text(max_size=12)), max_size=4))
def test_same_tokens_as_the_library(texts):
    array = pa.array(texts, pa.string())
    expected = [len(BYTES.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert list(BYTES.count(array)) == expected
    ids, ends = WORDS.encode(array)
    assert [list(ids[a:b]) for a, b in zip([0, *ends], ends)] == [
        WORDS.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_only_unseen_texts_are_encoded(spark, tmp_path, monkeypatch):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = ["one two", None, "", "one two", "ü " * 40_000]
    schema = "doc_id long, text string, digest string, n_tokens string"
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)] + [(0, "one two", None, None)], schema)
    cache = str(tmp_path / "cache")
    encoded = []
    real = token_counts._encoded
    monkeypatch.setattr(token_counts, "_encoded", lambda df, *a: (encoded.append(df.count()), real(df, *a))[1])
    expected = sorted((i, len((t or "").encode()), len(tokenizer.encode(t or "").ids))
                      for i, t in [*enumerate(texts), (0, "one two")])
    for _ in range(2):
        assert sorted(map(tuple, token_counts.count_tokens(docs, cache=cache).collect())) == expected
    assert encoded == [3, 0]
    assert token_counts.count_tokens(docs.limit(0)).collect() == []
