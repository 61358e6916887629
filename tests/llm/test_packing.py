import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from reelrank.llm.encoding import tokenizer_file
from reelrank.llm.packing import best_fit, pack_documents

SCHEMA = "doc_id long, text string, length string, size int"


def placed_without_gaps(rows, capacity):
    """Each sequence's pieces cover it from 0 on, one after another."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def sequential_best_fit(lengths, capacity):
    """How many sequences best fit needs that takes one piece after another, longest first."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= n), default=None)
        if gap is None:
            gap = capacity
        else:
            gaps.remove(gap)
        gaps.append(gap - n)
    return len(gaps)


def test_pieces_hold_the_documents_ids(spark):
    texts = ["Hello, World!", None, "", " \t\n", "Straße   x... isn't 3.14,\nend.", "<|endoftext|> Word", "a b " * 300,
             "Hello, World!"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = pack_documents(docs, capacity=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for r in own for x in struct.unpack(f"<{r.length}I", r.ids)] == ids
        assert all(r.length == 64 for r in own[:-1]) and [r.start for r in own] == [64 * r.piece for r in own]
        assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    placed_without_gaps(rows, 64)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("lengths", [
    [(37 * i * i) % 99 + 1 for i in range(600)],  # mixed
    [60] * 50 + [40] * 50 + [41] * 3,  # ties, exact fits
    [1] * 2500,  # tiny pieces only
    [99],
])
def test_few_sequences(spark, lengths):
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    rows = best_fit(pieces, 100).join(pieces, "id").collect()
    assert sorted(r.id for r in rows) == list(range(len(lengths)))
    assert placed_without_gaps(rows, 100) <= sequential_best_fit(lengths, 100) * 1.02 + 1


def test_short_pieces_pack_as_well_as_in_sequence(spark):
    lengths = [20 + (i * i * 7919) % 61 for i in range(50_000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    rows = best_fit(pieces, 4096).join(pieces, "id").collect()
    assert sorted(r.id for r in rows) == list(range(len(lengths)))
    assert placed_without_gaps(rows, 4096) <= sequential_best_fit(lengths, 4096) * 1.01
