"""Encoding texts as byte-level BPE tokens, and decoding tokens back to bytes and texts.

The vocabulary is a file of ranks: a line for each token with its bytes in base 64 and its
id. A byte-level tokenizer of the ``tokenizers`` library works on characters, so every byte
gets a visible character of its own. Encoding goes through that mapping, decoding reverses
it. A token may end inside a character; offsets and decoded tokens account for that.

Ids are kept as little-endian unsigned 32-bit integers, one after another.
"""

from __future__ import annotations

import base64
import codecs
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.encoding import in_worker, text_blocks, tokenizer_file
from reelrank.llm.tables import corpus_table

#: What a text is cut into before its bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_KNOWN_WORDS = 400_000
LONGEST_KNOWN_WORD = 64
#: A space that white space or the end follows; the split pattern may keep such spaces together.
_OPEN_SPACE = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)"


def byte_characters() -> list[str]:
    """A visible character for each byte: itself if printable in Latin-1, else the next one from U+0100 on."""
    visible = [chr(b).isprintable() and b != 0x20 for b in range(256)]
    hidden = np.cumsum([not v for v in visible]) - 1
    return [chr(b) if visible[b] else chr(256 + int(hidden[b])) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The id of each token by its bytes."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The pair of earlier tokens that each longer token was merged from, in order of rank.

    The merges learnt before a token lead to exactly that pair, so they are applied to the
    token's own bytes. A token that they leave in more parts can only match as a whole.
    """
    found = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best >= rank:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            found.append((parts[0], parts[1]))
    return found


class ByteBpe:
    """A vocabulary for encoding and decoding, with the ids of recent words at hand."""

    def __init__(self, path: str):
        self.ranks, self.characters = read_ranks(path), byte_characters()
        byte = {c: b for b, c in enumerate(self.characters)}
        self.pieces = np.full(max(self.ranks.values()) + 1, b"", object)
        for token, i in self.vocabulary().items():
            self.pieces[i] = bytes(byte[c] for c in token)
        self.sizes = np.array(list(map(len, self.pieces)), np.int64)
        self.known: dict[str, bytes] = {}

    def _shown(self, token: bytes) -> str:
        return "".join(self.characters[b] for b in token)

    def vocabulary(self) -> dict[str, int]:
        """The id of each token by its characters."""
        return {self._shown(token): i for token, i in self.ranks.items()}

    @cached_property
    def tokenizer(self):
        """The library's tokenizer, made when it is first needed: decoding does without it."""
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer(models.BPE(vocab=self.vocabulary(), ignore_merges=True,
                                         merges=[(self._shown(a), self._shown(b)) for a, b in merges(self.ranks)]))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return tokenizer

    def _encoded(self, parts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty.

        A space before a visible character always starts a new token, so texts are cut
        there and each distinct word is encoded once.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _OPEN_SPACE).to_pylist()
        words = [[t] if w else t.split(" ") for t, w in zip(texts.to_pylist(), whole)]
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known = {}
        heads = self._encoded([w[0] for w in words])
        missing = list({part for w in words for part in w[1:] if part not in self.known})
        block = dict(zip(missing, self._encoded([" " + part for part in missing])))
        long = {part: block[part] for part in missing if len(part) > LONGEST_KNOWN_WORD}
        self.known.update(block)
        ids = [head + b"".join(map(self.known.__getitem__, w[1:])) for head, w in zip(heads, words)]
        for part in long:
            del self.known[part]
        return ids

    def starts(self, ids: bytes) -> np.ndarray:
        """The character in which each token of a whole text begins."""
        tokens = np.frombuffer(ids, "<u4")
        first = np.cumsum(self.sizes[tokens]) - self.sizes[tokens]
        data = np.frombuffer(self.decode(ids), np.uint8)
        return (np.cumsum((data & 0xC0) != 0x80) - 1)[first]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self.pieces[np.frombuffer(ids, "<u4")].tolist())

    def texts(self, ids: bytes) -> list[str]:
        """What each token adds to the text; a character split over tokens comes with the last of them."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = np.frombuffer(ids, "<u4").tolist()
        return [decoder.decode(self.pieces[t], final=i == len(tokens)) for i, t in enumerate(tokens, 1)]


def encode_texts(docs: DataFrame, vocabulary: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None,
                 offsets: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids of every document's whole text; with ``offsets`` also starts.

    ``starts`` holds the number of the character in which each token begins. A null or
    empty text has no tokens, repeated rows are encoded alike, an empty table gives an
    empty result, and other columns are ignored.
    """
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def encoded(batches):
        bpe = in_worker(ByteBpe, tokenizer_file(vocabulary, folder))
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column(1)):
                ids = bpe.encode(texts)
                columns = [batch.column(0).slice(done, len(texts)), pa.array(ids, pa.binary())]
                if offsets:
                    columns.append(pa.array([bpe.starts(i) for i in ids], pa.list_(pa.int32())))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts"][:len(columns)])

    kept = f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, ids binary"
    return slim.mapInArrow(encoded, kept + (", starts array<int>" if offsets else ""))


def decode_ids(encoded: DataFrame, vocabulary: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None,
               by_token: bool = False) -> DataFrame:
    """The rows of ``encoded`` (with ids) plus the bytes that their ids stand for, as ``decoded``.

    With ``by_token`` they also get ``tokens``, the text that each token adds: a character
    split over tokens comes with the last of them, and bytes that form no character, such
    as half a character at an end of cut ids, become U+FFFD. Null ids count as none.
    """
    place = encoded.columns.index("ids")

    def decoded(batches):
        bpe = in_worker(ByteBpe, tokenizer_file(vocabulary, folder))
        for batch in batches:
            ids = pc.fill_null(batch.column(place), b"").to_pylist()
            columns = [pa.array([bpe.decode(i) for i in ids], pa.binary())]
            if by_token:
                columns.append(pa.array([bpe.texts(i) for i in ids], pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "decoded", "tokens"][:batch.num_columns + len(columns)])

    new = encoded.select("*", F.lit(b"").alias("decoded"), *([F.array(F.lit("")).alias("tokens")] if by_token else []))
    return encoded.mapInArrow(decoded, new.schema)


def document_byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that these decode to."""
    encoded = encode_texts(corpus_table(spark, sf_dir, "documents"), offsets=False)
    return decode_ids(encoded).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
