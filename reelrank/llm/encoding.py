"""Token ids and token counts of whole texts, exact and fast enough for a corpus.

Two public tokenizer families split a text at white space before they merge bytes, so
the tokens of a text are those of its space-separated parts, one after another. Words
repeat, so each distinct part is encoded once and then looked up. The results equal
those of encoding the whole text with the library.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4_000_000
_OPEN_SPACE = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)"
_workers: dict = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_blocks(texts: pa.Array):
    """Slices of ``texts`` of about ``BLOCK_BYTES``, at least one row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES)))
        yield texts.slice(start, stop - start)
        start = stop


class _PartCache:
    """What distinct text parts encode to, for a bounded number of recent parts."""

    most_parts = 250_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.recent: dict = {}
        self.older: dict = {}

    def values(self, parts: list[str]) -> list:
        """The encoded value of each of these distinct parts."""
        if len(self.recent) > self.most_parts:
            self.older, self.recent = self.recent, {}
        found = [self.recent.get(p) for p in parts]
        missing = [i for i, value in enumerate(found) if value is None]
        new = []
        for i in missing:
            found[i] = self.older.get(parts[i])
            if found[i] is None:
                new.append(i)
        for i, encoded in zip(new, self.tokenizer.encode_batch_fast([parts[i] for i in new], add_special_tokens=False)):
            found[i] = self.value(encoded)
        self.recent.update((parts[i], found[i]) for i in missing)
        return found


class WordIds(_PartCache):
    """Ids of a tokenizer that drops white space and case, such as ``word_bpe_49k.json``.

    No token of such a tokenizer crosses ASCII white space. Most punctuation marks that
    end a word are tokens apart from it, so "word" and "word," share one encoding.
    """

    most_parts = 500_000

    @staticmethod
    def value(encoded) -> bytes:
        return struct.pack(f"<{len(encoded.ids)}I", *encoded.ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids end in it."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
            texts = pc.replace_substring_regex(texts, r"([a-z0-9])([.,]+)(\s)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        distinct = words.flatten().dictionary_encode()
        values = self.values(distinct.dictionary.to_pylist())
        lengths = np.fromiter(map(len, values), np.int64, len(values)) // 4
        flat = np.frombuffer(b"".join(values), "<u4")
        starts = np.cumsum(lengths) - lengths
        index = distinct.indices.to_numpy()
        counts = lengths[index]
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = flat[np.repeat(starts[index] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))]


class ByteCounts(_PartCache):
    """Token counts of a byte-level BPE such as ``byte_bpe_50k.json``.

    Such a tokenizer always starts a new token at a space that a visible character
    follows, so texts are cut there. Texts with other spaces are cut one by one.
    """

    @staticmethod
    def value(encoded) -> int:
        return len(encoded.ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Each text's number of tokens."""
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(texts, " ")
        heads = pc.list_element(words, 0)
        distinct = words.flatten().dictionary_encode()
        values = np.array(self.values([" " + p for p in distinct.dictionary.to_pylist()]), np.int64)
        sums = np.concatenate(([0], np.cumsum(values[distinct.indices.to_numpy()])))
        lengths = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        first = heads.dictionary_encode()
        counts = sums[ends] - sums[ends - lengths + 1] + np.array(
            self.values(first.dictionary.to_pylist()), np.int64)[first.indices.to_numpy()]
        for i in np.flatnonzero(pc.match_substring_regex(texts, _OPEN_SPACE).to_numpy(zero_copy_only=False)):
            parts = re.split(r"(?= \S)", texts[int(i)].as_py())
            known = dict(zip(distinct := list(dict.fromkeys(parts)), self.values(distinct)))
            counts[i] = sum(known[p] for p in parts)
        return counts


def in_worker(kind: type, path: str):
    """This Python worker's own instance for the vocabulary at ``path``."""
    if (kind, path) not in _workers:
        _workers[kind, path] = kind(path)
    return _workers[kind, path]
