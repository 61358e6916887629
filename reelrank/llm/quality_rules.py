"""Quality rules as a short-circuit cascade.

Every document is measured, and the base rules judge it by those figures. The documents
left go through a cascade of further rules: a rejected document meets no later rule. A
first pass over a sample times each rule and counts what it rejects alone; the cascade
then runs the rules by rejections per second. The order changes the cost, never which
documents are kept; where several rules reject a document, ``failed_rule`` names the one
that ran first, which can differ between runs. Rules work on columns of texts, not on one text after another.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.llm.encoding import text_blocks
from reelrank.llm.tables import corpus_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5


class Words(NamedTuple):
    """The words of a column of texts, one after another."""

    codes: np.ndarray  # a number for each word; equal words have equal numbers
    distinct: pa.Array  # the word for each number
    ends: np.ndarray  # where each text's words end

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))


def split_words(texts: pa.Array) -> Words:
    """Cut texts without nulls at ASCII white space."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    blank = pc.index(encoded.dictionary, "").as_py()
    if blank >= 0:  # a text without words is split into one empty string
        words = codes != blank
        ends, codes = np.append(0, np.cumsum(words))[ends], codes[words]
    return Words(codes, encoded.dictionary, ends)


def _per_text(words: Words, values: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(values))
    return np.diff(sums[words.ends], prepend=0)


def repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """How many words of each text lie in windows of ``window`` words that the text holds twice or more."""
    n = len(words.codes) - window + 1
    covered = np.zeros(len(words.codes) + 1, np.int64)
    if n > 0:
        text_of = words.text_of
        inside = np.flatnonzero(text_of[:n] == text_of[window - 1:])
        mixed = text_of[inside].astype(np.uint64)
        for i in range(window):  # a 64-bit hash of the text's number and the words
            mixed = (mixed ^ (words.codes[inside + i].astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(29)
        order = np.argsort(mixed, kind="stable")
        same = np.append(False, mixed[order][1:] == mixed[order][:-1])
        starts = inside[order[same | np.append(same[1:], False)]] if len(order) else inside
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + window, -1)
    return _per_text(words, (np.cumsum(covered)[:-1] > 0).astype(np.int64))


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """How many lines with a word equal an earlier line of their text."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    has_word = pc.not_equal(pc.ascii_trim_whitespace(encoded.dictionary), "").to_numpy(zero_copy_only=False)[codes]
    text_of = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy(zero_copy_only=False))
    keys = (text_of * (len(encoded.dictionary) + 1) + codes)[has_word]
    first = np.unique(keys) // (len(encoded.dictionary) + 1)
    return np.bincount(text_of[has_word], minlength=len(texts)) - np.bincount(first, minlength=len(texts))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The figures in ``MEASURES`` for each text (no nulls)."""
    words = split_words(texts)
    sizes = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    return {
        "n_words": np.diff(words.ends, prepend=0), "word_chars": _per_text(words, sizes[words.codes]),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": duplicate_lines(texts), "n_repeat_words": repeated_words(words)}


def fails_base(m: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def _count(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False).astype(np.int64)


#: Each rule gets the texts and their figures, and says which to reject.
RULES: dict[str, Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]] = {
    "many_symbols": lambda texts, m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "duplicate_lines": lambda texts, m: 10 * m["n_dup_lines"] > 6 * (_count(texts, "\n") + 1),
    "odd_word_length": lambda texts, m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"]),
    "shouting": lambda texts, m: 10 * _count(texts, r"!(\s|\z)") > 3 * m["n_words"],
    "upper_case": lambda texts, m: 2 * _count(texts, r"\p{Lu}") > _count(texts, r"\p{L}"),
    "few_letters": lambda texts, m: 10 * _count(texts, r"\p{L}") < 3 * m["word_chars"],
}


def rule_order(docs: DataFrame, text_col: str = "text", fraction: float = 0.01,
               rules: dict[str, Callable] = RULES) -> list[str]:
    """The rules' names by rejections per second on a sample; those that reject nothing come last, cheapest first."""
    def tried(batches):
        for batch in batches:
            for texts in text_blocks(pc.fill_null(batch.column(0), "")):
                m = measure(texts)
                rows = []
                for name, rule in rules.items():
                    began = time.perf_counter()
                    rejected = int(rule(texts, m).sum())
                    rows.append((name, time.perf_counter() - began, rejected))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["rule", "seconds", "rejected"])

    sample = docs.select(F.col(text_col).cast("string").alias("text")).sample(fraction, seed=6)
    found = sample.mapInArrow(tried, "rule string, seconds double, rejected long").groupBy("rule").agg(
        F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    worth = {r.rule: (r.rejected / max(r.seconds, 1e-9), -r.seconds) for r in found}
    return sorted(rules, key=lambda name: worth.get(name, (0.0, 0.0)), reverse=True)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False,
          rules: dict[str, Callable] = RULES) -> DataFrame:
    """Measure and judge every document's whole text.

    Returns doc_id, the figures in ``MEASURES``, base_failed, failed_rule (the rule of the
    cascade that rejected it, else null) and kept. With ``carry`` the source row comes
    along as the struct ``row``. A null or empty text has no words and fails; repeated
    rows are judged alike; an empty table gives an empty result.
    """
    names = rule_order(docs, text_col, rules=rules)
    row = [F.struct("*").alias("row")] if carry else []
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *row)

    def judged(batches):
        for batch in batches:
            done = 0
            for texts in text_blocks(pc.fill_null(batch.column(1), "")):
                m = measure(texts)
                base = fails_base(m)
                failed = np.full(len(texts), None, object)
                alive = np.flatnonzero(~base)
                for name in names:
                    if len(alive):
                        bad = rules[name](texts.take(pa.array(alive)), {k: v[alive] for k, v in m.items()})
                        failed[alive[bad]] = name
                        alive = alive[~bad]
                kept = np.zeros(len(texts), bool)
                kept[alive] = True
                part = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(m[k]) for k in MEASURES), pa.array(base), pa.array(failed, pa.string()),
                     pa.array(kept), *part.columns[2:]],
                    ["doc_id", *MEASURES, "base_failed", "failed_rule", "kept", *(["row"] if carry else [])])

    own = StructType.fromDDL(", ".join(f"{k} long" for k in MEASURES) + ", base_failed boolean, failed_rule string, kept boolean")
    schema = StructType([slim.schema["doc_id"], *own.fields, *slim.schema.fields[2:]])
    return slim.mapInArrow(judged, schema)


def kept_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that pass all rules, unchanged."""
    return judge(docs, carry=True, **columns).where("kept").select("row.*")


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Figures and verdict for every document."""
    return judge(corpus_table(spark, sf_dir, "documents"))
