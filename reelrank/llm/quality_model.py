"""A quality classifier: naive Bayes features in a linear support vector machine.

The features of a text are the n-grams of its words in lower case, and the n-grams of
their shapes (letter case, length, digits, punctuation, and whether a word repeats the one
before). Both are hashed, each kind to its own half of the buckets.
Each n-gram indicator is scaled by the log ratio of its share in good and in bad texts. A
linear hinge-loss model is then fitted by dual coordinate descent, and a logistic curve
turns its margins into scores. All of this learns from one bounded sample of labelled texts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.encoding import text_blocks
from reelrank.llm.quality_rules import split_words
from reelrank.llm.tables import corpus_table

BUCKETS = 1 << 20
#: Patterns and their marks: private-use characters, which no later pattern matches.
SHAPES = ((r"\p{Lu}{2,}", "\ue000"), (r"\p{Lu}", "\ue001"), (r"[\p{L}\p{M}]{13,}", "\ue002"),
          (r"[\p{L}\p{M}]+", "\ue003"), (r"\p{N}+", "\ue004"))
REPEATED = np.uint64(zlib.crc32(b"repeated word"))


def word_shapes(words: pa.Array) -> pa.Array:
    """Each word with its runs of letters and digits replaced by marks."""
    for pattern, mark in SHAPES:
        words = pc.replace_substring_regex(words, pattern, mark)
    return words


def _hashed(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    marks = np.array([zlib.crc32(s.encode()) for s in encoded.dictionary.to_pylist()], np.uint64)
    return marks[encoded.indices.to_numpy()] if len(marks) else np.zeros(0, np.uint64)


def text_ngrams(texts: pa.Array, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of words and of word shapes: (text number, feature), sorted."""
    words = split_words(texts)
    codes, text_of = words.codes, words.text_of
    again = np.append(False, (codes[1:] == codes[:-1]) & (text_of[1:] == text_of[:-1]))[:len(codes)]
    shapes = np.where(again, REPEATED, _hashed(word_shapes(words.distinct))[codes])
    found, half = [], BUCKETS // 2
    for first, tokens in ((0, shapes), (half, _hashed(pc.utf8_lower(words.distinct))[codes])):
        mixed = np.zeros(len(tokens), np.uint64)
        for n in range(1, longest + 1):
            last = tokens[n - 1:]
            mixed = (mixed[:len(last)] + last + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            inside = text_of[:len(last)] == text_of[n - 1:]
            feature = first + (mixed >> np.uint64(40)).astype(np.int64) % half
            found.append((text_of[:len(last)] * BUCKETS + feature)[inside])
    keys = np.concatenate(found)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    return keys // BUCKETS, keys % BUCKETS


def _blocks(batch: pa.RecordBatch):
    """Ids (first column), text numbers and features of the texts (second column), a block at a time."""
    done = 0
    for texts in text_blocks(pc.fill_null(batch.column(1), "")):
        yield batch.column(0).slice(done, len(texts)), *text_ngrams(texts)
        done += len(texts)


def features(docs: DataFrame) -> DataFrame:
    """The sorted feature numbers of each document's whole text, place and label (columns place, text, label)."""

    def found(batches):
        for batch in batches:
            done = 0
            for places, rows, values in _blocks(batch):
                offsets = np.searchsorted(rows, np.arange(len(places) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([places, lists, batch.column(2).slice(done, len(places))], ["place", "features", "label"])
                done += len(places)

    return docs.mapInArrow(found, "place long, features array<int>, label int")


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The log ratio of each feature's smoothed share in good texts to that in bad ones."""
    shares = []
    for own in (labels > 0, labels <= 0):
        features = np.concatenate([np.zeros(0, np.int64), *(r for r, chosen in zip(rows, own) if chosen)])
        counts = 1.0 + np.bincount(features, minlength=BUCKETS)
        shares.append(np.log(counts / counts.sum()))
    return shares[0] - shares[1]


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 0.1,
              passes: int = 30, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model by dual coordinate descent; features count as ``scale``."""
    sign = np.where(labels > 0, 1.0, -1.0)
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    square = np.array([scale[r] @ scale[r] + 1 for r in rows])
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        largest = 0.0
        for i in rng.permutation(len(rows)):
            values = scale[rows[i]]
            gradient = sign[i] * (weights[rows[i]] @ values + bias) - 1
            step = np.clip(alpha[i] - gradient / square[i], 0, cost) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * sign[i] * values
                bias += step * sign[i]
                largest = max(largest, abs(step))
        if largest < 1e-4 * cost:
            break
    return weights * scale, bias


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins of known label, with smoothed targets."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        x = np.stack([margins, np.ones_like(margins)])
        change = np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-6 * np.eye(2), x @ (target - p))
        slope, offset = slope + np.clip(change[0], -1, 1), offset + np.clip(change[1], -1, 1)
    return max(slope, 1e-3), offset


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher for texts like those labelled 1) of every document.

    ``labels`` has doc_id and label (0, 1; nulls are ignored). The model learns from at most
    ``sample_rows`` of its documents, chosen by a hash of the id, and its curve from another
    quarter as many. Rows that share an id teach by the smallest of their texts, and each is
    scored. Null and empty texts have no features and get the score of the bias. Without
    rows of both classes all scores are the share of label 1, or 0.5. An empty table gives
    an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = texts.select("doc_id").join(labels, "doc_id").distinct().withColumn("place", F.xxhash64("doc_id")).orderBy(
        "place", "doc_id", "label").limit(sample_rows + sample_rows // 4)
    sample = texts.join(F.broadcast(chosen), "doc_id").groupBy("place", "doc_id", "label").agg(F.min("text").alias("text"))
    picked = features(sample.select("place", "text", "label")).toArrow().sort_by([("place", "ascending"), ("label", "ascending")])
    known = picked["label"].to_numpy()
    own = [values.values.to_numpy() for values in picked["features"]]
    weights, bias, slope, offset = np.zeros(BUCKETS), 0.0, 0.0, 0.0
    if 0 < known.sum() < len(known):
        cut = max(1, len(known) * 4 // 5)
        weights, bias = fit_hinge(own[:cut], known[:cut], log_count_ratios(own[:cut], known[:cut]))
        margins = np.array([weights[r].sum() + bias for r in own])
        slope, offset = fit_curve(margins[cut:], known[cut:]) if 0 < known[cut:].sum() < len(known) - cut else (1.0, 0.0)
    elif len(known):
        offset = 30.0 if known.all() else -30.0
    weights = weights.astype(np.float32)

    def scored(batches):
        for batch in batches:
            for ids, rows, values in _blocks(batch):
                margin = np.bincount(rows, weights[values], len(ids)) + bias
                score = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(score)], ["doc_id", "score"])

    return texts.mapInArrow(scored, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, sf_dir: str, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents, learnt without the fold of ids that ``held_out`` marks."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    labels = corpus_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(corpus_table(spark, sf_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted"))
