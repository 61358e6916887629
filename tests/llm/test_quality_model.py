import os

import random

import numpy as np
import pyarrow as pa

from reelrank.llm.quality_model import (BUCKETS, document_quality, fit_hinge, log_count_ratios, score_quality,
                                        word_shapes)

SCHEMA = "doc_id long, text string, score string, features int"


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = (rows[rows.quality == q] for q in (1, 0))
    assert len(bad) > 50
    assert (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.9
    assert (good.score.to_numpy()[:, None] > bad.score.to_numpy()).mean() > 0.97


def test_texts_that_differ_only_in_their_words(spark):
    rng = random.Random(3)
    kinds = ["buy cheap pills now and save money today".split(), "the river bends past old farms near town".split()]  # made up for the test
    texts = [" ".join(rng.choices(kinds[i % 2], k=12)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    scores = {r.doc_id: r.score for r in score_quality(docs, docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 2) label")).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(300, 400))


def test_shapes_differ():
    words = ["USA", "A", "Paris", "paris", "internationally", "Internationally", "1984", "a1", "USA!"]
    assert len(set(word_shapes(pa.array(words)).to_pylist())) == len(words)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(
        [None, "", "A calm text of words.", "BAD!! BAD!!", "word " * 100_000, "A calm text of words."] * 8)], SCHEMA)
    labels = docs.select("doc_id", docs.text.startswith("A").cast("int").alias("label"))
    scores = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(scores) == 48 and scores[2] == scores[5] > 0.5 > scores[3] and 0 <= scores[0] == scores[1] <= 1
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).collect() == []


def test_hinge_fit_separates():
    rows = [np.array([0, 2 + i % 5]) if i % 2 else np.array([1, 2 + i % 5]) for i in range(60)]
    weights, bias = fit_hinge(rows, np.arange(60) % 2, np.ones(BUCKETS), cost=1.0)
    assert all((weights[r].sum() + bias > 0) == bool(i % 2) for i, r in enumerate(rows))


def test_count_ratios_and_fit_equal_plain_versions():
    rng = random.Random(5)
    rows = [np.array(sorted(rng.sample(range(30), 6) + [30 + i % 2] * (rng.random() < 0.8))) for i in range(80)]
    labels = np.arange(80) % 2
    scale = log_count_ratios(rows, labels)
    for feature in range(32):
        share = []
        for kind in (1, 0):
            own = [r for r, label in zip(rows, labels) if label == kind]
            share.append((1 + sum(feature in r for r in own)) / (BUCKETS + sum(map(len, own))))
        assert abs(scale[feature] - np.log(share[0] / share[1])) < 1e-9

    # The same loss by plain subgradient steps on a dense matrix, with a last column for the bias.
    x = np.zeros((80, 33))
    for i, r in enumerate(rows):
        x[i, r] = scale[r]
    x[:, 32] = 1
    y = 2.0 * labels - 1
    loss = lambda w: w @ w / 2 + 0.1 * np.maximum(0, 1 - y * (x @ w)).sum()
    w, best = np.zeros(33), np.inf
    for step in range(1, 20_001):
        w = w - (w - 0.1 * (x * y[:, None])[y * (x @ w) < 1].sum(axis=0)) / step
        best = min(best, loss(w))
    weights, bias = fit_hinge(rows, labels, scale, passes=500)
    own = np.append(np.divide(weights[:32], scale[:32], out=np.zeros(32), where=scale[:32] != 0), bias)
    assert loss(own) < best * 1.001


def test_repeated_ids_learn_alike_in_any_order(spark):
    rows = [(i % 30, ("good calm words " if i % 2 else "bad loud noise ") * (1 + i // 30), "x", 0) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, label int")
    runs = [sorted(tuple(r) for r in score_quality(spark.createDataFrame(own, SCHEMA), labels).collect()) for own in (rows, rows[::-1])]
    assert runs[0] == runs[1] and len(runs[0]) == 120
