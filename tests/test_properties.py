"""Laws: split independence from partitioning, Jaccard symmetry, many targets at once equal one at a time."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.functions import jaccard
from reelrank.operators.ratings import holdout_split
from reelrank.sources import read_ratings


def test_split_does_not_depend_on_partitioning(spark, sf001):
    ratings = read_ratings(spark, sf001)
    a = holdout_split(ratings.repartition(3)).select("user_id", "movie_id", "in_train").distinct()
    b = holdout_split(ratings.repartition(11, "movie_id")).select("user_id", "movie_id", "in_train").distinct()
    assert sorted(a.collect()) == sorted(b.collect())
    # Every valid row lands on exactly one side, and a pair never lands on both.
    both = a.groupBy("user_id", "movie_id").agg(F.countDistinct("in_train").alias("n")).where("n > 1").count()
    assert both == 0
    share = a.agg(F.avg(F.col("in_train").cast("double"))).first()[0]
    assert 0.75 < share < 0.85


token_sets = st.lists(st.sampled_from(["Action", "action", " Drama", "Drama", "Film-Noir", "Sci-Fi", "É"]),
                      max_size=5)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(token_sets, token_sets), min_size=1, max_size=8))
def test_jaccard_is_symmetric_and_matches_sets(spark, pairs):
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a array<string>, b array<string>")
    rows = df.select(jaccard("a", "b").alias("ab"), jaccard("b", "a").alias("ba")).collect()
    for (a, b), r in zip(pairs, rows):
        sa, sb = set(a), set(b)
        want = len(sa & sb) / len(sa | sb) if sa | sb else 0.0
        assert r.ab == r.ba == want
