"""Recommendations for users that a trained factor model has not seen.

A new user's factors x solve (YᵀY + reg · n · I) x = Yᵀr over the user's n ratings r of
movies with factors Y, as one more half-step of the alternating fit would. The model
itself stays as it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.top_scores import best_scores


def new_user_factors(movie_factors: DataFrame, rows: DataFrame, rank: int, reg: float) -> DataFrame:
    """``user_id, features, n_used`` for each user of ``rows`` (user_id, movie_id, rating) with a known movie.

    The equations are sums over a user's rows, so they are added up before the shuffle.
    """
    f = [F.col("features")[i].cast("double") for i in range(rank)]
    sums = rows.join(movie_factors, "movie_id").groupBy("user_id").agg(
        F.array(*(F.sum(a * b) for a in f for b in f)).alias("gram"),
        F.array(*(F.sum(a * F.col("rating")) for a in f)).alias("right"), F.count(F.lit(1)).alias("n_used"))

    def solved(batches):
        for users in batches:
            if len(users):
                gram = np.stack(users["gram"]).reshape(-1, rank, rank)
                gram = gram + reg * users["n_used"].to_numpy()[:, None, None] * np.eye(rank)
                x = np.linalg.solve(gram, np.stack(users["right"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({"user_id": users["user_id"], "features": list(x), "n_used": users["n_used"]})

    return sums.mapInPandas(solved, "user_id bigint, features array<double>, n_used bigint")


def recommend_to(users: DataFrame, movie_factors: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """``user_id, rank, movie_id, score, n_used``: the k best movies that ``rated`` (user_id, movie_id) lacks.

    ``users`` is what :func:`new_user_factors` returns.
    """
    return best_scores(users, movie_factors, k, rated).join(users.select("user_id", "n_used"), "user_id")
