"""Operators over the stored ratings: validity, de-duplication, current versions, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.config import SPLIT_SEED, SPLIT_TRAIN_PERCENT
from reelrank.functions import hash_bucket, is_valid_rating, on_half_star_scale
from reelrank.functions.time import earliest_rating_time, hours_between

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "received_at"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that name a movie and carry a rating that is neither NULL nor NaN, repeats kept."""
    return ratings.where(is_valid_rating())


def typed_ratings(df: DataFrame, user_col: str = "userId", movie_col: str = "movieId",
                  rating_col: str = "rating", on_bad: str = "fail") -> DataFrame:
    """Project and cast three columns to ``user_id BIGINT, movie_id BIGINT, rating DOUBLE``.

    A value that does not cast, or a NaN rating, stops the job with
    ``on_bad="fail"``; ``on_bad="drop"`` removes such rows instead.
    """
    u = F.col(user_col).try_cast("bigint")
    m = F.col(movie_col).try_cast("bigint")
    r = F.col(rating_col).try_cast("double")
    out = df.select(u.alias("user_id"), m.alias("movie_id"), r.alias("rating"))
    bad = (F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("rating").isNull()
           | F.isnan("rating"))
    if on_bad == "drop":
        return out.where(~bad)
    if on_bad != "fail":
        raise ValueError("on_bad must be 'fail' or 'drop'")
    return out.where(F.when(bad, F.raise_error(F.lit("unusable ratings row"))).otherwise(F.lit(True)))


def users_below(ratings: DataFrame, bound: int | None) -> DataFrame:
    """Rows of users with ``user_id < bound``; every row when ``bound`` is None."""
    return ratings if bound is None else ratings.where(F.col("user_id") < F.lit(bound))


def user_ratings(ratings: DataFrame, user_ids) -> DataFrame:
    """Rows of the chosen users."""
    return ratings.where(F.col("user_id").isin(list(user_ids)))


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per distinct ratings row over all five columns (NULL = NULL, NaN = NaN).

    ``distinct`` is a hash aggregate with a map-side partial step, so a
    block loaded many times collapses before the shuffle.
    """
    return ratings.select(*RATING_COLUMNS).distinct()


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current row per (user_id, movie_id) among valid rows, with ``n_versions``.

    The winner has the latest ``rated_at`` (NULL oldest), then the latest
    ``received_at``, then the highest rating. ``max_by`` over a struct key is
    an ordinary aggregate, so partial aggregation happens before the shuffle
    and a hot pair never lands whole in one task.
    """
    v = valid_ratings(ratings)
    order_key = F.struct(
        F.col("rated_at").isNotNull().alias("has_time"),
        F.col("rated_at"),
        F.col("received_at"),
        F.col("rating"),
    )
    row = F.struct(*[F.col(c) for c in ["rating", "rated_at", "received_at"]])
    return (v.groupBy("user_id", "movie_id")
            .agg(F.max_by(row, order_key).alias("w"), F.count(F.lit(1)).alias("n_versions"))
            .select("user_id", "movie_id", "w.rating", "w.rated_at", "w.received_at", "n_versions"))


def holdout_split(ratings: DataFrame, seed: int = SPLIT_SEED, train_percent: int = SPLIT_TRAIN_PERCENT,
                  method: str = "hash") -> DataFrame:
    """Valid rows with ``in_train``, about ``train_percent``% true.

    ``method="hash"`` (the default) puts a row in training when the md5
    bucket of 'seed:user_id:movie_id' is below ``train_percent``: repeats of
    a pair fall on the same side and the split does not change with
    partitioning or row order. ``method="random"`` draws ``rand(seed)`` per
    row instead, which is reproducible only for the same partitioning.
    """
    v = valid_ratings(ratings)
    if method == "hash":
        flag = hash_bucket(seed, "user_id", "movie_id") < train_percent
    elif method == "random":
        flag = F.rand(seed) < F.lit(train_percent / 100.0)
    else:
        raise ValueError("method must be 'hash' or 'random'")
    return v.select("user_id", "movie_id", "rating", "rated_at", flag.alias("in_train"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: count and mean of valid ratings, first and last rating time."""
    return (valid_ratings(ratings).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.avg("rating").alias("mean_rating"),
                 F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at")))


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Per user: the array of (movie_id, rating) of every valid row, sorted by movie then rating.

    This is a per-user list by definition, so its size follows the user's
    activity; it is meant for inspection and export, not for the pairwise jobs.
    """
    return (valid_ratings(ratings).groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("ratings")))


def first_problem(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with ``problem``: the first data problem found, else NULL.

    The catalogue check is a left join to the distinct catalogue ids, so a
    movie stored twice never duplicates a ratings row.
    """
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    r = ratings.join(known, "movie_id", "left")
    rating = F.col("rating")
    problem = (
        F.when(F.col("movie_id").isNull(), "no_movie")
        .when(rating.isNull() | F.isnan(rating), "no_rating")
        .when(~on_half_star_scale(rating), "off_scale")
        .when(F.col("_known").isNull(), "unknown_movie")
        .when(F.col("rated_at").isNull(), "no_time")
        .when((F.col("rated_at") < earliest_rating_time())
              | (F.col("rated_at") > F.col("received_at")), "bad_time")
    )
    return r.select(*RATING_COLUMNS, problem.alias("problem"))


def late_ratings(ratings: DataFrame, hours: float = 24.0) -> DataFrame:
    """Rows received more than ``hours`` after they were given, with the lag in hours."""
    lag = hours_between("received_at", "rated_at")
    return (ratings.where(F.col("rated_at").isNotNull())
            .withColumn("lag_hours", lag)
            .where(F.col("lag_hours") > F.lit(hours))
            .select(*RATING_COLUMNS, "lag_hours"))
