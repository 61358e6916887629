"""Summary and lookup jobs over the stored ratings and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import DEFAULT_USER, TOP_K
from reelrank.functions import fixed_decimals
from reelrank.operators import ratings as rops
from reelrank.operators import stats
from reelrank.operators.titles import attach_titles, title_lookup as build_title_lookup
from reelrank.operators.topk import top_k
from reelrank.sources import read_movies, read_ratings


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie id to ASCII display title (and the raw smallest title) for every catalogue id."""
    return build_title_lookup(read_movies(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count and mean of valid ratings, with first and last rating time."""
    return rops.user_rating_stats(read_ratings(spark, data_dir))


def ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the sorted list of (movie_id, rating) of every valid row."""
    return rops.ratings_by_user(read_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: count, distinct raters and mean rating, with its title."""
    s = stats.movie_rating_stats(read_ratings(spark, data_dir))
    return attach_titles(s, read_movies(spark, data_dir)).select(
        "movie_id", "title", "n_ratings", "n_users", "mean_rating")


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k movies with the most valid ratings, with titles."""
    counts = stats.movie_counts(read_ratings(spark, data_dir)).select("movie_id", "n_ratings")
    top = top_k(counts, [F.col("n_ratings").desc(), F.col("movie_id").asc()], k)
    return attach_titles(top, read_movies(spark, data_dir)).select("rank", "movie_id", "title", "n_ratings")


def top_rated_movies(spark: SparkSession, data_dir: str, min_ratings: int = 100,
                     k: int = TOP_K) -> DataFrame:
    """The k best mean ratings among movies with at least ``min_ratings`` valid ratings."""
    counts = stats.movie_counts(read_ratings(spark, data_dir)).where(F.col("n_ratings") >= min_ratings)
    order = [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()]
    top = top_k(counts, order, k)
    return attach_titles(top, read_movies(spark, data_dir)).select(
        "rank", "movie_id", "title", "n_ratings", "mean_rating")


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per rating value, NaN and NULL included."""
    return stats.rating_value_distribution(read_ratings(spark, data_dir))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, active users and rated movies per UTC month of the rating time."""
    return stats.monthly_rating_counts(read_ratings(spark, data_dir))


def dangling_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids named by ratings but missing from the catalogue."""
    return stats.dangling_ratings(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def late_ratings(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Ratings that reached the collection more than a day after they were given."""
    return rops.late_ratings(read_ratings(spark, data_dir), hours)


def user_history_for(ratings: DataFrame, movies: DataFrame, user_ids) -> DataFrame:
    """Valid rows of the chosen users with ASCII titles, repeats kept."""
    rows = rops.user_ratings(rops.valid_ratings(ratings), user_ids)
    return attach_titles(rows, movies).select("user_id", "movie_id", "title", "rating", "rated_at")


def user_history(spark: SparkSession, data_dir: str, user_ids=(DEFAULT_USER,)) -> DataFrame:
    """What the chosen users have rated, with ASCII titles."""
    return user_history_for(read_ratings(spark, data_dir), read_movies(spark, data_dir), user_ids)


def user_history_report(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """A user's rated movies as printable 'title: rating' lines (one decimal)."""
    h = user_history(spark, data_dir, [user_id])
    return h.select("movie_id", F.concat(F.coalesce("title", F.lit("")), F.lit(": "),
                                         fixed_decimals("rating", 1)).alias("line"))
