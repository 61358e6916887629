"""Data-quality checks over the stored ratings and the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.config import NO_GENRES
from reelrank.functions import on_half_star_scale
from reelrank.functions.time import earliest_rating_time, hours_between
from reelrank.operators.ratings import RATING_COLUMNS

RATING_CHECKS = ["rows", "distinct_rows", "no_movie", "no_rating", "off_scale", "unknown_movie",
                 "no_time", "bad_time", "late", "repeat_pairs"]
CATALOGUE_CHECKS = ["rows", "distinct_ids", "no_title", "padded_title", "non_ascii_title", "no_genres",
                    "empty_token", "repeated_token", "no_year"]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def _as_rows(totals: DataFrame, checks: list[str]) -> DataFrame:
    """Turn a one-row table of counts into one (check, n_rows) row per check."""
    stack = F.expr("stack({}, {})".format(
        len(checks), ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)))
    return totals.select(stack.alias("check", "n_rows"))


def ratings_quality_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """How many ratings rows show each data problem; one row per check, each counted independently.

    Flag counts come from one pass; the two distinct counts are separate
    aggregates whose partial step runs before their shuffle.
    """
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    r = ratings.join(known, "movie_id", "left")
    rating, rated_at = F.col("rating"), F.col("rated_at")
    flags = r.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("movie_id").isNull()).alias("no_movie"),
        _count_if(rating.isNull() | F.isnan(rating)).alias("no_rating"),
        _count_if(rating.isNotNull() & ~F.isnan(rating) & ~on_half_star_scale(rating)).alias("off_scale"),
        _count_if(F.col("movie_id").isNotNull() & F.col("_known").isNull()).alias("unknown_movie"),
        _count_if(rated_at.isNull()).alias("no_time"),
        _count_if((rated_at < earliest_rating_time())
                  | (rated_at > F.col("received_at"))).alias("bad_time"),
        _count_if(hours_between("received_at", "rated_at") > 24).alias("late"),
        _count_if(F.col("movie_id").isNotNull()).alias("repeat_pairs"),
    )
    # repeat_pairs = rows with a movie − distinct (user, movie) pairs: the
    # first term comes from the flag pass, the second is added negated.
    distinct_rows = (ratings.select(*RATING_COLUMNS).distinct()
                     .agg(F.lit("distinct_rows").alias("check"), F.count(F.lit(1)).alias("n_rows")))
    distinct_pairs = (ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct()
                      .agg(F.lit("repeat_pairs").alias("check"), (-F.count(F.lit(1))).alias("n_rows")))
    checks = [c for c in RATING_CHECKS if c != "distinct_rows"]
    parts = _as_rows(flags, checks).unionByName(distinct_rows).unionByName(distinct_pairs)
    return parts.groupBy("check").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))


def catalogue_quality_summary(movies: DataFrame) -> DataFrame:
    """How many catalogue rows show each data problem; one row per check."""
    title, genres = F.col("title"), F.col("genres")
    raw_tokens = F.split(genres, "[|]")
    tokens = F.array_remove(raw_tokens, "")
    no_genres = (genres.isNull() | (genres == "") | (genres == NO_GENRES) | (F.size(tokens) == 0))
    flags = movies.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("movie_id").alias("distinct_ids"),
        _count_if(title.isNull() | (title == "")).alias("no_title"),
        _count_if(title.startswith(" ") | title.endswith(" ")).alias("padded_title"),
        _count_if(title.rlike("[^\\x00-\\x7F]")).alias("non_ascii_title"),
        _count_if(no_genres).alias("no_genres"),
        _count_if((F.size(tokens) > 0) & F.array_contains(raw_tokens, "")).alias("empty_token"),
        _count_if(F.size(tokens) > F.size(F.array_distinct(tokens))).alias("repeated_token"),
        _count_if(title.isNotNull() & ~F.rtrim(title).rlike("\\([0-9]{4}\\)\\z")).alias("no_year"),
    )
    return _as_rows(flags, CATALOGUE_CHECKS)


def conflicting_movie_rows(movies: DataFrame) -> DataFrame:
    """Catalogue ids stored more than once, with distinct titles and genres and whether they disagree."""
    return (movies.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("title").alias("n_titles"),
                 F.countDistinct("genres").alias("n_genres"))
            .where(F.col("n_rows") > 1)
            .withColumn("conflicting", (F.col("n_titles") > 1) | (F.col("n_genres") > 1)))
