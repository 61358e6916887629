"""Per-genre counts of catalogue movies and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.genres import genre_vocabulary, movie_genres
from reelrank.operators.ratings import valid_ratings


def genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """For each vocabulary genre: movies having it, valid ratings of those movies and their mean.

    Ratings are first folded per movie (count and sum, partial aggregation
    before the shuffle), so the genre fan-out multiplies movie rows, not
    rating rows.
    """
    per_movie = (valid_ratings(ratings).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    mg = movie_genres(movies)
    counts = (mg.join(per_movie, "movie_id", "left").groupBy("genre")
              .agg(F.countDistinct("movie_id").alias("n_movies"),
                   F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
                   F.sum("s").alias("total")))
    return (genre_vocabulary(movies).join(counts, "genre", "left")
            .select("genre", F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"),
                    F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
                    F.when(F.col("n_ratings") > 0, F.col("total") / F.col("n_ratings")).alias("mean_rating")))
