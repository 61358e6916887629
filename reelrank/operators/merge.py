"""Merging deliveries into the stored tables: one current row per key.

Each merge is a single aggregation keyed by the table key, using
``max_by``/``min_by`` over an ordering struct. These are ordinary
aggregates with a partial step before the shuffle, so a key with millions of
versions is reduced map-side instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ratings import valid_ratings


def upsert_ratings(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) from stored valid rows and delivered good rows.

    The winner has the latest ``rated_at`` (NULL oldest); on a tie a
    delivered row beats a stored one; then the latest ``received_at`` among
    stored rows, or the greatest (file, line_no) among delivered rows; then
    the highest rating. Exact repeats collapse, and merging the same
    delivery again gives the same table.
    """
    s = valid_ratings(stored).select(
        "user_id", "movie_id", "rating", "rated_at", "received_at",
        F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("line_no"),
        F.lit(False).alias("is_delivered"))
    d = delivered.select(
        "user_id", "movie_id", "rating", "rated_at", F.lit(None).cast("timestamp").alias("received_at"),
        "file", "line_no", F.lit(True).alias("is_delivered"))
    key = F.struct(F.col("rated_at").isNotNull(), F.col("rated_at"), F.col("is_delivered"),
                   F.col("received_at"), F.col("file"), F.col("line_no"), F.col("rating"))
    row = F.struct("rating", "rated_at", "is_delivered")
    return (s.unionByName(d).groupBy("user_id", "movie_id")
            .agg(F.max_by(row, key).alias("w"))
            .select("user_id", "movie_id", "w.rating", "w.rated_at",
                    F.when(F.col("w.is_delivered"), "delivered").otherwise("stored").alias("source")))


def upsert_movies(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per movie id: the latest delivered line, else the smallest stored row.

    Delivered ids take the row with the greatest (file, line_no). Stored-only
    ids keep the row with the smallest title, then the smallest genres, NULLs
    last. Nothing is deleted.
    """
    d = (delivered.groupBy("movie_id")
         .agg(F.max_by(F.struct("title", "genres"), F.struct("file", "line_no")).alias("w"))
         .select("movie_id", "w.title", "w.genres", F.lit("delivered").alias("source")))
    order = F.struct(F.col("title").isNull(), F.col("title"), F.col("genres").isNull(), F.col("genres"))
    s = (stored.groupBy("movie_id")
         .agg(F.min_by(F.struct("title", "genres"), order).alias("w"))
         .select("movie_id", "w.title", "w.genres", F.lit("stored").alias("source")))
    return d.unionByName(s.join(d.select("movie_id"), "movie_id", "left_anti"))
