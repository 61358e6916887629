"""The movie id to display title lookup, and attaching titles to results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import ascii_only


def title_lookup(movies: DataFrame) -> DataFrame:
    """One row per catalogue id: ``raw_title`` (smallest non-NULL title) and its ASCII-only ``title``.

    ``min`` on strings compares UTF-8 bytes, which is code-point order. The
    lookup is one partial-plus-final aggregate over the catalogue.
    """
    return (movies.groupBy("movie_id").agg(F.min("title").alias("raw_title"))
            .select("movie_id", ascii_only("raw_title").alias("title"), "raw_title"))


def attach_titles(df: DataFrame, movies: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """``df`` plus ``title`` from the lookup; NULL for ids the catalogue lacks.

    The lookup has one row per id, so the left join never adds rows. The
    planner broadcasts it when it is small and otherwise shuffles both sides.
    """
    lookup = title_lookup(movies).select(F.col("movie_id").alias(id_col), "title")
    return df.join(lookup, id_col, "left")


def movies_by_id(movies: DataFrame, movie_ids) -> DataFrame:
    """Catalogue rows of the given ids (empty for unknown ids)."""
    return movies.where(F.col("movie_id").isin(list(movie_ids)))
