"""Data-quality jobs: row checks, de-duplication, current versions, and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import quality
from reelrank.operators import ratings as rops
from reelrank.plans.output import store_table
from reelrank.sources import read_movies, read_ratings


def validate_ratings(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every ratings row with its first data problem; the rows with a problem are stored as a quarantine.

    Only the problem rows are written (a small share of the table); the
    returned table of all rows stays lazy, so a caller that only needs the
    quarantine never materialises a second copy of the ratings.
    """
    flagged = rops.first_problem(read_ratings(spark, data_dir), read_movies(spark, data_dir))
    store_table(spark, ratings_quarantine(flagged), "ratings_quarantine", path=quarantine_path)
    return flagged


def ratings_quarantine(validated: DataFrame) -> DataFrame:
    """The rows of a validated ratings table that have a problem."""
    return validated.where(F.col("problem").isNotNull())


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ratings without exact repeated rows."""
    return rops.dedupe_ratings(read_ratings(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per (user, movie): the one given last, with the number of versions."""
    return rops.latest_ratings(read_ratings(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Valid ratings with a reproducible hash-chosen ``in_train`` flag (about 80/20)."""
    return rops.holdout_split(read_ratings(spark, data_dir), seed, train_percent)


def ratings_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each data problem in the stored ratings."""
    return quality.ratings_quality_summary(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def catalogue_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each data problem in the stored catalogue."""
    return quality.catalogue_quality_summary(read_movies(spark, data_dir))


def conflicting_movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ids stored more than once and whether their rows disagree."""
    return quality.conflicting_movie_rows(read_movies(spark, data_dir))
