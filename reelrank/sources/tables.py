"""Scans of the stored tables with declared schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.sources.store import Store, read_collection


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str | Store, name: str) -> DataFrame:
    """Scan a stored Parquet table, or that collection of a store, with its declared schema."""
    schema = schemas.TABLES[name]
    if isinstance(data_dir, Store):
        return read_collection(spark, data_dir, data_dir.names.get(name, name), schema)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ratings collection."""
    return read_table(spark, data_dir, "ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalogue."""
    return read_table(spark, data_dir, "movies")


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ratings CSV lines: ``file, line_no, value``."""
    return read_table(spark, data_dir, "rating_lines")


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered catalogue CSV lines: ``file, line_no, value``."""
    return read_table(spark, data_dir, "movie_lines")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``file``, ``value``.

    Raw deliveries can be read this way; line numbers are not available from a
    distributed text scan, so the stored delivery tables carry them instead.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value")))
