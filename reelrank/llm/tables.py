"""Reading corpus tables and storing intermediate ones on the shared file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import new_location

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the corpus folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written once and read back, so that later steps neither repeat nor lose its work.

    The files lie in a new folder below the session's shared work folder, or at ``path``,
    which must not exist yet.
    """
    location = path or new_location(df.sparkSession, name)
    df.write.option("compression", "zstd").mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def join_spread(rows: DataFrame, values: DataFrame, key: str, parts: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row for each ``key``, however many rows share a key.

    At most ``parts`` keys can each hold more than one in ``parts`` of all rows. Their
    values are broadcast, so these rows stay where they are; the others are shuffled by key.
    Both tables should be stored ones, as they are read more than once.
    """
    least = rows.count() / parts
    frequent = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > least).select(key)
    frequent = stored(values.join(F.broadcast(frequent), key), "frequent-keys")
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(values, key)
    return rows.join(F.broadcast(frequent), key).unionByName(others)
