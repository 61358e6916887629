"""Delivery jobs: load delivered CSV lines, quarantine bad ones, audit files and merge into the store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import MOVIES_HEADER, RATINGS_HEADER
from reelrank.operators import delivery, merge
from reelrank.plans.output import store_table
from reelrank.session import new_location
from reelrank.sources import read_movie_lines, read_movies, read_rating_lines, read_ratings
from reelrank.streaming import ingest


def delivery_source(data_dir: str, name: str) -> str:
    """A file-stream source path that matches exactly the stored table ``name`` below ``data_dir``.

    A one-character glob lets the stream source accept a single file as well
    as a folder of part files.
    """
    return os.path.join(data_dir, f"[{name[0]}]{name[1:]}.parquet")


def ingest_rating_file(spark: SparkSession, data_dir: str, source: str | None = None,
                       store: str | None = None) -> DataFrame:
    """Load delivered ratings lines into the store, exactly once; return the loaded rows.

    ``source`` is the location of the delivered lines (default: the
    ``rating_lines`` table of ``data_dir``); ``store`` holds the loaded rows
    (laid out by user), the quarantine and the load's checkpoint. Running it
    again with the same store loads only lines that arrived since.
    """
    store = store or new_location(spark, "delivery_store")
    query = ingest.start_rating_load(spark, source or delivery_source(data_dir, "rating_lines"), store)
    ingest.run_until_caught_up(query)
    return ingest.loaded_ratings(spark, store)


def ingest_movie_file(spark: SparkSession, data_dir: str, source: str | None = None,
                      store: str | None = None) -> DataFrame:
    """Load delivered catalogue lines into the store, exactly once; return the loaded rows."""
    store = store or new_location(spark, "delivery_store")
    query = ingest.start_movie_load(spark, source or delivery_source(data_dir, "movie_lines"), store)
    ingest.run_until_caught_up(query)
    return ingest.loaded_movies(spark, store)


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ratings lines that cannot be loaded, with the reason."""
    return delivery.rejected(delivery.classify_rating_lines(read_rating_lines(spark, data_dir)))


def rejected_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered catalogue lines that cannot be loaded, with the reason."""
    return delivery.rejected(delivery.classify_movie_lines(read_movie_lines(spark, data_dir)))


def good_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered ratings lines that load."""
    return delivery.loaded(delivery.classify_rating_lines(read_rating_lines(spark, data_dir)),
                           delivery.RATING_ROW)


def good_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered catalogue lines that load."""
    return delivery.loaded(delivery.classify_movie_lines(read_movie_lines(spark, data_dir)),
                           delivery.MOVIE_ROW)


def _file_summary(classified: DataFrame, headers: DataFrame, kind: str) -> DataFrame:
    first = headers.where(F.col("line_no") == 1).select("file", "is_header")
    counts = (classified.groupBy("file")
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.count(F.when(F.col("outcome") == "loaded", 1)).alias("n_good"),
                   F.count(F.when(F.col("outcome") == "skipped", 1)).alias("n_skipped"),
                   F.count(F.when(F.col("outcome") == "rejected", 1)).alias("n_rejected"),
                   F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")))
    header_of = first.groupBy("file").agg(F.bool_or("is_header").alias("has_header"))
    return (counts.join(header_of, "file", "left")
            .select(F.lit(kind).alias("kind"), "file", "n_lines", "n_good", "n_skipped", "n_rejected",
                    F.coalesce("has_header", F.lit(False)).alias("has_header"), "first_line", "last_line"))


def delivery_file_summary(spark: SparkSession, data_dir: str, path: str | None = None,
                          store: str | None = None) -> DataFrame:
    """Per delivered file: lines loaded, skipped and rejected, and whether it starts with a header; stored.

    With ``store`` (the folder a load wrote to) the audit is written next to
    the loaded data, as ``<store>/delivery_audit``.
    """
    if path is None and store is not None:
        path = os.path.join(store, "delivery_audit")
    rl, ml = read_rating_lines(spark, data_dir), read_movie_lines(spark, data_dir)
    summary = _file_summary(delivery.classify_rating_lines(rl), delivery.header_flags(rl, RATINGS_HEADER),
                            "ratings").unionByName(
        _file_summary(delivery.classify_movie_lines(ml), delivery.header_flags(ml, MOVIES_HEADER), "movies"))
    return store_table(spark, summary, "delivery_file_summary", path=path)


def delivery_unknown_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered users and movies that the stored tables do not know yet."""
    good = good_rating_lines(spark, data_dir)
    users = (good.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
             .join(read_ratings(spark, data_dir).select(F.col("user_id").alias("id")), "id", "left_anti")
             .select(F.lit("user").alias("kind"), "id", "n_rows", F.lit(None).cast("boolean").alias("in_delivery")))
    new_movies = good_movie_lines(spark, data_dir).select(F.col("movie_id").alias("id")).distinct() \
        .withColumn("_new", F.lit(True))
    movies = (good.groupBy(F.col("movie_id").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
              .join(read_movies(spark, data_dir).select(F.col("movie_id").alias("id")), "id", "left_anti")
              .join(new_movies, "id", "left")
              .select(F.lit("movie").alias("kind"), "id", "n_rows",
                      F.coalesce("_new", F.lit(False)).alias("in_delivery")))
    return users.unionByName(movies)


def upsert_ratings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stored ratings merged with the delivered ones, latest rating per (user, movie); stored."""
    merged = merge.upsert_ratings(read_ratings(spark, data_dir), good_rating_lines(spark, data_dir))
    return store_table(spark, merged, "merged_ratings", path=path)


def upsert_movies(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stored catalogue with the delivery applied, one row per movie id; stored."""
    merged = merge.upsert_movies(read_movies(spark, data_dir), good_movie_lines(spark, data_dir))
    return store_table(spark, merged, "merged_movies", path=path)


def load_ratings_csv(spark: SparkSession, path: str, store, header: bool = True,
                     partitions: int | None = None, on_bad: str = "fail", collection: str = "ratings") -> DataFrame:
    """Append well-formed ratings CSV files to a collection of the store, laid out by user.

    Rows whose ids or rating do not parse (or whose rating is NaN) stop the
    job, unless ``on_bad="drop"`` asks to leave them out or ``"keep"`` to load them too.
    For raw deliveries with dirty lines use ``ingest_rating_file``, which
    keeps a quarantine. Returns the rows that were appended.
    """
    from reelrank.sources.csv_files import read_ratings_csv
    from reelrank.sources.store import write_collection

    raw = read_ratings_csv(spark, path, header)
    bad = F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("rating").isNull() | F.isnan("rating")
    if on_bad == "drop":
        rows = raw.where(~bad)
    elif on_bad == "fail":
        rows = raw.where(F.when(bad, F.raise_error(F.lit("unusable ratings row"))).otherwise(F.lit(True)))
    elif on_bad == "keep":
        rows = raw
    else:
        raise ValueError("on_bad must be 'drop', 'keep' or 'fail'")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = rows.repartitionByRange(n, "user_id", "movie_id").sortWithinPartitions("user_id", "movie_id")
    write_collection(laid_out, store, collection, mode="append")
    return laid_out


def load_movies_csv(spark: SparkSession, path: str, store, header: bool = True, on_bad: str = "fail",
                    collection: str = "movies", multiline: bool = False) -> DataFrame:
    """Append quote-aware catalogue CSV files to a collection of the store.

    A row without a usable movie id stops the job, unless ``on_bad="drop"`` asks
    to leave it out.
    """
    from reelrank.sources.csv_files import read_movies_csv
    from reelrank.sources.store import write_collection

    if on_bad not in ("drop", "fail"):
        raise ValueError("on_bad must be 'drop' or 'fail'")
    bad = F.col("movie_id").isNull()
    keep = ~bad if on_bad == "drop" else F.when(bad, F.raise_error(F.lit("unusable catalogue row"))).otherwise(F.lit(True))
    rows = read_movies_csv(spark, path, header, multiline).where(keep)
    write_collection(rows, store, collection, mode="append")
    return rows
