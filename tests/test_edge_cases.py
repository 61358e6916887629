"""Edge cases on small hand-made tables: missing targets, empty genres, zero totals, report lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelrank.operators import  merge, ratings as rops
from reelrank.operators.titles import title_lookup

T0 = dt.datetime(2020, 1, 1)


@pytest.fixture()
def movies(spark):
    # A made-up catalogue: a repeated id with two titles, a sentinel, empty and repeated tokens.
    rows = [(1, "Alpha (1995)", "Action|Comedy"), (1, "Alpha (1995) ", "Drama"),
            (2, "Beta, The (1996)", "Action|Comedy|Sci-Fi"), (3, "Café Gamma (2001)", "Drama"),
            (4, 'Delta "D", Jr (2010)', "(no genres listed)"), (5, "Epsilon (2015)", "Comedy|Drama|Comedy"),
            (6, None, "A||drama|"), (7, "Eta", None)]
    return spark.createDataFrame(rows, "movie_id bigint, title string, genres string")


@pytest.fixture()
def ratings(spark):
    # Made-up ratings: a zero rating, a NaN, a missing movie id, a movie absent from the catalogue.
    rows = [(1, 1, 4.0), (1, 2, 2.0), (1, 4, 5.0), (2, 1, 3.0), (2, 2, 4.0), (2, 3, 5.0), (3, 1, 5.0),
            (3, 3, 1.0), (3, 5, 3.0), (4, 4, 2.5), (5, 6, 0.0), (5, 99, 3.5), (6, 2, float("nan")),
            (6, None, 4.0)]
    return (spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
            .withColumn("rated_at", F.lit(T0)).withColumn("received_at", F.lit(T0)))


def test_titles_take_the_smallest_and_drop_non_ascii(movies):
    got = {r.movie_id: (r.title, r.raw_title) for r in title_lookup(movies).collect()}
    assert got[1] == ("Alpha (1995)", "Alpha (1995)")
    assert got[3] == ("Caf Gamma (2001)", "Café Gamma (2001)")
    assert got[6] == (None, None)


def test_latest_and_upsert_order(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    # Made-up stored and delivered versions of the same (user, movie) pairs.
    stored = spark.createDataFrame(
        [(1, 10, 3.0, t1, t1), (1, 10, 4.0, t2, t1), (1, 10, 5.0, None, t2), (2, 20, 1.0, t1, t1),
         (2, 20, 2.0, t1, t2)],
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp, received_at timestamp")
    latest = {(r.user_id, r.movie_id): (r.rating, r.n_versions) for r in rops.latest_ratings(stored).collect()}
    assert latest == {(1, 10): (4.0, 3), (2, 20): (2.0, 2)}
    delivered = spark.createDataFrame([(2, 20, 4.5, t1, "f", 3), (3, 30, 1.0, None, "f", 4)],
                                      "user_id bigint, movie_id bigint, rating double, rated_at timestamp, "
                                      "file string, line_no bigint")
    merged = {(r.user_id, r.movie_id): (r.rating, r.source) for r in merge.upsert_ratings(stored, delivered).collect()}
    assert merged == {(1, 10): (4.0, "stored"), (2, 20): (4.5, "delivered"), (3, 30): (1.0, "delivered")}


def test_time_based_jobs_ignore_the_session_time_zone(spark, data_root):
    import os

    from reelrank.plans import quality, reports
    from tests.conftest import rows_of_spark

    data = os.path.join(data_root, "odd")
    jobs = [reports.monthly_rating_counts, quality.ratings_quality_summary, reports.late_ratings]
    utc = [rows_of_spark(job(spark, data)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = [rows_of_spark(job(spark, data)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
    problems = {r.problem for r in quality.validate_ratings(spark, data).collect()}
    assert "bad_time" in problems
