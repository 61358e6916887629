"""CSV files into collections, jobs over collections, and the movie documents published from them."""

from __future__ import annotations

from pyspark.sql import functions as F
from reelrank.plans.delivery import load_ratings_csv
from reelrank.sources import read_ratings
from reelrank.sources.store import Store


def test_timestamps_out_of_range_still_load(spark, tmp_path):
    (tmp_path / "r.csv").write_text("userId,movieId,rating,timestamp\n1,2,3.5,9223372036854775807\n1,3,4.0,\n1,4,4.0\n1,5,2.0,86400\n")
    store = Store("parquet", str(tmp_path / "store"), names={"ratings": "r"})
    load_ratings_csv(spark, str(tmp_path / "r.csv"), store, collection="r")
    got = read_ratings(spark, store).select("movie_id", F.unix_seconds("rated_at")).collect()
    assert sorted(map(tuple, got)) == [(2, None), (3, None), (4, None), (5, 86400)]
