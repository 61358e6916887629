"""Readers, writers and column functions: round trips and small hand-made inputs."""

from __future__ import annotations

import math
import os

import pytest

from reelrank.functions import (ascii_only, divide_profile, fixed_decimals, genre_tokens, jaccard, multi_hot,
                                scale_profile)
from reelrank.operators.ratings import typed_ratings
from reelrank.sources.store import Store, read_collection, write_collection


def _write_files(lines, folder):
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file, []).append((r.line_no, r.value))
    names = {}
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        rows.sort()
        path = os.path.join(folder, f"delivery-{i}.csv")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(v for _, v in rows) + "\n")
        names[path] = name
    return names


def test_typed_ratings_fail_or_drop(spark):
    # Made-up raw rows: one good, one with a non-numeric id, one NaN rating.
    df = spark.createDataFrame([("1", "2", "3.5"), ("x", "2", "1"), ("1", "2", "NaN")],
                               "userId string, movieId string, rating string")
    assert typed_ratings(df, on_bad="drop").collect() == [(1, 2, 3.5)]
    with pytest.raises(Exception):
        typed_ratings(df).collect()


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_store_round_trip(spark, tmp_path, fmt):
    # Made-up catalogue rows with a comma, a quote, an accent and a NULL.
    df = spark.createDataFrame([(1, "Beta, The (1996)", 'x"y'), (2, "Café", None)],
                               "movie_id bigint, title string, genres string")
    store = Store(fmt, str(tmp_path))
    write_collection(df, store, "movies")
    back = read_collection(spark, store, "movies", schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_mongodb_store_options():
    opts = Store("mongodb", "movielens", {"connection.uri": "mongodb://example"}).collection_options("ratings")
    assert opts == {"connection.uri": "mongodb://example", "database": "movielens", "collection": "ratings"}


def test_column_functions(spark):
    # Made-up genres, titles and numbers covering the sentinel, NULLs, empty tokens and rounding.
    df = spark.createDataFrame(
        [("Action|Comedy|Comedy", "Café (2001)", 0.1234565, 4.0), ("(no genres listed)", "Zeta", 2.5, -1.0),
         (None, None, 0.0000005, 4.25), ("A||B|", "x", 1.0, 0.05)],
        "genres string, title string, score double, rating double")
    rows = df.select(genre_tokens("genres").alias("t"), ascii_only("title").alias("a"),
                     fixed_decimals("score", 6).alias("s"), fixed_decimals("rating", 1).alias("r")).collect()
    assert [r.t for r in rows] == [["Action", "Comedy"], [], [], ["A", "B"]]
    assert [r.a for r in rows] == ["Caf (2001)", "Zeta", None, "x"]
    assert [r.s for r in rows] == ["0.123457", "2.500000", "0.000001", "1.000000"]
    assert [r.r for r in rows] == ["4.0", "-1.0", "4.3", "0.1"]


def test_profile_map_functions(spark):
    df = spark.createDataFrame([(["Action"], ["Action", "Drama"])], "t array<string>, v array<string>")
    hot = df.select(multi_hot("t", "v").alias("p")).first().p
    assert hot == {"Action": 1, "Drama": 0}
    m = df.select(multi_hot("t", "v").alias("p")).select(scale_profile("p", 2.0).alias("s"),
                                                         divide_profile("p", 0).alias("d")).first()
    assert m.s == {"Action": 2.0, "Drama": 0.0} and m.d == {"Action": None, "Drama": None}


def test_jaccard_is_symmetric_and_handles_empty(spark):
    df = spark.createDataFrame([(["a", "b"], ["b", "c"]), ([], []), (["a"], [])], "x array<string>, y array<string>")
    rows = df.select(jaccard("x", "y").alias("j1"), jaccard("y", "x").alias("j2")).collect()
    assert [(r.j1, r.j2) for r in rows] == [(1 / 3, 1 / 3), (0.0, 0.0), (0.0, 0.0)]


def test_csv_loaders_append_to_a_store(spark, tmp_path):
    from reelrank.plans.delivery import load_movies_csv, load_ratings_csv

    # Made-up delivery files; one ratings row has a non-numeric user id.
    (tmp_path / "r").mkdir()
    (tmp_path / "r" / "a.csv").write_text("userId,movieId,rating,timestamp\n1,10,4.0,1000\nx,10,3.0,5\n2,11,2.5,7\n")
    (tmp_path / "m").mkdir()
    (tmp_path / "m" / "a.csv").write_text('movieId,title,genres\n10,"Ten, The (2000)",Drama\n11,Eleven,Comedy\n')
    store = Store("parquet", str(tmp_path / "store"))
    load_ratings_csv(spark, str(tmp_path / "r"), store, on_bad="drop")
    load_movies_csv(spark, str(tmp_path / "m"), store)
    ratings = read_collection(spark, store, "ratings").collect()
    assert sorted((r.user_id, r.movie_id, r.rating) for r in ratings) == [(1, 10, 4.0), (2, 11, 2.5)]
    assert {r.title for r in read_collection(spark, store, "movies").collect()} == {"Ten, The (2000)", "Eleven"}
    with pytest.raises(Exception):
        load_ratings_csv(spark, str(tmp_path / "r"), Store("parquet", str(tmp_path / "other")))


def test_read_text_lines_keeps_file_and_text(spark, tmp_path):
    from reelrank.sources import read_text_lines

    # Made-up text files.
    (tmp_path / "a.txt").write_text("x,1\ny,2\n")
    (tmp_path / "b.txt").write_text("z,3\n")
    rows = read_text_lines(spark, str(tmp_path)).collect()
    got = sorted((os.path.basename(r.file), r.value) for r in rows)
    assert got == [("a.txt", "x,1"), ("a.txt", "y,2"), ("b.txt", "z,3")]
