"""Declared schemas of the stored tables and of the job outputs that are stored."""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

DELIVERY_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

PAIR_SIMILARITY = T.StructType([
    T.StructField("movie_a", T.LongType()),
    T.StructField("movie_b", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("strength", T.LongType()),
])

ITEM_PROFILE = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("genre", T.StringType()),
    T.StructField("flag", T.IntegerType()),
])

VOCABULARY = T.StructType([T.StructField("genre", T.StringType())])

MOVIE_DOCUMENT = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("mean_rating", T.DoubleType()),
    T.StructField("similar", T.ArrayType(T.StructType([
        T.StructField("rank", T.IntegerType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("strength", T.LongType()),
    ]))),
])

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_lines": DELIVERY_LINES,
    "movie_lines": DELIVERY_LINES,
}
