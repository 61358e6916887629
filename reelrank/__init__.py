"""reelrank: recommender analytics over a movie-ratings collection, built on Spark.

The library works on two stored tables, ``ratings`` and ``movies``, and on
raw CSV deliveries kept line by line (``rating_lines``, ``movie_lines``).
Every operator is a function from DataFrames to a DataFrame; every job in
:mod:`reelrank.plans` and :mod:`reelrank.streaming` takes a SparkSession and
the folder holding the tables.
"""

__version__ = "0.1.0"
