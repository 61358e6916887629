"""Readers and writers: the stored tables, delivered CSV lines and named collections."""

from reelrank.sources.tables import (
    read_movie_lines,
    read_movies,
    read_rating_lines,
    read_ratings,
    read_table,
    read_text_lines,
    table_path,
)
