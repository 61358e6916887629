"""Scalar column expressions.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.config import NO_GENRES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: Column | str = "rating", movie_id: Column | str = "movie_id") -> Column:
    """True for a ratings row that names a movie and carries a usable number (not NULL, not NaN)."""
    r = _col(rating)
    return _col(movie_id).isNotNull() & r.isNotNull() & ~F.isnan(r)


def on_half_star_scale(rating: Column | str = "rating") -> Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0."""
    r = _col(rating)
    return (r >= 0.5) & (r <= 5.0) & ((r * 2) == F.floor(r * 2))


def genre_tokens(genres: Column | str = "genres") -> Column:
    """The distinct non-empty '|'-separated tokens of a genres value, verbatim.

    NULL and the no-genres sentinel give an empty array. Tokens are not
    trimmed or case folded. The pipe sits in a character class because
    ``split`` takes a regular expression.
    """
    g = _col(genres)
    tokens = F.array_distinct(F.array_remove(F.split(g, "[|]"), ""))
    return (F.when(g.isNull() | (g == NO_GENRES), F.array().cast("array<string>"))
            .otherwise(tokens))


def ascii_only(text: Column | str) -> Column:
    """Delete every character outside U+0000..U+007F ('Café' becomes 'Caf')."""
    return F.regexp_replace(_col(text), "[^\\x00-\\x7F]", "")


def jaccard(a: Column | str, b: Column | str) -> Column:
    """|A ∩ B| / |A ∪ B| of two token arrays; 0.0 when both are empty."""
    a, b = _col(a), _col(b)
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.coalesce(F.try_divide(inter.cast("double"), union.cast("double")), F.lit(0.0))


def safe_cosine(xy: Column | str, xx: Column | str, yy: Column | str) -> Column:
    """Σxy / (√Σx² · √Σy²), 0.0 when the denominator is 0."""
    den = F.sqrt(_col(xx)) * F.sqrt(_col(yy))
    return F.when(den == 0, F.lit(0.0)).otherwise(_col(xy) / den)


def fixed_decimals(x: Column | str, digits: int) -> Column:
    """A number as text with exactly ``digits`` decimals, rounded half away from zero."""
    return _decimal_text(_col(x), digits)


def _decimal_text(x: Column, digits: int) -> Column:
    # A double becomes a decimal through its shortest decimal representation;
    # decimal rounding is half away from zero, and the cast to a fixed scale
    # prints every requested digit.
    # Values too large for 18 decimals have no fraction left to round.
    exact = F.round(x.try_cast("decimal(38,18)"), digits).cast(f"decimal(38,{digits})")
    return F.coalesce(exact, x.try_cast(f"decimal(38,{digits})")).cast("string")


def hash_bucket(seed: int, *cols: Column | str, buckets: int = 100) -> Column:
    """Bucket of ``md5('seed:c1:c2...')``: its first 8 hex digits as an unsigned number, mod ``buckets``.

    Depends only on the values, never on partitioning or row order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(c).cast("string") for c in cols])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets))


def multi_hot(tokens: Column | str, vocab: Column | str) -> Column:
    """MAP<STRING,INT> from every vocabulary genre to 1 when ``tokens`` has it, else 0."""
    t, v = _col(tokens), _col(vocab)
    return F.map_from_arrays(v, F.transform(v, lambda g: F.array_contains(t, g).cast("int")))


def scale_profile(profile: Column | str, factor: Column | str | float) -> Column:
    """Every value of a genre map multiplied by ``factor``."""
    f = F.lit(factor) if isinstance(factor, (int, float)) else _col(factor)
    return F.transform_values(_col(profile), lambda k, v: v * f)


def divide_profile(profile: Column | str, n: Column | str | float) -> Column:
    """Every value of a genre map divided by ``n`` (NULL when ``n`` is 0)."""
    d = F.lit(n) if isinstance(n, (int, float)) else _col(n)
    return F.transform_values(_col(profile), lambda k, v: F.try_divide(v.cast("double"), d))
