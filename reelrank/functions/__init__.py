"""Column expressions used across the operators; all run inside the JVM."""

from reelrank.functions.columns import (
    ascii_only,
    divide_profile,
    fixed_decimals,
    genre_tokens,
    hash_bucket,
    is_valid_rating,
    jaccard,
    multi_hot,
    on_half_star_scale,
    safe_cosine,
    scale_profile,
)

__all__ = [
    "ascii_only",
    "divide_profile",
    "fixed_decimals",
    "genre_tokens",
    "hash_bucket",
    "is_valid_rating",
    "jaccard",
    "multi_hot",
    "on_half_star_scale",
    "safe_cosine",
    "scale_profile",
]
