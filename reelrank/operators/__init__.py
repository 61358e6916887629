"""DataFrame-to-DataFrame operators: cleaning, titles, similarity, profiles, statistics, models."""
