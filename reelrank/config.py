"""Constants shared by the operators and their defaults."""

# Literal genres value that means "this movie has no genres".
NO_GENRES = "(no genres listed)"

# Header lines of the delivered CSV files.
RATINGS_HEADER = "userId,movieId,rating,timestamp"
MOVIES_HEADER = "movieId,title,genres"

# Defaults of the co-rating cosine jobs.
MIN_SCORE = 0.97
MIN_STRENGTH = 1000
TOP_K = 10

# Defaults of the matrix factorisation jobs.
ALS_RANK = 10
ALS_MAX_ITER = 10
ALS_REG = 0.01
ALS_SEED = 42

# Hash split: seed and the share (in percent) that goes to training.
SPLIT_SEED = 42
SPLIT_TRAIN_PERCENT = 80

# Default ids used by the single-target jobs.
DEFAULT_TARGET_MOVIE = 2367
DEFAULT_USER = 1000000

# The pair jobs deal movies into so many blocks that two of them meet in about the
# square of this number of co-ratings, which one task adds up.
PAIR_BLOCK_ROWS = 2000
