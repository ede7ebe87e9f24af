"""Default settings shared by batch and streaming jobs."""

from dataclasses import dataclass

# Recommender list sizes and thresholds. Both thresholds are exclusive.
LIST_LENGTH = 20
CANDIDATE_COUNT = 20
HISTORY_LENGTH = 21
SIMILARITY_THRESHOLD = 0.6
LIKE_THRESHOLD = 3.0

# String constants used in web server logs, rating messages and list store keys.
RATING_MARKER = "PRODUCT_RATING_PREFIX:"
MESSAGE_KEY = "logProcessor"
LIST_KEY_PREFIX = "userId:"

# Hyperparameter search grid and the fraction of ratings in the training split.
TUNING_RANKS = (100, 200, 500)
TUNING_REGS = (1.0, 0.1, 0.01, 0.001)
TRAIN_FRACTION = 0.8

BATCH_SECONDS = 2
BATCH_INTERVAL = f"{BATCH_SECONDS} seconds"
SEED = 42


@dataclass(frozen=True)
class ModelSettings:
    """Factor model hyperparameters. A user or product with n ratings has regularization weight ``reg * n``."""

    rank: int = 50
    iterations: int = 5
    reg: float = 0.01
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or not self.reg > 0:
            raise ValueError(f"rank, iterations and reg must be positive: {self}")


PRODUCTION_MODEL = ModelSettings()
