"""Deterministic sampling and splitting by hashing an id.

Unlike ``DataFrame.sample`` and ``randomSplit``, the results are independent of input order and partitioning, stable
across task retries, and the same for all rows of a tweet.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.errors import InputError

SEED = 42
SAMPLE_FRACTION = 0.005
SPLIT_WEIGHTS = (0.8, 0.2)


def in_sample(
    tweet_id: Column | str, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> Column:
    """Return true for ``fraction`` of all ids. For a given seed, a smaller sample is a subset of every larger one."""
    if not 0 <= fraction <= 1:
        raise InputError(
            f"The sample fraction must lie between 0 and 1, not {fraction}."
        )
    return _uniform_hash(tweet_id, "sample", seed) < fraction


def assign_split(
    tweet_id: Column | str,
    weights: tuple[float, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> Column:
    """Assign "train" or "test" in proportion to ``weights``, independently of ``in_sample``."""
    train, test = weights
    if min(weights) < 0 or train + test <= 0:
        raise InputError(
            f"Split weights must be non-negative and not both zero, not {weights}."
        )
    return F.when(
        _uniform_hash(tweet_id, "split", seed) < train / (train + test), "train"
    ).otherwise("test")


def assign_fold(tweet_id: Column | str, num_folds: int, seed: int = SEED) -> Column:
    """Assign a fold from 1 to ``num_folds`` uniformly, independently of the sample and split."""
    return (F.floor(_uniform_hash(tweet_id, "fold", seed) * num_folds) + 1).cast("int")


def _uniform_hash(tweet_id: Column | str, salt: str, seed: int) -> Column:
    """Map an id to [0, 1) using the top 53 bits of its hash, which a double represents exactly."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), tweet_id), 11
    ) / float(2**53)
