"""Deterministic fold assignment and bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLE_HASH_RANGE = 1 << 53
_OVERSAMPLING_FACTOR = 2.0


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. A null id yields null."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def draw(*keys: Column | str) -> Column:
    """Hash `keys` to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*keys), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE


def bounded_sample(df: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """Return the `size` rows with the lowest hash of `keys`, in hash order, or all rows if there are fewer.

    The sample does not depend on partitioning. Rows with high hashes are filtered out map-side, so only a small
    multiple of `size` reaches a single partition regardless of the number of tasks. `df` is evaluated twice.
    """
    fraction = _OVERSAMPLING_FACTOR * (size + 20) / max(df.count(), 1)
    return df.filter(draw(*keys) < fraction).orderBy(draw(*keys)).limit(size)
