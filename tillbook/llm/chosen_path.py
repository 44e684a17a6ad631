"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, ICDE 2018).

Each run splits the sets into buckets recursively. A bucket samples slightly more than `1 / threshold` MinHash
signature positions and, for each, assigns a set to the child bucket keyed by its token there. On average, a similar
pair shares at least one child, while dissimilar pairs separate quickly. Splitting stops when a bucket is small, or
its members are too similar for it to shrink. Runs are repeated to reach the target recall for pairs at the threshold.

All runs are processed together, several levels per shuffle. Only `(path, node)` rows are shuffled to get bucket sizes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.links import local_connected_components
from tillbook.llm.sampling import draw
from tillbook.llm.shingles import SIGNATURE_LENGTH
from tillbook.llm.tasks import ship_package
from tillbook.llm.words import bounded_ranges, mix64, segment_positions
from tillbook.operators.joins import lookup_join, union_all
from tillbook.sources.scratch import materialize

_PAIR_BATCH_SIZE = 1 << 16
_NUM_PROBES = 16
_DENSITY_THRESHOLD = 0.75
_PAIR_MISS_RATE = 0.01
_MEAN_AGREEMENT = f"""try_divide(
    size(filter(zip_with(flatten(probes), flatten(slice(probes, 2, size(probes))), (a, b) -> a <=> b), same -> same)),
    {SIGNATURE_LENGTH} * (size(probes) - 1))"""


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path search."""

    threshold: float = 0.8
    """Minimum Jaccard similarity of the pairs to find."""

    recall: float = 0.999
    """Probability of finding a pair that is exactly at the threshold and is split to the maximum depth."""

    small_bucket: int = 128
    """Maximum number of sets in a bucket that is compared by brute force."""

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and recall between 0 and 1"
            )
        if not min(self.min_agreement(), self._least_agreement(_PAIR_MISS_RATE)):
            raise ValueError(
                f"{SIGNATURE_LENGTH} sampled tokens cannot reach this recall at so low a threshold"
            )

    def depth(self, n_sets: int) -> int:
        """Return the number of levels needed to reach `small_bucket`, even if a bucket only halves at each level."""
        return max(ceil(log2(max(n_sets, 1) / self.small_bucket)), 2)

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature positions for a pair at the threshold."""
        n, p = SIGNATURE_LENGTH, self.threshold
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])

    def _least_agreement(self, miss_rate: float) -> int:
        return int(np.searchsorted(self._agreement_chances().cumsum(), miss_rate))

    def min_agreement(self) -> int:
        """Return how many positions must match in a candidate pair. This uses 1% of the false negative budget."""
        return self._least_agreement((1 - self.recall) / 100)

    def branching(self) -> float:
        """Return the mean number of positions sampled per bucket, allowing for MinHash underestimating similarity."""
        return SIGNATURE_LENGTH / self._least_agreement(_PAIR_MISS_RATE)

    def runs(self, depth: int) -> int:
        """Return how many independent runs reach the target recall, from the branching process survival probability."""
        agreement = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        survival = 1.0
        min_branches, extra_branch_prob = divmod(self.branching(), 1)
        for _ in range(depth):
            miss_prob = 1 - agreement * survival
            survival = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        probs = self._agreement_chances()[self.min_agreement() :]
        survival = survival[self.min_agreement() :]
        n_runs = 1
        while probs @ (1 - (1 - survival) ** n_runs) < self.recall:
            n_runs += 1
        return n_runs


def _expand_buckets(
    members_df: DataFrame, levels: int, branching_factor: float
) -> DataFrame:
    """Split the buckets of `(path, node, signature)` a further `levels` times and return `(path, node)`."""
    min_branches = int(branching_factor)
    extra_branch_prob = branching_factor % 1
    for _ in range(levels):
        branches = F.sequence(
            F.lit(1), min_branches + (draw("path") < extra_branch_prob).cast("int")
        )
        position = f"int(pmod(xxhash64(branch, path), {SIGNATURE_LENGTH}))"
        members_df = members_df.withColumn("branch", F.explode(branches)).selectExpr(
            f"xxhash64(path, branch, signature[{position}]) AS path",
            "node",
            "signature",
        )
    return members_df.select("path", "node")


def _with_bucket_sizes(members_df: DataFrame) -> DataFrame:
    """Return `(path, node, size)` for the buckets that contain more than one set."""
    sizes_df = (
        members_df.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(lookup_join(members_df, sizes_df, "path"))


def _flag_dense_buckets(
    df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Flag buckets of mostly similar sets as `dense`, based on a small sample. A wrong flag only affects runtime."""
    probes_df = df.filter(draw("node", "path") * F.col("size") < _NUM_PROBES).join(
        sets_df.select("node", "signature"), "node"
    )
    signatures = F.array_sort(F.collect_list(F.struct("node", "signature")))[
        "signature"
    ].alias("probes")
    dense_df = (
        probes_df.groupBy("path")
        .agg(signatures)
        .filter(f"{_MEAN_AGREEMENT} >= {_DENSITY_THRESHOLD * threshold}")
    )
    return materialize(
        lookup_join(df, dense_df.selectExpr("path", "true AS dense"), "path", "left")
    )


def _cluster_within_buckets(
    buckets: pa.ListArray, min_agreement: int
) -> pa.RecordBatch:
    """Compare sketches pairwise within each bucket and return the connected components of the matching pairs."""
    members = buckets.flatten()
    sizes = buckets.value_lengths().to_numpy()
    nodes = members.field("node").to_numpy()
    sketches = np.frombuffer(
        b"".join(members.field("sketch").to_pylist()), np.uint8
    ).reshape(len(nodes), -1)
    positions = segment_positions(sizes)
    right = np.repeat(np.arange(len(nodes)), positions)
    left = right - 1 - segment_positions(positions)
    is_match = (
        np.bitwise_count((sketches[left] == sketches[right]).view(np.uint64)).sum(
            axis=1
        )
        >= min_agreement
    )
    roots = local_connected_components(len(nodes), left[is_match], right[is_match])
    size = np.bincount(roots)[roots]
    group_ids = size.astype(np.uint64)
    np.add.at(group_ids, roots, mix64(nodes.view(np.uint64)))
    return pa.record_batch(
        {"group": group_ids.view(np.int64)[roots], "size": size, "node": nodes}
    ).filter(size > 1)


def _brute_force_small_buckets(
    small_df: DataFrame, sets_df: DataFrame, min_agreement: int
) -> DataFrame:
    """Find candidate groups within small buckets. A group found by multiple runs gets the same id."""
    ship_package(small_df.sparkSession)

    def cluster_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in (batch["members"] for batch in batches):
            for start, stop in bounded_ranges(
                buckets.value_lengths().to_numpy() ** 2 // 2, _PAIR_BATCH_SIZE
            ):
                yield _cluster_within_buckets(buckets[start:stop], min_agreement)

    sketches_df = small_df.join(sets_df.select("node", "sketch"), "node")
    buckets_df = sketches_df.groupBy("path").agg(
        F.collect_list(F.struct("node", "sketch")).alias("members")
    )
    return (
        buckets_df.select("members")
        .mapInArrow(cluster_batches, "group long, size long, node long")
        .distinct()
    )


def find_candidate_groups(sets_df: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return `(group, size, node)` such that similar sets share a group with the target recall.

    `sets_df` is materialized, with a unique `node`, its MinHash `signature`, and a `sketch` of one byte per position.
    """
    max_depth = config.depth(sets_df.count())
    roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(config.runs(max_depth))))
    members_df = sets_df.select(roots.alias("path"), "node", "signature")
    depth = 0
    small_dfs, unsplit_dfs = [], []
    while True:
        levels = min(max(depth, 2), max_depth - depth)
        buckets_df = _with_bucket_sizes(
            _expand_buckets(members_df, levels, config.branching())
        )
        depth = depth + levels
        small_dfs.append(buckets_df.filter(F.col("size") <= config.small_bucket))
        large_df = buckets_df.filter(F.col("size") > config.small_bucket)
        if depth == max_depth or large_df.isEmpty():
            unsplit_dfs.append(large_df)
            break
        large_df = _flag_dense_buckets(large_df, sets_df, config.threshold)
        unsplit_dfs.append(large_df.filter("dense").drop("dense"))
        if (sparse_df := large_df.filter("dense IS NULL")).isEmpty():
            break
        members_df = sparse_df.join(sets_df.select("node", "signature"), "node")

    large_groups_df = union_all(unsplit_dfs).selectExpr("path AS group", "size", "node")
    return materialize(
        _brute_force_small_buckets(
            union_all(small_dfs), sets_df, config.min_agreement()
        ).unionByName(large_groups_df)
    )
