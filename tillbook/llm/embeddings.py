"""Near-duplicate vector detection with a pivot-permutation index (Tellez, Chávez and Navarro, SISAP 2011).

Each vector is represented by its nearest pivots, in order, and added to each pivot's posting list. Vectors on the
same list that share enough pivots are candidates, which are verified by cosine similarity in double precision.
Long lists are split into blocks, and every pair of blocks is a separate unit of work, so no list is truncated.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.links import (
    find_links_in_blocks,
    group_exact_duplicates,
    summarize_links,
)
from tillbook.llm.sampling import bounded_sample
from tillbook.llm.tasks import (
    matrix_to_list_array,
    map_groups,
    list_array_to_matrix,
    ship_package,
)
from tillbook.llm.words import segment_ids, segment_positions
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

_VALID_VECTOR_CONDITION = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
_SIMILARITY_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class PivotIndexConfig:
    """Configuration for the pivot index. The defaults give about 99% recall for pairs right at the threshold."""

    threshold: float = 0.93
    """Minimum cosine similarity for two vectors to be linked."""

    nearest: int = 10
    """Number of nearest pivots that represent a vector."""

    min_shared: int = 2
    """Minimum number of shared pivots for a pair to be verified."""

    max_pivots: int = 8192
    """Cap on the pivot sample size, which is otherwise twice the square root of the distinct vector count."""

    block_size: int = 512
    """Approximate number of vectors per posting list block. Each unit of work compares one pair of blocks."""


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return the vectors as L2-normalized matrix rows, first zero-padding or truncating them to `dim` components."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == dim).all():
        matrix = list_array_to_matrix(vectors, dim).astype(np.float64)
    else:
        matrix = np.zeros((len(lengths), dim))
        mask = segment_positions(lengths) < dim
        matrix[segment_ids(lengths)[mask], segment_positions(lengths)[mask]] = (
            vectors.flatten().to_numpy()[mask]
        )
    matrix /= np.maximum(
        np.abs(matrix).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _compute_cosine_similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    dim = left["width"][0].as_py()
    return (
        _normalize_vectors(left["embedding"], dim)
        @ _normalize_vectors(right["embedding"], dim).T
    )


def _deduplicate_vectors(vectors_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `group_exact_duplicates` result, and `(node, copies, label, width, embedding)` for valid nodes."""
    df = vectors_df.selectExpr(
        "bigint(vec_id) AS id",
        "label",
        "embedding",
        f"{_VALID_VECTOR_CONDITION} AS comparable",
    )
    df = df.withColumn("row_hash", F.xxhash64("comparable", "label", "embedding"))
    fingerprint = "if(comparable, struct(row_hash, xxhash64(embedding, label)), NULL) AS fingerprint"
    groups_df = group_exact_duplicates(df.selectExpr("id", "row_hash", fingerprint))
    row_key = ["id", "row_hash"]
    nodes_df = (
        df.filter("comparable")
        .dropDuplicates(row_key)
        .join(groups_df.filter("id = node"), row_key)
    )
    return groups_df, materialize(
        nodes_df.selectExpr(
            "node", "copies", "label", "size(embedding) AS width", "embedding"
        )
    )


def choose_pivots(nodes_df: DataFrame, config: PivotIndexConfig) -> np.ndarray:
    """Sample pivot vectors that are at least twice the threshold angle apart.

    Without this spacing, a large cluster of near-duplicates would supply many pivots and be split across them.
    """
    sample_size = min(ceil(2 * sqrt(nodes_df.count())) + 1, config.max_pivots)
    sample = (
        bounded_sample(nodes_df, sample_size, "node")
        .select("width", "embedding")
        .toArrow()
    )
    if not sample.num_rows:
        return np.ones((1, 1))
    candidates = _normalize_vectors(
        sample["embedding"], int(np.median(sample["width"].to_numpy()))
    )
    keep_mask = np.ones(len(candidates), bool)
    for i, candidate in enumerate(candidates):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= (
                candidates[i + 1 :] @ candidate < 2 * config.threshold**2 - 1
            )
    return candidates[keep_mask]


def assign_nearest_pivots(nodes_df: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """Add a `pivots` column with the indices of the `k` pivots nearest to each `embedding`, nearest first."""
    ship_package(nodes_df.sparkSession)
    pivots_bc = nodes_df.sparkSession.sparkContext.broadcast(pivots)

    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        batches = []
        step = max(_SIMILARITY_BATCH_SIZE // len(pivots_bc.value), 1)
        for start in range(0, len(vectors), step):
            distances = (
                -_normalize_vectors(
                    vectors[start : start + step], pivots_bc.value.shape[1]
                )
                @ pivots_bc.value.T
            )
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            batches.append(
                np.take_along_axis(
                    top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
                )
            )
        return matrix_to_list_array(np.concatenate(batches).astype(np.int32))

    return nodes_df.withColumn(
        "pivots", F.arrow_udf(find_nearest_pivots, "array<int>")("embedding")
    )


def _assign_blocks(df: DataFrame, list_keys: list[str], block_size: int) -> DataFrame:
    """Assign each row to a `block` of its posting list, and add all of that list's block ids as `others`."""
    sizes_df = (
        df.groupBy(*list_keys)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    # Materializing gives Spark size statistics, so with few long lists it can broadcast them and avoid a shuffle.
    return lookup_join(df, materialize(sizes_df), list_keys, "left").selectExpr(
        *df.columns,
        "pmod(xxhash64(node), nvl(blocks, 1)) AS block",
        "sequence(0L, nvl(blocks, 1) - 1) AS others",
    )


def link_vectors(
    vectors_df: DataFrame, config: PivotIndexConfig = PivotIndexConfig()
) -> DataFrame:
    """Link near-duplicate `(vec_id, embedding, label)` vectors and return `(vec_id, n_links, component_id)` for each.

    Only vectors with the same label and dimension are compared. `n_links` counts the other vectors linked directly,
    and `component_id` is the lowest id in the connected component. No pair below the threshold is linked. A vector
    has no links if its label is null, or if it is null, zero or has a null or non-finite component. Duplicate ids
    count once, and rows with a null id are dropped.
    """
    groups_df, nodes_df = _deduplicate_vectors(vectors_df)
    pivots = choose_pivots(nodes_df, config)
    k = min(config.nearest, len(pivots))
    min_shared = min(config.min_shared, config.nearest, len(pivots))

    def compute_link_mask(left: pa.Table, right: pa.Table) -> np.ndarray:
        """Flag linked pairs. A pair can be on several lists, so it only counts on that of its lowest shared pivot."""
        pivot_ids = np.concatenate(
            [list_array_to_matrix(side["pivots"], k) for side in (left, right)]
        )
        unique_ids, columns = np.unique(pivot_ids, return_inverse=True)
        multi_hot = np.zeros((len(pivot_ids), len(unique_ids)), np.float32)
        np.put_along_axis(multi_hot, columns.reshape(pivot_ids.shape), 1, axis=1)
        lhs = multi_hot[: len(left)]
        rhs = multi_hot[len(left) :]
        pivot_idx = np.searchsorted(unique_ids, left["pivot"][0].as_py())
        is_candidate = (lhs[:, pivot_idx:] @ rhs[:, pivot_idx:].T >= min_shared) & (
            lhs[:, :pivot_idx] @ rhs[:, :pivot_idx].T == 0
        )
        return is_candidate & (
            _compute_cosine_similarities(left, right) >= config.threshold
        )

    # The lowest of `min_shared` shared pivots cannot be among a vector's highest `min_shared - 1`.
    pivot_col = F.explode(F.slice(F.sort_array("pivots"), 1, k - min_shared + 1))
    postings_df = materialize(assign_nearest_pivots(nodes_df, pivots, k)).withColumn(
        "pivot", pivot_col
    )
    list_keys = ["label", "width", "pivot"]
    links_df = find_links_in_blocks(
        _assign_blocks(postings_df, list_keys, config.block_size),
        list_keys,
        compute_link_mask,
    )
    return summarize_links(groups_df, links_df).selectExpr(
        "id AS vec_id", "n_links", "component AS component_id"
    )


def measure_recall(
    vectors_df: DataFrame,
    links_df: DataFrame,
    query_ids_df: DataFrame,
    config: PivotIndexConfig = PivotIndexConfig(),
) -> float:
    """Return the recall of `links_df`, a `link_vectors` result, for the `vec_id`s in `query_ids_df`.

    Ground truth comes from a blockwise brute-force comparison of queries with all vectors. Recall is 1 if it is empty.
    """
    groups_df, nodes_df = _deduplicate_vectors(vectors_df)
    query_counts_df = (
        groups_df.join(query_ids_df.selectExpr("vec_id AS id"), "id", "left_semi")
        .groupBy("node")
        .count()
    )
    queries_df = materialize(
        nodes_df.join(query_counts_df, "node")
        .drop("copies")
        .withColumnRenamed("count", "copies")
    )
    n_blocks = [
        max(ceil(df.count() / config.block_size), 1) for df in (queries_df, nodes_df)
    ]

    def assign_block_pairs(df: DataFrame, side: int) -> DataFrame:
        block = f"pmod(xxhash64(node), {n_blocks[side]})"
        other_blocks = f"explode(sequence(0L, {n_blocks[1 - side] - 1}))"
        return df.selectExpr(
            "*",
            f"{side} AS side",
            f"{block} AS block{side}",
            f"{other_blocks} AS block{1 - side}",
        )

    def count_links(block_pair: pa.Table) -> pa.Table:
        left, right = (
            block_pair.filter(block_pair["side"].to_numpy() == side) for side in (0, 1)
        )
        if not (len(left) and len(right)):
            return pa.table({"links": [0]})
        is_self = left["node"].to_numpy()[:, None] == right["node"].to_numpy()
        copies = right["copies"].to_numpy()
        n_links = np.where(
            is_self,
            copies - 1,
            (_compute_cosine_similarities(left, right) >= config.threshold) * copies,
        )
        return pa.table(
            {"links": [int(left["copies"].to_numpy() @ n_links.sum(axis=1))]}
        )

    blocks_df = assign_block_pairs(queries_df, 0).unionByName(
        assign_block_pairs(nodes_df, 1)
    )
    group_keys = ["label", "width", "block0", "block1"]
    true_links = (
        map_groups(blocks_df, group_keys, count_links, "links long")
        .agg(F.sum("links"))
        .first()[0]
    )
    found_links = (
        links_df.join(query_ids_df, "vec_id", "left_semi")
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return found_links / true_links if true_links else 1.0
