"""Similarity join and near-duplicate removal based on the Jaccard similarity of word shingles.

Signatures are computed in one pass over the texts, and exact duplicates are merged. The chosen-path search then
generates candidate groups, and only the candidates' texts are shuffled for exact comparison. Candidates are
partitioned into blocks of bounded size, and two blocks are compared if a group has members in both. As a result, each
pair is compared at most once however many runs proposed it, and a very large group is spread over many tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chosen_path import ChosenPathConfig, find_candidate_groups
from tillbook.llm.links import (
    find_links_in_blocks,
    group_exact_duplicates,
    summarize_links,
)
from tillbook.llm.shingles import Shingles
from tillbook.llm.tasks import matrix_to_list_array, map_text_batches, sanitize_text
from tillbook.operators.joins import broadcast_if_small, lookup_join
from tillbook.sources.scratch import materialize

_BLOCK_DOCS, _BLOCK_BYTES = 256, 2 << 20
_SIGNATURE_SCHEMA = "id long, row_hash long, bytes int, fingerprint binary, signature array<int>, sketch binary"


def _compute_signatures(texts: DataFrame, shingle_size: int) -> DataFrame:
    def compute_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = Shingles.of(batch["text"], shingle_size)
        signatures = shingles.signatures()
        signature_columns = {
            "fingerprint": shingles.fingerprints(),
            "signature": matrix_to_list_array(signatures.view(np.int32)),
            "sketch": pa.array([row.tobytes() for row in signatures.astype(np.uint8)]),
        }
        return pa.record_batch(
            {name: batch[name] for name in ("id", "row_hash", "bytes")}
            | signature_columns
        )

    return materialize(
        map_text_batches(
            texts.withColumn("bytes", F.octet_length("text")),
            compute_batch,
            _SIGNATURE_SCHEMA,
            1 << 19,
        )
    )


def _filter_by_ids(
    df: DataFrame, id_column: str, ids: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join `df` with the single-column `ids`, which is broadcast if its row count is small."""
    filter_ids = broadcast_if_small(ids.toDF("id")).alias("wanted")
    return df.alias("given").join(
        filter_ids, F.expr(f"given.{id_column} = wanted.id"), how
    )


def _assign_blocks(groups: DataFrame, unique_docs: DataFrame) -> DataFrame:
    """Assign nodes to blocks by their largest candidate group, returning `(node, row_hash, copies, block)`."""
    primary_groups = groups.groupBy("node").agg(
        F.max(F.struct("size", "group"))["group"].alias("home")
    )
    primary_groups = primary_groups.join(
        unique_docs.select("node", "row_hash", "copies", "bytes"), "node"
    )
    group_bytes = F.sum(F.greatest("bytes", F.lit(_BLOCK_BYTES // _BLOCK_DOCS)))
    oversized_groups = (
        primary_groups.groupBy("home")
        .agg(F.ceil(group_bytes / _BLOCK_BYTES).alias("blocks"))
        .filter("blocks > 1")
    )
    block_expr = "xxhash64(home, pmod(xxhash64(node), coalesce(blocks, 1))) AS block"
    return materialize(
        lookup_join(primary_groups, oversized_groups, "home", "left").selectExpr(
            "node", "row_hash", "copies", block_expr
        )
    )


def _build_candidates(
    groups: DataFrame, blocks: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each candidate with its `text`, its `block`, and the blocks it shares a group with (`others`)."""
    blocks_by_group = (
        groups.join(blocks, "node")
        .groupBy("group")
        .agg(F.collect_set("block").alias("others"))
    )
    blocks_to_compare = (
        lookup_join(groups, blocks_by_group, "group")
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
    )
    candidate_texts = _filter_by_ids(
        texts, "id", blocks.select("node"), "left_semi"
    ).withColumnRenamed("id", "node")
    join_keys = ["node", "row_hash"]
    return (
        candidate_texts.dropDuplicates(join_keys)
        .join(blocks.join(blocks_to_compare, "node"), join_keys)
        .drop("row_hash")
    )


def similarity_join(
    docs: DataFrame,
    shingle_size: int = 5,
    search: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Cluster `(doc_id, text)` rows by similarity, returning `(doc_id, class_id, n_links, n_copies)` per document.

    Two documents are linked if the exact Jaccard similarity of their full-text shingle sets is at least
    `search.threshold`. `n_links` counts a document's links, `class_id` is the lowest id in its connected component,
    and `n_copies` counts the other documents with identical words. Words are lowercased before comparison, and a text
    with fewer than `shingle_size` words forms a single shingle. Null or blank texts are never linked. Duplicate ids
    count once, and rows with a null id are excluded.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    texts = texts.withColumn("row_hash", F.xxhash64("text"))
    signatures = _compute_signatures(texts, shingle_size)
    duplicate_groups = group_exact_duplicates(
        signatures.select("id", "row_hash", "fingerprint")
    )
    distinct_rows = signatures.filter("fingerprint IS NOT NULL").dropDuplicates(
        ["id", "row_hash"]
    )
    unique_docs = materialize(
        distinct_rows.join(
            duplicate_groups.filter("id = node"), ["id", "row_hash"]
        ).drop("id", "fingerprint")
    )
    groups = find_candidate_groups(unique_docs, search)

    def compute_match_mask(left: pa.Table, right: pa.Table) -> np.ndarray:
        combined = left if left is right else pa.concat_tables([left, right])
        shingles = Shingles.of(combined["text"].combine_chunks(), shingle_size)
        return (
            shingles.similarities(
                slice(len(left)), slice(len(combined) - len(right), None)
            )
            >= search.threshold
        )

    links = find_links_in_blocks(
        _build_candidates(groups, _assign_blocks(groups, unique_docs), texts),
        [],
        compute_match_mask,
    )
    return summarize_links(duplicate_groups, links).selectExpr(
        "id AS doc_id", "component AS class_id", "n_links", "copies - 1 AS n_copies"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    search: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Deduplicate `docs`, keeping the lowest id in each `similarity_join` cluster and preserving all columns.

    Among rows with the same id, one whose text was used by the join is kept. All rows with a null id are kept.
    """
    clusters = similarity_join(docs, shingle_size, search)
    near_duplicates = clusters.filter("doc_id != class_id").selectExpr(
        "doc_id", "true AS dropped"
    )
    duplicate_ids = (
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("n_rows"))
        .filter("n_rows > 1")
    )
    drop_flags = near_duplicates.unionByName(
        duplicate_ids.selectExpr("doc_id", "false AS dropped")
    )
    flagged_ids = materialize(
        drop_flags.groupBy("doc_id").agg(F.max("dropped").alias("dropped"))
    )

    unflagged_rows = _filter_by_ids(
        docs, "doc_id", flagged_ids.select("doc_id"), "left_anti"
    )
    duplicate_id_rows = _filter_by_ids(
        docs, "doc_id", flagged_ids.filter("NOT dropped").select("doc_id"), "left_semi"
    )
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.xxhash64(sanitize_text())).alias("row")
    )
    return unflagged_rows.union(deduplicated.select("row.*"))
