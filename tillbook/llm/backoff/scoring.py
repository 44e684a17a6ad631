"""Score texts against a sharded n-gram model.

Texts are hash-partitioned into blocks of bounded size. Each block requests its distinct n-grams from the shards,
builds the reachable part of the automaton from the responses, and traverses it once. Regardless of model size, a task
holds at most one shard or the n-grams of one block.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.llm.backoff.automaton import ROOT, Automaton
from tillbook.llm.backoff.grams import (
    Presence,
    Tokens,
    first_occurrence_mask,
    compress_columns,
    build_shard_payloads,
    decompress_columns,
)
from tillbook.llm.backoff.training import (
    BLOCK_BYTES,
    NgramModel,
    Smoothing,
    estimate_text_bytes,
)
from tillbook.llm.tasks import group_by_partition_id, sanitize_text
from tillbook.llm.words import segment_sums

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def _get_candidate_keys(tokens: Tokens, presence: Presence, order: int) -> np.ndarray:
    """Return the sorted, distinct keys of a block's n-grams that may be in the model."""
    candidates = np.concatenate(
        [keys for _, keys in presence.likely_grams(tokens, order)]
    )
    candidates.sort()
    return candidates[first_occurrence_mask(candidates)]


def _lookup_requested_keys(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the statistics for each request in key order, with a count of 0 for keys missing from the shard.

    Responses omit the keys, which would dominate the payload size and can be recomputed by the block.
    """
    ngrams = np.pad(decompress_columns(shard["parcel"], 3), ((0, 0), (1, 0)))
    responses = []
    for request in requests["parcel"]:
        (keys,) = decompress_columns([request], 0)
        entries = ngrams[:, np.searchsorted(ngrams[0], keys, "right") - 1]
        responses.append(
            compress_columns(np.zeros_like(keys), *(entries[1:] * (entries[0] == keys)))
        )
    return pa.table(
        {
            "block": requests["asker"],
            "shard": requests["shard"],
            "parcel": pa.array(responses, pa.binary()),
        }
    )


def _decode_ngram_responses(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    ngrams = decompress_columns(responses.sort_by("shard")["parcel"], 3)
    ngrams[0] = keys
    return ngrams.compress(ngrams[1] > 0, axis=1)


def partition_into_blocks(
    docs: DataFrame, block_bytes: int, *extra_cols: Column, stored: bool = False
) -> tuple[GroupedData, int]:
    """Return `(block, doc_id, text, *extra_cols)` grouped into blocks of about `block_bytes`, and the block count."""
    num_blocks = max(
        ceil(estimate_text_bytes(docs) / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = F.pmod(F.hash("doc_id", "text"), F.lit(num_blocks)).alias("block")
    texts = docs.select(
        block_id,
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        *extra_cols,
    )
    return group_by_partition_id(texts, "block", stored), num_blocks


def score_tokens(
    doc_ids: pa.ChunkedArray,
    tokens: Tokens,
    ngrams: np.ndarray,
    denominator: int,
    smoothing: Smoothing,
) -> pa.Table:
    """Score tokenized texts from their matching model n-grams and return a table with `SCORES_SCHEMA`."""
    automaton, labels = Automaton.compile(ngrams, tokens, denominator, smoothing)

    def sum_per_text(values: np.ndarray, dtype: type) -> np.ndarray:
        values[tokens.offsets[:-1]] = 0
        return segment_sums(values, tokens.offsets, dtype)

    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(tokens.offsets) - 1,
            "n_known": sum_per_text(labels != ROOT, np.int64),
            "base_score": sum_per_text(automaton.weights[labels], np.float64),
            "score": sum_per_text(automaton.traverse(labels), np.float64),
        }
    )


def score_texts(
    docs: DataFrame, model: NgramModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `(doc_id, n_tokens, n_known, base_score, score)` for each `(doc_id, text)` row.

    A text's tokens are its words plus an end token; null text is treated as empty. `n_known` counts the tokens seen in
    training. `score` is the model's log10 probability of the whole text, and `base_score` is the same using only
    add-one smoothed unigrams. Duplicate rows and rows with a null ID are scored like any other.
    """
    blocks, num_blocks = partition_into_blocks(docs, block_bytes)
    presence_bc = docs.sparkSession.sparkContext.broadcast(model.presence)
    num_shards = model.shards
    smoothing = model.smoothing
    denominator = model.tokens + model.vocabulary + 1

    def build_requests(block: pa.Table) -> pa.Table:
        candidates = _get_candidate_keys(
            Tokens.of(block["text"].combine_chunks()),
            presence_bc.value,
            smoothing.order,
        )
        requests = pa.Table.from_batches([build_shard_payloads(num_shards, candidates)])
        return requests.append_column(
            "asker", pa.repeat(block["block"][0], len(requests))
        )

    def score_group(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = Tokens.of(block["text"].combine_chunks())
        ngrams = _decode_ngram_responses(
            _get_candidate_keys(tokens, presence_bc.value, smoothing.order), responses
        )
        return score_tokens(block["doc_id"], tokens, ngrams, denominator, smoothing)

    # Replicate the shards to spread the request load when the corpus is larger than the training set.
    num_replicas = max(round(num_blocks / num_shards), 1)
    requests = blocks.applyInArrow(
        build_requests, "shard int, parcel binary, asker int"
    )
    requests = requests.withColumn(
        "replica", F.expr(f"shard + asker % {num_replicas} * {num_shards}")
    )
    replicated = model.table.selectExpr(
        "*",
        f"explode(sequence(shard, {num_replicas * num_shards - 1}, {num_shards})) AS replica",
    )
    cogrouped = group_by_partition_id(requests, "replica").cogroup(
        group_by_partition_id(replicated, "replica")
    )
    responses = cogrouped.applyInArrow(
        _lookup_requested_keys, "block int, shard int, parcel binary"
    )
    return blocks.cogroup(group_by_partition_id(responses, "block")).applyInArrow(
        score_group, SCORES_SCHEMA
    )
