"""Train a sharded n-gram model, counting one n-gram length per pass.

The model grows with the corpus, so its table is never collected or broadcast. N-grams are pre-aggregated in each task
and then sharded by their own hash, so frequent words and phrases do not cause skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.backoff.grams import (
    BEGIN,
    Presence,
    Tokens,
    build_shard_payloads,
    build_presence_segment,
    sum_by_key,
    decompress_columns,
)
from tillbook.llm.tasks import map_text_batches, group_by_partition_id
from tillbook.operators.joins import union_all
from tillbook.session import changed_settings
from tillbook.sources.scratch import leaving_one_table, materialize

BLOCK_BYTES = 8 << 20
"""Approximate bytes of text that a task processes at once, and of training text per model shard."""

_MAX_PRESENCE_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 16
_PAYLOAD_SCHEMA = "shard int, parcel binary"
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting (Ney, Essen and Kneser 1994) over add-one smoothed unigram probabilities."""

    order: int = 3
    """Maximum n-gram length."""

    discount: float = 0.75
    """Amount subtracted from each n-gram count and redistributed to the lower-order model."""

    min_count: int = 1
    """Pruning threshold for n-grams with n > 1. Pruned counts go to the lower-order model. The default keeps all."""

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.discount <= self.min_count:
            raise ValueError(
                "order must be at least 1, and discount above 0 and at most min_count"
            )


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model whose `table` has one `(shard, parcel)` row per shard.

    Payloads hold each n-gram's count and the summed count and number of its outgoing arcs.
    """

    table: DataFrame
    shards: int
    presence: Presence
    tokens: int
    vocabulary: int
    smoothing: Smoothing


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total size of `text` in bytes, including per-row overhead. Returns at least 1."""
    return (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 1
    )


def _count_ngrams(
    docs: DataFrame,
    length: int,
    presence: Presence,
    num_shards: int,
    min_count: int,
    block_bytes: int,
) -> DataFrame:
    """Count n-grams of one length and return `(shard, parcel, counted)`.

    Rows where `counted` is true hold the n-gram counts; the rest hold arc statistics for their contexts. An n-gram is
    at most as frequent as its context and suffix, so it is counted only if both may be in the model.
    """
    presence_bc = docs.sparkSession.sparkContext.broadcast(
        presence if length > 1 else None
    )

    def count_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens.of(batch["text"])
        if length == 1:
            keys, counts = np.unique(tokens.keys, return_counts=True)
            return build_shard_payloads(num_shards, keys, counts, np.zeros_like(keys))
        *_, (ends, context_keys) = presence_bc.value.likely_grams(tokens, length - 1)
        _, keys, context_idx = tokens.longer(ends, context_keys)
        unique_idx, (counts,) = sum_by_key(keys, np.ones(len(keys), np.uint32))
        return build_shard_payloads(
            num_shards, keys[unique_idx], counts, context_keys[context_idx[unique_idx]]
        )

    def aggregate_shard(payloads: pa.Table) -> pa.Table:
        keys, counts, context_keys = decompress_columns(payloads["parcel"], 2)
        unique_idx, (counts,) = sum_by_key(keys, counts)
        unique_idx = unique_idx[counts >= min_count]
        counts = counts[counts >= min_count]
        zeros = np.zeros_like(counts)
        batches = [
            build_shard_payloads(num_shards, keys[unique_idx], counts, zeros, zeros)
        ]
        if length > 1:
            context_idx, (arc_totals, num_arcs) = sum_by_key(
                context_keys[unique_idx], counts, np.ones_like(counts)
            )
            batches.append(
                build_shard_payloads(
                    num_shards,
                    context_keys[unique_idx[context_idx]],
                    np.zeros_like(num_arcs),
                    arc_totals,
                    num_arcs,
                )
            )
        table = pa.Table.from_batches(batches)
        return table.append_column("counted", [np.arange(len(table)) < len(batches[0])])

    partial_counts = group_by_partition_id(
        map_text_batches(
            docs.select("text"), count_block, _PAYLOAD_SCHEMA, block_bytes
        ),
        "shard",
    )
    ngram_counts = materialize(
        partial_counts.applyInArrow(
            aggregate_shard, f"{_PAYLOAD_SCHEMA}, counted boolean"
        )
    )
    presence_bc.destroy()
    return ngram_counts


def _summarize_shards(ngram_counts: DataFrame, bitmap_bytes: int) -> DataFrame:
    """Return each shard's presence bitmap segment, and its total and distinct n-gram counts excluding `BEGIN`."""

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            keys, counts, _, _ = decompress_columns([payload], 3)
            (offset, segment), counts = (
                build_presence_segment(keys, bitmap_bytes),
                counts[keys != BEGIN],
            )
            summary = {
                "start": offset,
                "patch": segment,
                "tokens": int(counts.sum()),
                "grams": len(counts),
            }
            yield pa.RecordBatch.from_pylist([summary])

    return ngram_counts.filter("counted").mapInArrow(
        summarize, "start long, patch binary, tokens long, grams long"
    )


def train_model(
    docs: DataFrame, smoothing: Smoothing = Smoothing(), block_bytes: int = BLOCK_BYTES
) -> NgramModel:
    """Train an n-gram model on the full `text` of every row in `docs`.

    Null text is treated as empty and contributes only an end token. Rows are not deduplicated. A model trained on no
    rows contains only the unknown token, with probability 1. `block_bytes` does not affect the scores.
    """
    text_bytes = estimate_text_bytes(docs)
    num_shards = max(
        ceil(text_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    presence = Presence(
        np.zeros(min(ceil(text_bytes / 48), _MAX_PRESENCE_BYTES), np.uint8)
    )

    def merge_shard(payloads: pa.Table) -> pa.Table:
        keys, *columns = decompress_columns(payloads["parcel"], 3)
        unique_idx, sums = sum_by_key(keys, *columns)
        return pa.Table.from_batches(
            [build_shard_payloads(num_shards, keys[unique_idx], *sums)]
        )

    @leaving_one_table
    def count_all_lengths() -> DataFrame:
        nonlocal presence
        count_tables = []
        for length in range(1, smoothing.order + 1):
            count_tables.append(
                _count_ngrams(
                    docs,
                    length,
                    presence,
                    num_shards,
                    smoothing.min_count if length > 1 else 1,
                    block_bytes,
                )
            )
            summaries = _summarize_shards(
                count_tables[-1], len(presence.bits)
            ).collect()
            presence = presence.with_patches(
                (row.start, row.patch) for row in summaries
            )
            totals.append(
                (
                    sum(row.tokens for row in summaries),
                    sum(row.grams for row in summaries),
                )
            )
        return group_by_partition_id(union_all(count_tables), "shard").applyInArrow(
            merge_shard, _PAYLOAD_SCHEMA
        )

    totals: list[tuple[int, int]] = []
    # Each pass is materialized, so Spark can clean up its shuffle files immediately.
    with changed_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        table = count_all_lengths()
    return NgramModel(table, num_shards, presence, *totals[0], smoothing)
