"""Train a model on a subset of a corpus and score the full corpus, without materializing the model.

Most n-grams occur once, so a full n-gram table is larger than the text and consists almost entirely of keys. Instead,
each block sends each of its distinct n-grams to a shard once, with partial counts, and receives the global counts in
the same order without the keys.

N-grams are counted from longest to shortest. A shard picks one of the blocks containing an n-gram as its owner, and
only that block counts it as an outgoing arc of its context in the next pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.llm.backoff.grams import (
    BEGIN,
    Tokens,
    first_occurrence_mask,
    compress_columns,
    build_shard_payloads,
    sum_by_key,
    decompress_columns,
)
from tillbook.llm.backoff.scoring import (
    SCORES_SCHEMA,
    partition_into_blocks,
    score_tokens,
)
from tillbook.llm.backoff.training import BLOCK_BYTES, SHUFFLE_CLEANUP_CONF, Smoothing
from tillbook.llm.tasks import group_by_partition_id
from tillbook.llm.words import segment_offsets, segment_sums, text_slices
from tillbook.operators.joins import union_all
from tillbook.session import changed_settings
from tillbook.sources.scratch import materialize

_PARTIAL_COUNTS_SCHEMA = "shard int, parcel binary, block int"
_RESPONSE_SCHEMA = "block int, shard int, parcel binary, tokens long, grams long"


def _iter_ngrams(
    tokens: Tokens, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to `max_length`, yield the end positions and keys of all n-grams in `tokens`."""
    ends = np.arange(len(tokens.keys), dtype=np.int32)
    keys = tokens.keys
    yield ends, keys
    for _ in range(1, max_length):
        ends, keys, _ = tokens.longer(ends, keys)
        yield ends, keys


def _iter_distinct_keys(tokens: Tokens, max_length: int) -> Iterator[np.ndarray]:
    """For each length up to `max_length`, yield the sorted, distinct n-gram keys in `tokens`."""
    for _, keys in _iter_ngrams(tokens, max_length):
        keys = np.sort(keys)
        yield keys[first_occurrence_mask(keys)]


def _compute_partial_counts(
    block: pa.Table, prev_responses: pa.Table | None, length: int, num_shards: int
) -> pa.Table:
    """Return a block's n-grams of one length, with training counts and the summed count and number of owned arcs."""
    tokens = Tokens.of(block["text"].combine_chunks())
    *_, (ends, keys) = _iter_ngrams(tokens, length)
    in_training = np.repeat(block["in_training"].to_numpy(), np.diff(tokens.offsets))[
        ends
    ]
    arc_totals = np.zeros_like(keys)
    if prev_responses is not None and len(prev_responses):
        _, extended_keys, context_idx = tokens.longer(ends, keys)
        decoded = (
            decompress_columns([payload], 4)
            for payload in prev_responses.sort_by("shard")["parcel"]
        )
        unique_idx, _ = sum_by_key(extended_keys)
        arc_totals[context_idx[unique_idx]] = np.concatenate(
            [counts * is_owner for _, counts, _, _, is_owner in decoded]
        )
    unique_idx, sums = sum_by_key(keys, in_training, arc_totals, arc_totals > 0)
    partials = pa.Table.from_batches(
        [build_shard_payloads(num_shards, keys[unique_idx], *sums)]
    )
    return partials.append_column("block", pa.repeat(block["block"][0], len(partials)))


def _merge_partial_counts(partials: pa.Table, min_count: int) -> pa.Table:
    """Sum partial counts across blocks and return the global counts and ownership flags for each input row.

    `tokens` and `grams` are the total count and number of the n-grams that the block owns, excluding `BEGIN`.
    """
    stats = [decompress_columns([payload], 3) for payload in partials["parcel"]]
    offsets = segment_offsets(np.array([part.shape[1] for part in stats]))
    stats = np.hstack(stats)
    keys, counts = stats[:2]
    sort_idx = np.argsort(keys)
    starts = np.flatnonzero(first_occurrence_mask(keys[sort_idx]))
    for column in stats[1:]:
        column[sort_idx] = np.repeat(
            np.add.reduceat(column[sort_idx], starts), np.diff(starts, append=len(keys))
        )
    counts[counts < min_count] = 0
    is_owner = np.zeros(len(keys), bool)
    is_owner[sort_idx[starts]] = True
    slices = map(slice, offsets[:-1], offsets[1:])
    payloads = [
        compress_columns(np.zeros_like(keys[part]), *stats[1:, part], is_owner[part])
        for part in slices
    ]
    owned_counts = counts * (is_owner & (keys != BEGIN))
    return pa.table(
        {
            "block": partials["block"],
            "shard": partials["shard"],
            "parcel": pa.array(payloads, pa.binary()),
            "tokens": segment_sums(owned_counts, offsets, np.int64),
            "grams": segment_sums(owned_counts > 0, offsets, np.int64),
        }
    )


def _count_ngrams(
    blocks: GroupedData,
    prev_responses: DataFrame | None,
    length: int,
    num_shards: int,
    min_count: int,
) -> DataFrame:
    """Count n-grams of one length and materialize the responses. `prev_responses` is the result for `length + 1`."""
    if prev_responses is None:
        partials = blocks.applyInArrow(
            lambda block: _compute_partial_counts(block, None, length, num_shards),
            _PARTIAL_COUNTS_SCHEMA,
        )
    else:
        cogrouped = blocks.cogroup(group_by_partition_id(prev_responses, "block"))
        partials = cogrouped.applyInArrow(
            lambda block, responses: _compute_partial_counts(
                block, responses, length, num_shards
            ),
            _PARTIAL_COUNTS_SCHEMA,
        )
    responses = group_by_partition_id(partials, "shard").applyInArrow(
        lambda shard: _merge_partial_counts(shard, min_count), _RESPONSE_SCHEMA
    )
    return materialize(responses.withColumn("length", F.lit(length)))


def _score_block(
    block: pa.Table, responses: pa.Table, denominator: int, smoothing: Smoothing
) -> pa.Table:
    """Score a block with one automaton per chunk, since an automaton is many times larger than its text."""
    texts = block["text"].combine_chunks()
    tables = []
    scores = []
    for length, keys in enumerate(
        _iter_distinct_keys(Tokens.of(texts), smoothing.order), 1
    ):
        tables.append(
            decompress_columns(
                responses.filter(pc.equal(responses["length"], length)).sort_by(
                    "shard"
                )["parcel"],
                4,
            )[:4]
        )
        tables[-1][0] = keys
    for chunk in text_slices(texts):
        tokens = Tokens.of(texts[chunk])
        lookups = zip(tables, _iter_distinct_keys(tokens, smoothing.order))
        ngrams = np.hstack(
            [
                table.take(np.searchsorted(table[0], keys), axis=1)
                for table, keys in lookups
            ]
        )
        # Deduplicate: the automaton requires unique keys, and hashes can collide across n-gram lengths.
        unique_idx, _ = sum_by_key(ngrams[0])
        ngrams = ngrams.take(unique_idx[ngrams[1, unique_idx] > 0], axis=1)
        scores.append(
            score_tokens(block["doc_id"][chunk], tokens, ngrams, denominator, smoothing)
        )
    return pa.concat_tables(scores)


def train_and_score(
    docs: DataFrame,
    in_training: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the same rows as `score_texts(docs, train_model(docs.where(in_training)))`, plus `train_tokens`.

    Texts are partitioned into blocks and materialized once, so every pass reads them without a shuffle.
    """
    in_training = F.coalesce(in_training, F.lit(False)).alias("in_training")
    all_responses, responses = [], None
    # Each pass is materialized, so Spark can clean up its shuffle files immediately.
    with changed_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        blocks, num_blocks = partition_into_blocks(
            docs, block_bytes, in_training, stored=True
        )
        for length in range(smoothing.order, 0, -1):
            responses = _count_ngrams(
                blocks,
                responses,
                length,
                num_blocks,
                smoothing.min_count if length > 1 else 1,
            )
            all_responses.append(responses)
    num_tokens, vocab_size = (
        total or 0 for total in responses.agg(F.sum("tokens"), F.sum("grams")).first()
    )

    def score_group(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_block(
            block, block_responses, num_tokens + vocab_size + 1, smoothing
        )

    scores = blocks.cogroup(
        group_by_partition_id(union_all(all_responses), "block")
    ).applyInArrow(score_group, SCORES_SCHEMA)
    return scores.withColumn("train_tokens", F.lit(num_tokens).cast("long"))
