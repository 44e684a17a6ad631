"""Benchmark decontamination by fuzzy matching of benchmark items against documents.

Texts are compared as word sequences, ignoring case, punctuation and whitespace. An item of `n` words allows
`k = floor(error_rate * n)` word insertions, deletions or substitutions, and is split into `k + 1` segments. By the
pigeonhole principle, any match contains one segment unchanged, so the segment lookup has no false negatives. The text
around each hit is then verified with Myers' bit-parallel edit distance (JACM 1999).

The benchmark is indexed in blocks of bounded size that are broadcast, so the documents are never shuffled.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import to_struct_array, map_text_column, sanitize_text
from tillbook.llm.words import (
    Words,
    bounded_ranges,
    build_byte_mask,
    segment_ids,
    segment_positions,
    ngram_hashes,
)
from tillbook.operators.joins import union_all
from tillbook.sources.scratch import materialize

_MATCHES_SCHEMA = "array<struct<item_id long, item_words long, distance long, start_word long, end_word long>>"
_WORD_BYTES = build_byte_mask(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
)
_SYMBOL_OR_UNSPACED_SCRIPT_PATTERN = (
    r"[^\x00-\x7F\pL\pN\pM]|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
)
_ANCHOR_WORDS = 5
_HIT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for fuzzy matching."""

    error_rate: float = 0.2
    """Maximum fraction of an item's words that may be edited, in [0, 1)."""

    min_words: int = 5
    """Items with fewer words must match a whole text word for word, since they occur in longer texts by chance."""

    block_bytes: int = 8 << 20
    """Approximate bytes of benchmark text per index block. Each block requires one pass over the documents."""

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. In scripts written without spaces, each character is a word."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return Words.of(
        pc.replace_substring_regex(
            casefolded, _SYMBOL_OR_UNSPACED_SCRIPT_PATTERN, r" \1 "
        ),
        _WORD_BYTES,
    )


def myers_search(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and where the first such match ends.

    One column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | (1 << position)
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & all_rows_mask
        vert_neg = diag_zero & (horiz_pos << 1) & all_rows_mask
        best = min(best, (distance, end))
    return best


class SegmentIndex:
    """Index of the segments of a block of benchmark items, keyed by the hash of each segment's leading words."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, config: MatchConfig
    ) -> None:
        words = tokenize_words(texts)
        self._item_ids = item_ids
        self._words = words.hashes()
        self._offsets = words.offsets
        self._sizes = words.counts
        self._is_short = self._sizes < config.min_words
        self._budgets = np.where(
            self._is_short, 0, self._sizes * config.error_rate + 1e-9
        ).astype(np.int64)

        n_segments = np.minimum(self._budgets + 1, self._sizes)
        item = segment_ids(n_segments)
        segment_idx = segment_positions(n_segments)
        start, end = (
            self._sizes[item] * (segment_idx + edge) // n_segments[item]
            for edge in (0, 1)
        )
        anchor_len = np.minimum(end - start, _ANCHOR_WORDS)
        self._anchor_lengths = sorted(set(anchor_len.tolist()))
        keys = np.zeros(len(item), np.uint64)
        for n in self._anchor_lengths:
            keys[anchor_len == n] = ngram_hashes(self._words, n)[
                (self._offsets[item] + start)[anchor_len == n]
            ]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._piece_item = item[order]
        self._piece_start = start[order]
        self._occupied = np.zeros(16 << len(keys).bit_length(), bool)
        self._occupied[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._occupied) - 1)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the best match of every item found in each text: lowest edit distance, then earliest position."""
        words = tokenize_words(texts)
        hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for doc, item, low, high in self._windows(hashes, words.offsets):
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            window = hashes[low:high].tolist()
            distance, end = myers_search(pattern, window)
            if distance <= self._budgets[item]:
                length = myers_search(
                    pattern[::-1], window[:end][::-1][: len(pattern) + distance]
                )[1]
                end += low - words.offsets[doc]
                match = (distance, end - length, end)
                best_matches[doc, item] = min(
                    match, best_matches.get((doc, item), match)
                )

        rows = np.array(
            [(*key, *match) for key, match in sorted(best_matches.items())], np.int64
        ).reshape(-1, 5)
        doc, item, distance, start, end = rows.T.copy()
        matches = to_struct_array(
            item_id=self._item_ids.take(item),
            item_words=self._sizes[item],
            distance=distance,
            start_word=start,
            end_word=end,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc, np.arange(len(texts) + 1)), matches
        )

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word positions and the segments whose anchors match there, in batches of bounded size."""
        for n in self._anchor_lengths:
            ngrams = ngram_hashes(hashes, n)
            positions = np.flatnonzero(self._occupied[self._slots(ngrams)])
            first_idx = np.searchsorted(self._keys, ngrams[positions])
            hit_counts = (
                np.searchsorted(self._keys, ngrams[positions], "right") - first_idx
            )
            for start, stop in bounded_ranges(hit_counts, _HIT_BATCH_SIZE):
                hit_idx = start + segment_ids(hit_counts[start:stop])
                yield positions[hit_idx], first_idx[hit_idx] + segment_positions(
                    hit_counts[start:stop]
                )

    def _windows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield `(doc, item, low, high)` candidate word windows around hits, merging those that overlap."""
        for position, segment in self._hits(hashes):
            doc, item = (
                np.searchsorted(offsets, position, "right") - 1,
                self._piece_item[segment],
            )
            start = position - self._piece_start[segment]
            size = self._sizes[item]
            max_edits = self._budgets[item]
            low, high = np.maximum(start - max_edits, offsets[doc]), np.minimum(
                start + size + max_edits, offsets[doc + 1]
            )
            can_match = np.where(
                self._is_short[item],
                np.diff(offsets)[doc] == size,
                high - low >= size - max_edits,
            )
            order = np.lexsort((start, doc, item))
            doc, item, low, high = (
                column[order[can_match[order]]] for column in (doc, item, low, high)
            )
            is_first = np.ones(len(doc), bool)
            is_first[1:] = (
                (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (low[1:] > high[:-1])
            )
            yield from zip(
                doc[is_first],
                item[is_first],
                low[is_first],
                high[np.roll(is_first, -1)],
            )


def _build_match_column(broadcast_index: Broadcast) -> Column:
    return map_text_column(
        lambda texts: broadcast_index.value.search(texts), _MATCHES_SCHEMA, "text"
    )


def _iter_match_columns(
    benchmark_df: DataFrame, config: MatchConfig
) -> Iterator[Column]:
    """Yield one column expression per benchmark block that finds the block's matches in `text`."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = ceil(total_bytes / config.block_bytes)
    for block in range(n_blocks):
        table = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        index = SegmentIndex(
            table["item_id"].combine_chunks(), table["text"].combine_chunks(), config
        )
        yield _build_match_column(
            benchmark_df.sparkSession.sparkContext.broadcast(index)
        )


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Match `(doc_id, text)` documents against an `(item_id, text)` benchmark and return `(doc_id, matches)` for each.

    `matches` lists `(item_id, item_words, distance, start_word, end_word)` sorted by item, and is empty for a clean
    document. Texts are never truncated; texts and items that are null or have no words match nothing.
    Rows with the same `doc_id`, including null, are aggregated, and duplicate rows in either table count once.
    """
    matches_df = union_all(
        docs_df.select("doc_id", col.alias("matches"))
        for col in _iter_match_columns(benchmark_df, config)
    )
    return matches_df.groupBy("doc_id").agg(
        F.expr("array_sort(array_distinct(flatten(collect_set(matches)))) AS matches")
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose `text` matches a benchmark item, keeping all columns. Each row is evaluated independently."""
    for block, matches_col in enumerate(_iter_match_columns(benchmark_df, config)):
        # Materialize the remaining rows between blocks so only one index is in memory at a time.
        docs_df = (materialize(docs_df) if block else docs_df).filter(
            F.size(matches_col) == 0
        )
    return docs_df
