"""64-bit n-gram hash keys and the compressed payloads used to shuffle them.

A corpus has about as many distinct n-grams as tokens. One row per n-gram would be many times larger than the text, so
each task sends each shard a single payload of sorted keys and their statistics.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillbook.llm.words import (
    Words,
    extend,
    segment_offsets,
    segment_positions,
    text_slices,
)

BEGIN = np.uint64(0x243F6A8885A308D3)
END = np.uint64(0xB7E151628AED2A6B)
"""Keys of the begin- and end-of-sequence tokens. `BEGIN` is used only as context and is never predicted."""


@dataclass(frozen=True)
class Tokens:
    """Flattened token keys for a batch of texts. Each text starts at its offset and is wrapped in `BEGIN` and `END`."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize `texts` by lowercasing ASCII letters and splitting on ASCII whitespace."""
        keys, sizes = [], []
        for chunk in text_slices(texts):
            words = Words.of(pc.ascii_lower(texts[chunk]))
            starts = segment_offsets(words.counts + 2)
            chunk_keys = np.full(starts[-1], END)
            chunk_keys[starts[:-1]] = BEGIN
            chunk_keys[
                np.repeat(starts[:-1] + 1, words.counts)
                + segment_positions(words.counts)
            ] = words.hashes()
            keys.append(chunk_keys)
            sizes.append(words.counts + 2)
        return cls(np.concatenate(keys), segment_offsets(np.concatenate(sizes)))

    def longer(
        self, ends: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the (n+1)-grams whose context and suffix are both among the n-grams ending at `ends`.

        Returns their end positions, keys and context indices in the input. Each suffix is at its context index + 1.
        """
        context_idx = np.flatnonzero(
            (np.diff(ends) == 1) & (self.keys != BEGIN)[ends[1:]]
        )
        ends = ends[context_idx + 1]
        return ends, extend(keys[context_idx], self.keys[ends]), context_idx


def first_occurrence_mask(sorted_keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the first occurrence of each key."""
    return np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(sorted_keys)]


def sum_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a representative row index and the column sums for each distinct key, in ascending key order."""
    sort_idx = np.argsort(keys)
    starts = np.flatnonzero(first_occurrence_mask(keys[sort_idx]))
    return sort_idx[starts], [
        np.add.reduceat(column[sort_idx], starts) for column in columns
    ]


def compress_columns(sorted_keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Compress delta-encoded keys and unsigned integer columns using byte shuffling and Zstandard."""
    table = np.array(
        [
            np.diff(sorted_keys, prepend=np.uint64(0)),
            *(column.astype(np.uint64) for column in columns),
        ]
    )
    return zstandard.compress(
        table.astype("<u8")
        .view(np.uint8)
        .reshape(*table.shape, 8)
        .swapaxes(1, 2)
        .tobytes(),
        1,
    )


def decompress_columns(
    payloads: Iterable[pa.BinaryScalar], num_columns: int
) -> np.ndarray:
    """Decompress payloads into one matrix: a row of keys followed by `num_columns` rows of values."""
    tables = [np.zeros((num_columns + 1, 0), np.uint64)]
    for payload in payloads:
        byte_planes = np.frombuffer(
            zstandard.decompress(payload.as_buffer()), np.uint8
        ).reshape(num_columns + 1, 8, -1)
        table = byte_planes.swapaxes(1, 2).copy().view("<u8")[..., 0]
        table[0] = table[0].cumsum()
        tables.append(table)
    return np.hstack(tables)


def _range_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each key to one of `num_partitions` equal-width key ranges."""
    return (
        ((keys >> np.uint64(32)) * np.uint64(num_partitions)) >> np.uint64(32)
    ).astype(np.int32)


def build_shard_payloads(
    num_shards: int, sorted_keys: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Partition the keys into equal-width ranges and return one `(shard, parcel)` row per non-empty shard."""
    shard_ids = _range_partition_ids(sorted_keys, num_shards)
    starts = np.flatnonzero(first_occurrence_mask(shard_ids))
    slices = map(slice, starts, [*starts[1:], None])
    payloads = [
        compress_columns(sorted_keys[part], *(column[part] for column in columns))
        for part in slices
    ]
    return pa.record_batch(
        {"shard": shard_ids[starts], "parcel": pa.array(payloads, pa.binary())}
    )


@dataclass(frozen=True)
class Presence:
    """An approximate membership bitmap with one bit per key range, set if the model has an n-gram in that range.

    Avoids shuffling n-grams that cannot be in the model. False positives reduce pruning but do not affect results.
    """

    bits: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the model."""
        bit_idx = _range_partition_ids(keys, 8 * len(self.bits))
        return ((self.bits[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8)) & 1).view(
            bool
        )

    def with_patches(self, segments: Iterable[tuple[int, bytes]]) -> "Presence":
        """Return a copy of this bitmap ORed with segments from `build_presence_segment`."""
        bits = self.bits.copy()
        for offset, segment in segments:
            bits[offset : offset + len(segment)] |= np.frombuffer(segment, np.uint8)
        return Presence(bits)

    def likely_grams(
        self, tokens: Tokens, max_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length up to `max_length`, yield the end positions and keys of n-grams that may be in the model."""
        ends = np.arange(len(tokens.keys), dtype=np.int32)
        keys = tokens.keys
        for length in range(1, max_length + 1):
            if length > 1:
                ends, keys, _ = tokens.longer(ends, keys)
            is_candidate = self.may_hold(keys)
            ends = ends[is_candidate]
            keys = keys[is_candidate]
            yield ends, keys


def build_presence_segment(
    sorted_keys: np.ndarray, bitmap_bytes: int
) -> tuple[int, bytes]:
    """Return the byte offset and contents of the `Presence` bitmap segment covering `sorted_keys`."""
    bit_idx = _range_partition_ids(sorted_keys, 8 * bitmap_bytes)
    offset = int(bit_idx[0] >> 3)
    bits = np.zeros(bit_idx[-1] - 8 * offset + 1, bool)
    bits[bit_idx - 8 * offset] = True
    return offset, np.packbits(bits, bitorder="little").tobytes()
