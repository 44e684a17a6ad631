"""Vectorized NumPy kernels for splitting and hashing words in batches of texts, shared by the operators' tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
"""Text is processed in slices of this size, which keeps a task's arrays small and in cache."""

WHITE_SPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


NON_SPACE = ~build_byte_mask(WHITE_SPACE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next word."""
    return mix64(prefix_hashes * _HASH_MULTIPLIER + word_hashes)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every complete n-gram `word_hashes[i : i + n]`."""
    ngram_count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:ngram_count]
    for offset in range(1, n):
        hashes = extend(hashes, word_hashes[offset : offset + ngram_count])
    return hashes


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of consecutive segments."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of `values`, returning 0 for empty segments. The segments must cover all values."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive `(start, stop)` ranges of total size at most `limit`. An oversized item gets its own range."""
    offsets, start = segment_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch whole texts into consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    return (
        slice(*bounds)
        for bounds in bounded_ranges(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null texts and the offsets of each text."""
    points = np.frombuffer(
        str(utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, segment_offsets(pc.utf8_length(texts).to_numpy())


def between(prefix: str, texts: pa.Array, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    return pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Word `i` is `data[starts[i]:ends[i]]`; text `t` starts at word `offsets[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: np.ndarray = NON_SPACE) -> "Words":
        """Split non-null texts into maximal runs of the bytes in `word_byte_mask`, which must exclude the space."""
        data, text_offsets = utf8_bytes(between("", texts, " "))
        boundaries = np.flatnonzero(np.diff(word_byte_mask.take(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = extend(
            lengths.view(np.uint64),
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"),
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = extend(hashes[pending], block)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).cast(
            pa.string()
        )
