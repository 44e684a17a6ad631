"""Word shingling, MinHash signatures and exact Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.words import (
    Words,
    mix64,
    segment_offsets,
    segment_ids,
    segment_positions,
    ngram_hashes,
)

SIGNATURE_LENGTH = 128

_PERMUTATIONS = mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_MAX_MASK_CELLS = 1 << 21


@dataclass(frozen=True)
class Shingles:
    """Ordered 64-bit shingle hashes for a batch of texts. The hashes of text `t` start at `offsets[t]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "Shingles":
        """Build shingles of `n` lowercased, whitespace-separated words. A text of 1 to `n` words yields one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, n), 0)
        starts = segment_offsets(padded_lengths)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[
            np.repeat(starts[:-1], words.counts) + segment_positions(words.counts)
        ] = words.hashes()
        counts = np.maximum(padded_lengths - n + 1, 0)
        return cls(
            ngram_hashes(padded, n)[
                np.repeat(starts[:-1], counts) + segment_positions(counts)
            ],
            segment_offsets(counts),
        )

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint of each text's word sequence, or null for a text with no words."""
        text_hashes = np.split(self.hashes, self.offsets[1:-1])
        return pa.array(
            [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in text_hashes
            ],
            pa.binary(),
        )

    def signatures(self) -> np.ndarray:
        """Return MinHash signatures. Two texts match at a position with probability equal to their similarity."""
        non_empty = np.diff(self.offsets) > 0
        hashes32 = self.hashes.astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(hashes32 * factor, self.offsets[:-1][non_empty])
            for factor in _PERMUTATIONS
        ]
        signatures = np.zeros((len(non_empty), SIGNATURE_LENGTH), np.uint32)
        signatures[non_empty] = np.transpose(min_hashes)
        return signatures

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Return the pairwise Jaccard similarities between the texts in `left` and `right`.

        All texts must be non-empty. Entries that compare a text with itself are not valid.
        """
        num_texts = len(self.offsets) - 1
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        text_ids = segment_ids(np.diff(self.offsets))[order]
        is_new_shingle = np.append(True, hashes[1:] != hashes[:-1])
        is_new_pair = is_new_shingle | np.append(True, text_ids[1:] != text_ids[:-1])
        shingles = np.cumsum(is_new_shingle)[is_new_pair]
        text_ids = text_ids[is_new_pair]
        sizes = np.bincount(text_ids, minlength=num_texts)

        # Only shingles that occur in multiple texts contribute to an intersection.
        is_shared = np.bincount(shingles) > 1
        columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
        text_ids = text_ids[is_shared[shingles]]
        intersection = np.zeros((len(sizes[left]), len(sizes[right])))
        step = max(_MAX_MASK_CELLS // num_texts, 1)
        for start in range(0, is_shared.sum(), step):
            batch = slice(*np.searchsorted(columns, [start, start + step]))
            mask = np.zeros((num_texts, min(step, is_shared.sum() - start)), np.float32)
            mask[text_ids[batch], columns[batch] - start] = 1
            intersection += mask[left] @ mask[right].T
        return intersection / (sizes[left, None] + sizes[right] - intersection)
