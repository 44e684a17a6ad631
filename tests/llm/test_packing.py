import zlib
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest

from tests.frames import rows
from tests.llm.corpus import (
    documents,
    load_reference_encoder,
    build_edge_case_rows,
    table,
    words,
)
from tillbook.llm import queries
from tillbook.llm.bin_completion import best_fit_decreasing, lower_bound, pack
from tillbook.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tillbook.llm.tokens import ShortcutTokenizer, get_tokenizer_path


def compute_optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: frozenset[int]) -> tuple[int, int]:
        """Return the lexicographically smallest (bin count, last bin load) over all item orderings."""
        subproblems = [(*solve(remaining - {item}), sizes[item]) for item in remaining]
        candidates = [
            (bins, used + size) if used + size <= capacity else (bins + 1, size)
            for bins, used, size in subproblems
        ]
        return min(candidates, default=(0, capacity))

    return solve(frozenset(range(len(sizes))))[0]


def test_pack_is_optimal_on_small_instances_and_can_beat_best_fit():
    rng, improved_count = Random(2), 0
    for trial in range(300):
        sizes = [
            rng.randint(*((1, 60) if trial % 3 == 0 else (12, 30)))
            for _ in range(rng.randrange(11))
        ]
        bins = pack(sizes, 60, steps=10**6)
        assert sorted(size for items in bins for size in items) == sorted(sizes)
        assert max(map(sum, bins), default=0) <= 60
        assert (
            lower_bound(sizes, 60) <= len(bins) == compute_optimal_bin_count(sizes, 60)
        )
        improved_count += len(bins) < len(best_fit_decreasing(sizes, 60))
    assert improved_count > 3


def test_pack_falls_back_to_best_fit_at_step_limit():
    sizes = [5, 5, 4, 4, 3, 3, 3, 3]
    assert (len(pack(sizes, 10, steps=1)), len(pack(sizes, 10, steps=100))) == (4, 3)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return ShortcutTokenizer.from_file(
        spark, get_tokenizer_path(queries.PACKING_TOKENIZER)
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = Random(3)
    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    capacity = 512
    input_rows = build_edge_case_rows() + [
        (100 + i, " ".join(words(rng, rng.randrange(300)))) for i in range(300)
    ]
    input_rows += [
        (1000 + length, " a" * (length - 1))
        for length in (capacity - 1, capacity, capacity + 1, 2 * capacity)
    ]
    chunks = chunk_documents(
        documents(spark, input_rows), tokenizer, capacity, end_id=0, with_ids=True
    )
    packed_chunks = pack_chunks(chunks, capacity, group_size=200)
    sequences = dict(rows(assemble_sequences(packed_chunks), "sequence_id", "ids"))

    actual = Counter()
    for *chunk_key, length, checksum, sequence_id, offset in rows(
        packed_chunks.drop("ids")
    ):
        ids = sequences[sequence_id][offset : offset + length]
        assert checksum == zlib.crc32(np.array(ids, "<u4"))
        actual[*chunk_key, tuple(ids)] += 1
    expected = Counter()
    for doc_id, text in input_rows:
        ids = encode(text or "") + [0]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        starts = [0, *ends]
        expected.update(
            (doc_id, i, starts[i], tuple(ids[starts[i] : end]))
            for i, end in enumerate(ends)
        )
    assert actual == expected and max(map(len, sequences.values())) == capacity


def test_empty_input_produces_no_sequences(spark):
    assert rows(queries.pack_documents(documents(spark, []))) == []


def test_packs_supplied_documents_without_gaps(spark, supplied):
    chunks = table(queries.packed_pieces(spark, supplied)).sort_values(
        ["sequence_id", "offset"]
    )
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - chunks.length == chunks.offset
    ).all() and end_offsets.max() == 2048
    assert chunks.sequence_id.nunique() <= chunks.length.sum() / 2048 + 2
