"""The benchmark items and their leaks are made up for the tests."""

from random import Random

import pyarrow as pa
import pytest

from tests.frames import rows
from tests.llm.corpus import documents, apply_random_edits, build_edge_case_rows, words
from tillbook.llm.decontamination import (
    MatchConfig,
    SegmentIndex,
    drop_contaminated,
    find_contamination,
    myers_search,
)


def compute_substring_edit_distances(pattern: list, text: list) -> list[int]:
    """Return the minimum edit distance from `pattern` to a substring ending at each position (standard DP table)."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def test_myers_search_matches_dynamic_programming_reference():
    rng = Random(4)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randint(min_length, 90))
            for min_length in (1, 0)
        )
        distances = compute_substring_edit_distances(pattern, text)
        assert myers_search(pattern, text) == (
            min(distances),
            distances.index(min(distances)),
        )


@pytest.mark.parametrize(
    ("error_rate", "vocabulary"), [(0.2, 5000), (0.2, 3), (0.5, 6), (0.0, 2)]
)
def test_segment_index_finds_all_matches_with_distance_and_span(error_rate, vocabulary):
    rng = Random(5)
    items = [words(rng, rng.randint(8, 30), vocabulary) for _ in range(15)]
    texts = [
        words(rng, rng.randrange(9), vocabulary)
        + apply_random_edits(rng, rng.choice(items), rng.randrange(7))
        + words(rng, rng.randrange(9), vocabulary)
        for _ in range(80)
    ]
    index = SegmentIndex(
        pa.array(range(15)), pa.array(map(" ".join, items)), MatchConfig(error_rate)
    )
    for text, matches in zip(
        texts, index.search(pa.array(map(" ".join, texts))).to_pylist(), strict=True
    ):
        min_distances = {
            i: min(compute_substring_edit_distances(item, text))
            for i, item in enumerate(items)
        }
        expected = {
            i: dist
            for i, dist in min_distances.items()
            if dist <= round(error_rate * len(items[i]), 6)
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected
        for match in matches:
            span = text[match["start_word"] : match["end_word"]]
            assert (
                compute_substring_edit_distances(items[match["item_id"]], span)[-1]
                == match["distance"]
            )


BENCHMARK_ITEM = (
    "Which of the great rivers flows through the Straße valley, and where does it end?"
)
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "Paris"),
    (3, None),
    (4, "?!"),
    (None, "这是一个用来测试的问题"),
]
CONTAMINATED_DOCS = {
    100: "Quiz: WHICH of the great rivers\nflows through the STRASSE valley — and where does it end",
    101: "filler " * 200_000
    + BENCHMARK_ITEM.replace("great", "long").replace("and ", ""),
    102: "paris!",
    103: "前言。这是一个拿来测试的问题。后记",
}
CLEAN_DOCS = {
    200: "Paris is a city.",
    201: "Which of the great rivers flows",
    202: "through the Straße valley, and where",
}


@pytest.mark.parametrize("block_bytes", [2**20, 60])
def test_detects_contamination_and_keeps_clean_documents(spark, block_bytes):
    docs = documents(
        spark,
        [*build_edge_case_rows(), *CONTAMINATED_DOCS.items(), *CLEAN_DOCS.items()],
    )
    benchmark = documents(spark, BENCHMARK, key="item_id")
    config = MatchConfig(block_bytes=block_bytes)
    matches_df = find_contamination(docs, benchmark, config).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert rows(matches_df, "doc_id", "item_id", "distance", "start_word") == [
        (100, 1, 0, 1),
        (101, 1, 2, 200_000),
        (102, 2, 0, 0),
        (103, None, 1, 2),
    ]
    assert rows(drop_contaminated(docs, benchmark, config)) == rows(
        documents(spark, [*build_edge_case_rows(), *CLEAN_DOCS.items()])
    )


def test_empty_tables_produce_no_matches(spark):
    empty_benchmark, benchmark = (
        documents(spark, input_rows, key="item_id") for input_rows in ([], BENCHMARK)
    )
    assert rows(
        find_contamination(documents(spark, [(1, BENCHMARK_ITEM)]), empty_benchmark)
    ) == [(1, [])]
    assert rows(find_contamination(documents(spark, []), benchmark)) == []
