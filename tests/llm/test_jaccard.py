from itertools import combinations
from random import Random

import pandas as pd
import pytest

from tests.frames import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    compute_components_and_degrees,
    documents,
    apply_random_edits,
    build_edge_case_rows,
    words,
)
from tillbook.llm import jaccard, queries
from tillbook.llm.chosen_path import ChosenPathConfig
from tillbook.llm.jaccard import drop_near_duplicates, similarity_join
from tillbook.session import BROADCAST_KEYS


def run_brute_force_join(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    tokens_by_id = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(zip(*(tokens[offset:] for offset in range(5)))) or {tuple(tokens)}
        for doc_id, tokens in tokens_by_id.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    return compute_components_and_degrees(list(texts), edges)


def run_similarity_join(docs, **options) -> list[tuple]:
    return rows(similarity_join(docs, **options), "doc_id", "class_id", "n_links")


def test_join_matches_brute_force_on_skewed_groups_chains_and_shared_passages(
    spark, monkeypatch
):
    rng = Random(6)
    original = words(rng, 120)
    passage = words(rng, 60)
    texts = []
    texts += [original] * 100 + [
        apply_random_edits(rng, original, rng.randrange(5)) for _ in range(150)
    ]
    texts += [passage + words(rng, rng.randrange(5, 90)) for _ in range(200)]
    for _ in range(8):
        texts.append(words(rng, 100))
        for _ in range(15):
            texts.append(apply_random_edits(rng, texts[-1], 2))
    texts_by_id = dict(
        zip(rng.sample(range(-500, 5000), len(texts)), map(" ".join, texts))
    )

    monkeypatch.setattr(jaccard, "_BLOCK_DOCS", 32)
    assert run_similarity_join(
        documents(spark, texts_by_id.items()), search=ChosenPathConfig(small_bucket=8)
    ) == run_brute_force_join(texts_by_id)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts_by_id = Random(7), {}
    for doc_id in range(0, 600, 2):
        tokens = words(rng, 54, vocabulary=10**9)
        texts_by_id |= {
            doc_id: " ".join(tokens),
            doc_id + 1: " ".join(tokens[: 44 - (doc_id >= 500)]),
        }
    assert [
        n_links
        for _, _, n_links in run_similarity_join(documents(spark, texts_by_id.items()))
    ] == [1] * 500 + [0] * 100


def test_run_count_increases_with_path_depth_and_recall():
    assert (
        ChosenPathConfig(recall=0.9).runs(2)
        < ChosenPathConfig().runs(2)
        < ChosenPathConfig().runs(20)
        < 40
    )
    assert ChosenPathConfig(threshold=1).runs(20) == 1
    with pytest.raises(ValueError, match="threshold"):
        ChosenPathConfig(threshold=0.01)


def test_clusters_and_deduplicates_edge_case_rows(spark, settings):
    padded_copies = [
        (100 + index, text and f" {text}\n")
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = documents(spark, [*build_edge_case_rows(), *padded_copies])
    blank_count = 3
    edges = [(index, 100 + index) for index in range(blank_count, len(EDGE_CASE_TEXTS))]
    assert run_similarity_join(docs) == compute_components_and_degrees(
        [-7, *range(len(EDGE_CASE_TEXTS)), *dict(padded_copies)], edges
    )
    with settings({BROADCAST_KEYS.key: 0}):
        assert rows(drop_near_duplicates(docs)) == rows(
            documents(
                spark, [*set(build_edge_case_rows()), *padded_copies[:blank_count]]
            )
        )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_join_matches_brute_force_on_supplied_documents(spark, supplied):
    docs = pd.read_parquet(f"{supplied}/documents.parquet")
    actual = rows(
        queries.near_duplicates(spark, supplied), "doc_id", "class_id", "n_links"
    )
    assert actual == run_brute_force_join(dict(zip(docs.doc_id, docs.text)))
