import re
from random import Random

import numpy as np
import pyarrow as pa

from tests.llm.corpus import EDGE_CASE_TEXTS
from tillbook.llm.boosting import BoostingConfig, Isotonic, fit_trees
from tillbook.llm.sampling import bounded_sample
from tillbook.llm.words import Words, text_slices


def test_words_and_hashes_match_whitespace_splitting():
    rng = Random(0)
    similar_words = [
        "".join(rng.choices("a\0", k=length))
        for length in range(1, 70)
        for _ in range(20)
    ]
    texts = [*EDGE_CASE_TEXTS[1:], " ".join(similar_words), ""]
    tokenized = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert tokenized.strings().to_pylist() == all_words and list(tokenized.counts) == [
        len(words) for words in expected
    ]
    assert (
        len(set(all_words))
        == len(set(tokenized.hashes()))
        == len(set(zip(all_words, tokenized.hashes())))
    )


def test_text_slices_batches_by_size_without_splitting_texts():
    texts = pa.array(["aaa", "", "bb", "c" * 9, "d"])
    assert [texts[batch].to_pylist() for batch in text_slices(texts, 5)] == [
        ["aaa", "", "bb"],
        ["c" * 9],
        ["d"],
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 50, "id").collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 50


def test_trees_learn_feature_interaction_and_respect_monotonic_constraint():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0)
    trees = fit_trees(features[:3000], labels[:3000], BoostingConfig(trees=30, depth=3))
    assert ((trees.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.95
    monotonic_trees = fit_trees(
        features[:, :1],
        features[:, 0] < 0,
        BoostingConfig(trees=5, depth=1),
        rising=[0],
    )
    assert np.ptp(monotonic_trees.margins(features[:, :1])) == 0


def test_isotonic_calibration_pools_violators_and_ties():
    calibration = Isotonic.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert list(calibration(np.array([0.0, 1, 2, 3, 4, 4.5, 9]))) == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
    ]
