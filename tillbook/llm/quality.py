"""A quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as the positives.

1. Train a logistic regression to separate trusted from unlabelled documents.
2. Estimate the class prior over the whole corpus. Nearly all top-scoring documents are positive, so the prior is
   the ratio of the unlabelled to the trusted fraction in that range (best-bin estimation; Garg et al., NeurIPS 2021).
3. Using that prior, train the classifier to minimise the non-negative unbiased risk (Kiryo et al., NeurIPS 2017).

The features describe text structure rather than vocabulary, so they generalise across languages and topics.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.boosting import sigmoid
from tillbook.llm.characters import CharClass, count_char_classes
from tillbook.llm.sampling import bounded_sample
from tillbook.llm.tasks import (
    matrix_to_list_array,
    list_array_to_matrix,
    map_text_column,
)
from tillbook.llm.words import (
    Words,
    segment_ids,
    segment_positions,
    ngram_hashes,
    segment_sums,
)
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

FEATURES = (
    "symbols",
    "emphasis",
    "capitals",
    "digits",
    "punctuation",
    "line_breaks",
    "short_words",
    "long_words",
    "one_character_words",
    "stutters",
    "repeated_pairs",
    "repeated_phrases",
)
"""Each feature is a fraction of a text's characters or words."""

# Smooth the ratios with pseudo-counts of plain text, so one unusual string cannot dominate a short text's score.
_PLAIN_CHARACTERS, _PLAIN_WORDS = 60, 10
_USUAL_SHORT_WORDS, _USUAL_PUNCTUATION = 0.3, 0.03
_MAX_TEXTS = np.uint64(1 << 24)
_SCORE_BINS = 1000
_TRAINING_STEPS = 400


def _count_repeated_ngrams(
    hashes: np.ndarray, counts: np.ndarray, n: int
) -> np.ndarray:
    """Count the word n-grams in each text that repeat an earlier n-gram of the same text."""
    ngrams = ngram_hashes(hashes, n)
    in_bounds = segment_positions(counts)[n - 1 :] >= n - 1
    keys = np.sort(
        ngrams[in_bounds] * _MAX_TEXTS
        + segment_ids(counts)[: len(ngrams)][in_bounds].astype(np.uint64)
    )
    repeated = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount((repeated % _MAX_TEXTS).astype(np.intp), minlength=len(counts))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, computed over the full text."""
    class_counts = count_char_classes(texts)
    words = Words.of(texts)
    char_count = class_counts.sum(axis=0) + _PLAIN_CHARACTERS
    word_count = words.counts + _PLAIN_WORDS
    hashes = words.hashes()
    lengths = words.ends - words.starts

    def word_ratio(mask: np.ndarray, baseline: float = 0.0) -> np.ndarray:
        return (
            segment_sums(mask, words.offsets) + baseline * _PLAIN_WORDS
        ) / word_count

    ratios = {
        "symbols": class_counts[CharClass.SYMBOL] / char_count,
        "emphasis": class_counts[CharClass.EMPHASIS] / char_count,
        "capitals": class_counts[CharClass.CAPITAL] / char_count,
        "digits": class_counts[CharClass.DIGIT] / char_count,
        "punctuation": (
            class_counts[CharClass.PUNCTUATION] + _USUAL_PUNCTUATION * _PLAIN_CHARACTERS
        )
        / char_count,
        "line_breaks": class_counts[CharClass.LINE_BREAK] / char_count,
        "short_words": word_ratio((lengths > 1) & (lengths <= 3), _USUAL_SHORT_WORDS),
        "long_words": word_ratio(lengths > 24),
        "one_character_words": word_ratio(lengths == 1),
        "stutters": word_ratio(
            (hashes == np.roll(hashes, 1)) & (segment_positions(words.counts) > 0)
        ),
        "repeated_pairs": _count_repeated_ngrams(hashes, words.counts, 2) / word_count,
        "repeated_phrases": _count_repeated_ngrams(hashes, words.counts, 5)
        / word_count,
    }
    return np.column_stack([ratios[name] for name in FEATURES]).astype(np.float32)


def _feature_column(text: Column | str) -> Column:
    return map_text_column(
        lambda texts: matrix_to_list_array(extract_text_features(texts)),
        "array<float>",
        text,
    )


def _predict_probability(features: Column, weights: np.ndarray) -> Column:
    """Apply a logistic model to `features`. The last weight is the intercept."""
    terms = F.zip_with(
        features, F.lit(weights[:-1].tolist()), lambda value, weight: value * weight
    )
    return 1 / (
        1
        + F.exp(
            -F.aggregate(terms, F.lit(float(weights[-1])), lambda acc, term: acc + term)
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic quality classifier.

    `weights` has one entry per feature, followed by the intercept. `prior` is the estimated fraction of good documents.
    """

    weights: np.ndarray
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Score each text from 0 to 1 (higher is better), without truncation. Null or blank texts score 0."""
        has_content = F.regexp_like(text, F.lit(r"(?U)\S"))
        return F.when(
            has_content, _predict_probability(_feature_column(text), self.weights)
        ).otherwise(0.0)


def _minimise_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray], initial: np.ndarray, l2: float
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The intercept is excluded from the L2 penalty."""
    weights = initial.copy()
    avg_grad = np.zeros_like(initial)
    avg_sq_grad = np.zeros_like(initial)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient(weights) + l2 * np.append(weights[:-1], 0)
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        learning_rate = 0.1 * (1 - step / (_TRAINING_STEPS + 1))
        weights -= (
            learning_rate
            * avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8)
        )
    return weights


def _fit_balanced_logistic(
    trusted: np.ndarray, unlabelled: np.ndarray, l2: float
) -> np.ndarray:
    """Fit a class-balanced logistic regression that separates trusted from unlabelled rows."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_grad = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return unlabelled_grad - sigmoid(-trusted @ weights) @ trusted / len(trusted)

    return _minimise_with_adam(gradient, np.zeros(trusted.shape[1]), l2)


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of good documents from histograms of a score that increases with quality.

    The estimate is the ratio of the two upper tails at the cutoff that minimises the ratio's upper confidence bound.
    """
    trusted_tail, unlabelled_tail = (
        counts[::-1].cumsum() / counts.sum() for counts in (trusted, unlabelled)
    )
    error_margin = sum(
        np.sqrt(np.log(40) / (2 * counts.sum())) for counts in (trusted, unlabelled)
    )
    cutoff = np.argmin(
        (unlabelled_tail + error_margin) / np.maximum(trusted_tail, 1e-12)
    )
    return float(min(unlabelled_tail[cutoff] / trusted_tail[cutoff], 1.0))


def minimise_risk(
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    initial: np.ndarray,
    l2: float,
) -> np.ndarray:
    """Return the linear weights that minimise `prior * pos_loss + max(0, unl_loss - prior * (1 - pos_loss))`.

    `pos_loss` is the sigmoid loss of rejecting trusted rows, and `unl_loss` that of accepting unlabelled rows. The
    second term estimates the loss on bad documents without needing negative labels. It is clamped at zero because
    only overfitting can make it negative.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        p_trusted = sigmoid(trusted @ weights)
        p_unlabelled = sigmoid(unlabelled @ weights)
        trusted_grad = prior * (p_trusted * (1 - p_trusted)) @ trusted / len(trusted)
        unlabelled_grad = (
            (p_unlabelled * (1 - p_unlabelled)) @ unlabelled / len(unlabelled)
        )
        return -trusted_grad + (unlabelled_grad - trusted_grad) * (
            p_unlabelled.mean() > prior * p_trusted.mean()
        )

    return _minimise_with_adam(gradient, initial, l2)


def _score_histograms(
    df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score histograms of the trusted rows and of all rows."""
    score_bin = F.floor(
        _predict_probability(F.col("features"), weights) * _SCORE_BINS
    ).alias("bin")
    histogram = (
        df.select(score_bin, "trusted")
        .groupBy("bin")
        .agg(F.count("trusted"), F.count("*"))
    )
    counts = np.zeros((2, _SCORE_BINS + 1))
    for bin_idx, *totals in histogram.collect():
        counts[:, bin_idx] = totals
    return counts[0], counts[1]


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, sample_size: int = 20_000
) -> QualityModel:
    """Fit a classifier on `(doc_id, text)` rows, all treated as unlabelled, and the `doc_id`s of known good documents.

    The weights are fitted on at most `sample_size` trusted and `sample_size` unlabelled documents. Rows are not
    deduplicated, and a null id is never trusted. Without trusted documents there is no signal to reject on, so
    every non-blank text scores close to 1.
    """
    trusted_flags = (
        trusted_ids.select("doc_id", F.lit(True).alias("trusted"))
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    doc_features = docs.select("doc_id", _feature_column("text").alias("features"))
    dataset = materialize(lookup_join(doc_features, trusted_flags, "doc_id", "left"))
    trusted, unlabelled = (
        list_array_to_matrix(
            bounded_sample(df, sample_size, "doc_id", "features").toArrow()["features"],
            len(FEATURES),
        )
        for df in (dataset.filter("trusted"), dataset)
    )
    if not len(trusted):
        return QualityModel(np.append(np.zeros(len(FEATURES)), 10.0), 1.0)

    centre = np.median(trusted, axis=0)
    scale = unlabelled.std(axis=0, dtype=np.float64) + 0.02
    trusted, unlabelled = (
        np.column_stack([(x - centre) / scale, np.ones(len(x))])
        for x in (trusted, unlabelled)
    )

    def unscale_weights(weights: np.ndarray) -> np.ndarray:
        return np.append(
            weights[:-1] / scale, weights[-1] - weights[:-1] @ (centre / scale)
        )

    l2 = 1e-4 + 0.1 / len(trusted)
    ranking_weights = _fit_balanced_logistic(trusted, unlabelled, 100 * l2)
    prior = estimate_prior(
        *_score_histograms(dataset, unscale_weights(ranking_weights))
    )
    # Initialise the decision boundary at the prior's quantile to avoid the flat optimum that accepts everything.
    initial = ranking_weights - np.append(
        np.zeros(len(FEATURES)), np.quantile(unlabelled @ ranking_weights, 1 - prior)
    )
    return QualityModel(
        unscale_weights(minimise_risk(trusted, unlabelled, prior, initial, l2)), prior
    )
