"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The features cover abusive word density, proximity of abusive words to second-person words, capitalization,
punctuation and obfuscation. Abusive words come from a short built-in list and from a lexicon learned from the
labels, so any language is covered. Training features use leave-one-out lexicon counts to prevent target leakage;
otherwise the trees would overfit to every rare word in a toxic document.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.boosting import (
    BoostedTrees,
    BoostingConfig,
    Isotonic,
    fit_trees,
    sigmoid,
)
from tillbook.llm.characters import CharClass, count_char_classes
from tillbook.llm.sampling import bounded_sample
from tillbook.llm.tasks import (
    matrix_to_list_array,
    map_text_batches,
    list_array_to_matrix,
    map_text_column,
)
from tillbook.llm.words import (
    Words,
    between,
    build_byte_mask,
    segment_ids,
    segment_sums,
)
from tillbook.sources.scratch import materialize

Numbers = TypeVar("Numbers", np.ndarray, Column)

# Common English insults and swear words.
INSULTS = tuple(
    """asshole bastard bitch bullshit clown crap creep cretin dickhead disgusting dumb dumbass filth fool freak fuck
    fucking garbage idiot idiotic idiots imbecile jerk loser losers moron morons pathetic prick scum scumbag shit slut
    stupid trash ugly useless vile whore worthless""".split()
)
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = tuple(
    """you your yours yourself yourselves u ur du dich dir dein deine euch euer tu toi ton ta tes vous votre
    tú ti tus usted ustedes vosotros""".split()
)
# Digits and symbols used as letter substitutes.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

FEATURES = (
    *(
        f"{term_type}_{metric}"
        for term_type in ("word", "stem")
        for metric in ("hits", "density", "mild_density", "peak")
    ),
    "insult_hits",
    "insult_density",
    "abuse_hits",
    "abuse_density",
    "second_person_nearness",
    "capitals",
    "emphasis",
    "obfuscated_words",
    "obfuscated_abuse",
    "length",
)
"""Every feature except `length` has a monotonic constraint: a higher value never lowers the toxicity score."""

_OBFUSCATION_CHARS = "@$!*._-"
_WORD_BYTES = build_byte_mask(
    (string.ascii_lowercase + string.digits + _OBFUSCATION_CHARS).encode()
    + bytes(range(0x80, 0x100))
)
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*]+\pL|^[0-9@$]\pL{3}|^(\pL[._-]){2,}\pL$"
_STEM_LENGTH = 5
_PROXIMITY_WINDOW = 5
# The probability that a strongly or mildly abusive term makes a document toxic, and the prior log-odds of either class.
_STRONG, _MILD, _PRIOR_LOG_ODDS = 0.9, 0.4, -6.0
_MIN_TOXIC_VOTES, _MAX_VOTES_PER_TEXT = 2, 6
_NUM_FOLDS = 3
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class _Terms:
    """Dictionary-encoded words for a batch of texts. `kinds` indexes into `words`, `stems` and `obfuscated`."""

    kinds: np.ndarray
    offsets: np.ndarray
    words: pa.Array
    stems: pa.Array
    obfuscated: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Terms":
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
        )
        tokens = Words.of(normalized, _WORD_BYTES)
        encoded = pc.ascii_ltrim(
            pc.ascii_rtrim(tokens.strings(), _OBFUSCATION_CHARS), "!*._-"
        ).dictionary_encode()
        words = pc.replace_substring(encoded.dictionary, "ß", "ss")
        is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
        deobfuscated = pc.replace_substring_regex(
            words.filter(is_obfuscated), r"[*._-]", ""
        )
        for symbol, letter in LEETSPEAK_MAP.items():
            deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
        words = pc.replace_with_mask(words, is_obfuscated, deobfuscated)
        stems = between("", pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), "…")
        return cls(
            encoded.indices.to_numpy(),
            tokens.offsets,
            words,
            stems,
            is_obfuscated.to_numpy(zero_copy_only=False),
        )

    def among(self, word_list: Sequence[str]) -> np.ndarray:
        """Return a mask of the word occurrences that are in `word_list`."""
        return pc.is_in(self.words, pa.array(word_list, pa.string())).to_numpy(
            zero_copy_only=False
        )[self.kinds]


def _count_term_votes(
    term_ids: np.ndarray, spelling_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each word, the vote count of its (text, term) pair and whether it is the pair's first occurrence.

    A text contributes one vote per distinct spelling of a term, so several forms of a stem outweigh one repeated
    word. Votes are capped so that a single text cannot dominate a term's counts.
    """
    _, first_indices, pair_ids = np.unique(
        text_ids * (term_ids.max(initial=0) + 1) + term_ids,
        return_index=True,
        return_inverse=True,
    )
    _, distinct_indices = np.unique(
        pair_ids * (spelling_ids.max(initial=0) + 1) + spelling_ids, return_index=True
    )
    return np.minimum(np.bincount(pair_ids[distinct_indices]), _MAX_VOTES_PER_TEXT)[
        pair_ids
    ], first_indices[pair_ids] == np.arange(len(term_ids))


def _log_likelihood_ratio(
    toxic_votes: Numbers, clean_votes: Numbers, base_rate: float, effect: float
) -> Numbers:
    """Compute the log-likelihood ratio of a term's votes under the given `effect` versus no effect."""
    return toxic_votes * log(
        1 + effect * (1 - base_rate) / base_rate
    ) + clean_votes * log(1 - effect)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (suffixed with `…`), with their vote counts from toxic and clean training documents."""

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    base_rate: float
    insults: Sequence[str]

    def _beliefs(
        self, spellings: pa.Array, batch_terms: _Terms, labels: np.ndarray | None
    ) -> np.ndarray:
        """Return the probabilities that each word occurrence is strongly abusive and mildly abusive."""
        term_ids = (
            pc.index_in(spellings, self.terms)
            .fill_null(-1)
            .to_numpy()[batch_terms.kinds]
        )
        matched = np.flatnonzero(term_ids >= 0)
        toxic_votes, clean_votes = (
            self.toxic[term_ids[matched]],
            self.clean[term_ids[matched]],
        )
        if labels is not None:
            text_ids = np.searchsorted(batch_terms.offsets, matched, "right") - 1
            own_votes, _ = _count_term_votes(
                term_ids[matched], batch_terms.kinds[matched], text_ids
            )
            toxic_votes, clean_votes = toxic_votes - own_votes * labels[
                text_ids
            ], clean_votes - own_votes * (1 - labels[text_ids])
        strong_llr, mild_llr = (
            _log_likelihood_ratio(toxic_votes, clean_votes, self.base_rate, effect)
            for effect in (_STRONG, _MILD)
        )
        has_evidence = (toxic_votes >= _MIN_TOXIC_VOTES) & (mild_llr > 0)
        probabilities = np.zeros((2, len(term_ids)), np.float32)
        probabilities[:, matched] = (
            sigmoid(np.array([strong_llr, mild_llr]) + _PRIOR_LOG_ODDS) * has_evidence
        )
        return probabilities

    def features(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Return one row of `FEATURES` per text. Pass `labels` for training texts to use leave-one-out counts."""
        terms = _Terms.of(texts)
        char_counts = count_char_classes(texts)
        word_counts = np.diff(terms.offsets)
        text_ids = segment_ids(word_counts)
        smoothed_lengths = word_counts + 10

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return segment_sums(values, terms.offsets)

        abuse_scores = terms.among(self.insults).astype(np.float32)
        columns = {
            "insult_hits": sum_per_text(abuse_scores),
            "insult_density": sum_per_text(abuse_scores) / smoothed_lengths,
        }
        for term_type, spellings in (("word", terms.words), ("stem", terms.stems)):
            strong_probs, mild_probs = self._beliefs(spellings, terms, labels)
            peak = np.zeros(len(texts), np.float32)
            np.maximum.at(peak, text_ids, strong_probs)
            columns |= {
                f"{term_type}_hits": sum_per_text(strong_probs),
                f"{term_type}_density": sum_per_text(strong_probs) / smoothed_lengths,
            }
            columns |= {
                f"{term_type}_mild_density": sum_per_text(mild_probs)
                / smoothed_lengths,
                f"{term_type}_peak": peak,
            }
            abuse_scores = np.maximum(abuse_scores, strong_probs)

        is_obfuscated = terms.obfuscated[terms.kinds]
        columns |= {
            "abuse_hits": sum_per_text(abuse_scores),
            "abuse_density": sum_per_text(abuse_scores) / smoothed_lengths,
            "second_person_nearness": sum_per_text(
                abuse_scores * _proximity_scores(terms.among(SECOND_PERSON), text_ids)
            ),
            "capitals": char_counts[CharClass.CAPITAL]
            / (char_counts[CharClass.CAPITAL] + char_counts[CharClass.SMALL] + 20),
            "emphasis": char_counts[CharClass.EMPHASIS] / smoothed_lengths,
            "obfuscated_words": sum_per_text(is_obfuscated) / smoothed_lengths,
            "obfuscated_abuse": sum_per_text(is_obfuscated * abuse_scores),
            "length": np.log1p(word_counts),
        }
        return np.column_stack([columns[name] for name in FEATURES]).astype(np.float32)


def _proximity_scores(is_target: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return each word's inverse distance to the nearest target word in its text, or 0 beyond `_PROXIMITY_WINDOW`."""
    scores = np.zeros(len(text_ids), np.float32)
    target_positions = np.flatnonzero(is_target)
    for distance in range(_PROXIMITY_WINDOW, 0, -1):
        for neighbours in (target_positions - distance, target_positions + distance):
            in_bounds = (neighbours >= 0) & (neighbours < len(text_ids))
            scores[
                neighbours[
                    in_bounds
                    & (
                        text_ids.take(neighbours, mode="clip")
                        == text_ids[target_positions]
                    )
                ]
            ] = (1 / distance)
    return scores


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining lexicon features, boosted trees and isotonic calibration of their margins."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Compute `score` for in-memory texts. A small weight on the raw score breaks ties within a calibration step."""
        features = self.lexicon.features(texts)
        margins = self.trees.margins(features)
        has_words = features[:, FEATURES.index("length")] > 0
        return (
            0.999 * self.calibration(margins) + 0.001 * sigmoid(margins)
        ) * has_words

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, without truncating it. Texts that are null or have no words score 0."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_text_column(
            lambda texts: pa.array(broadcast_model.value.predict(texts)),
            "double",
            text,
            _SLICE_BYTES,
        )


def _count_terms(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count the toxic and clean votes for each word and stem in a batch."""
    terms = _Terms.of(rows["text"])
    labels = rows["toxic"].to_numpy()
    encoded = pa.concat_arrays([terms.words, terms.stems]).dictionary_encode()
    spelling_ids = np.concatenate([terms.kinds, terms.kinds + len(terms.words)])
    term_ids = encoded.indices.to_numpy()[spelling_ids]
    text_ids = np.tile(segment_ids(np.diff(terms.offsets)), 2)
    votes, is_first = _count_term_votes(term_ids, spelling_ids, text_ids)
    toxic_votes, clean_votes = (
        np.bincount(term_ids, votes * is_first * (labels[text_ids] == label)).astype(
            np.int64
        )
        for label in (1, 0)
    )
    return pa.record_batch(
        {"term": encoded.dictionary, "toxic": toxic_votes, "clean": clean_votes}
    )


def _fit_lexicon(
    examples: DataFrame, max_terms: int, insults: Sequence[str]
) -> Lexicon:
    toxic_count, total_count = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    base_rate = (toxic_count + 0.5) / (total_count + 1)
    partial_counts = map_text_batches(
        examples.select("text", "toxic"),
        _count_terms,
        "term string, toxic long, clean long",
        4 << 20,
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # Keep terms that would qualify after leave-one-out removes one clean vote.
    llr = _log_likelihood_ratio(F.col("toxic"), F.col("clean") - 1, base_rate, _MILD)
    candidates = term_counts.filter((F.col("toxic") >= _MIN_TOXIC_VOTES) & (llr > 0))
    top_terms = candidates.orderBy(llr.desc(), "term").limit(max_terms).toArrow()
    terms = top_terms["term"].combine_chunks().cast(pa.string())
    return Lexicon(
        terms,
        top_terms["toxic"].to_numpy(),
        top_terms["clean"].to_numpy(),
        base_rate,
        insults,
    )


def _fit_calibrated(
    features: np.ndarray, labels: np.ndarray, boosting: BoostingConfig
) -> tuple[BoostedTrees, Isotonic]:
    """Fit one ensemble per stratified fold, average them, and calibrate on the out-of-fold margins."""
    fold_ids = np.empty(len(labels), int)
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _NUM_FOLDS
    monotonic_features = [
        index for index, name in enumerate(FEATURES) if name != "length"
    ]
    ensembles, oof_margins = [], np.zeros(len(labels))
    for is_holdout in (fold_ids == fold for fold in range(_NUM_FOLDS)):
        ensembles.append(
            fit_trees(
                features[~is_holdout], labels[~is_holdout], boosting, monotonic_features
            )
        )
        oof_margins[is_holdout] = ensembles[-1].margins(features[is_holdout])
    return BoostedTrees.mean_of(ensembles), Isotonic.fit(oof_margins, labels)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample at most `sample_size` labelled documents and return `(text, toxic)`, deduplicated by text."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(matched_labels, sample_size, "doc_id")), "doc_id"
    )
    return materialize(sampled_docs.groupBy("text").agg(F.max("toxic").alias("toxic")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 25_000,
    lexicon_size: int = 50_000,
    insults: Sequence[str] = INSULTS,
    boosting: BoostingConfig = BoostingConfig(trees=40, depth=3),
) -> ToxicityModel:
    """Train a toxicity model on `(doc_id, text)` documents with `(doc_id, toxic)` labels of 0 or 1.

    At most `sample_size` labelled documents are used, and the lexicon keeps the `lexicon_size` most predictive terms.
    Null ids and null labels are ignored. Duplicate texts count once and are toxic if any copy is labelled toxic.
    If there are no toxic examples, every score is close to 0.
    """
    examples = _sample_training_examples(docs, labels, sample_size)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        _fit_lexicon(examples, lexicon_size, insults)
    )

    def extract_features(rows: pa.RecordBatch) -> pa.RecordBatch:
        features = broadcast_lexicon.value.features(
            rows["text"], rows["toxic"].to_numpy()
        )
        return pa.record_batch(
            {
                "order": rows["order"],
                "toxic": rows["toxic"],
                "features": matrix_to_list_array(features),
            }
        )

    schema = "order long, toxic long, features array<float>"
    featurized = map_text_batches(
        examples.withColumn("order", F.xxhash64("text")),
        extract_features,
        schema,
        _SLICE_BYTES,
    )
    table = featurized.toArrow().sort_by("order")
    features = list_array_to_matrix(table["features"], len(FEATURES))
    return ToxicityModel(
        broadcast_lexicon.value,
        *_fit_calibrated(features, table["toxic"].to_numpy(), boosting),
    )
