"""Language identification with averaged subword embeddings and a linear softmax (Joulin et al., EACL 2017).

Each text is represented by the mean embedding of its words' hashed character n-grams. The model is trained with
SGD on a bounded sample and calibrated on full held-out documents: temperature scaling calibrates the probabilities,
and two thresholds reject texts with low confidence or low subword coverage.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.characters import CharClass, classify_code_points
from tillbook.llm.sampling import draw
from tillbook.llm.tasks import (
    matrix_to_list_array,
    list_array_to_matrix,
    to_struct_array,
    map_text_column,
    sanitize_text,
)
from tillbook.llm.words import (
    between,
    code_points,
    segment_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
)
from tillbook.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_PASSAGE_CHARACTERS = 120
_BATCH_SIZE = 32
_SLICE_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letter code points, with a 0 after each word, and each text's offset into them."""
    points, offsets = code_points(between("", pc.utf8_lower(texts), " "))
    char_classes = classify_code_points(points)
    has_letter = np.repeat(
        segment_sums(char_classes <= CharClass.CAPITAL, offsets, np.int64) > 0,
        np.diff(offsets),
    )
    in_word = (char_classes <= CharClass.MARK) & has_letter
    keep_mask = in_word | np.roll(in_word, 1)
    return (points * in_word)[keep_mask], segment_offsets(
        segment_sums(keep_mask, offsets, np.int64)
    )


def _hash_subwords(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, yield the hash bucket of the n-gram ending at each letter. N-grams never span two words."""
    continues_word = np.roll(letters, 1) != 0
    hashes = np.zeros_like(letters)
    for length in range(1, _MAX_SUBWORD_LENGTH + 1):
        hashes = (
            ((np.roll(hashes, 1) * continues_word) ^ letters) + np.uint32(length << 21)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint32(15)
        yield ((hashes * _HASH_MULTIPLIER) >> np.uint32(32 - _BUCKET_BITS)).astype(
            np.int32
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed subword embeddings.

    A text's logits are its mean row of `embeddings` times `output`. `seen` flags the buckets observed in training.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    min_score: float = 0.5
    min_coverage: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, its subword coverage, and whether it contains a letter.

        Coverage is the fraction of the text's longest subwords that were seen in training.
        """
        letters, offsets = _extract_letters(texts)
        sizes = np.diff(offsets)
        padded = np.pad(letters, (_MAX_SUBWORD_LENGTH, 0))
        sums = np.zeros((len(texts), self.embeddings.shape[1] + 1))
        # Accumulate one window at a time to avoid holding all embeddings of a very long text in memory.
        for start in range(0, len(letters), _SLICE_BYTES):
            window = padded[start : start + _MAX_SUBWORD_LENGTH + _SLICE_BYTES]
            buckets = [
                bucket_ids[_MAX_SUBWORD_LENGTH:]
                for bucket_ids in _hash_subwords(window)
            ]
            vectors = (
                sum(self.embeddings.take(bucket_ids, axis=0) for bucket_ids in buckets)
                / _MAX_SUBWORD_LENGTH
            )
            bounds = np.clip(offsets - start, 0, len(vectors))
            sums += np.column_stack(
                [
                    segment_sums(column, bounds)
                    for column in (*vectors.T, self.seen[buckets[-1]])
                ]
            )
        means = sums / np.maximum(sizes, 1)[:, None]
        return means[:, :-1] @ self.output, means[:, -1], sizes > 0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of in-memory texts. See `identify` for the output format."""
        logits, coverage, has_letter = self.evidence(texts)
        scores = _softmax(logits).max(axis=1) * has_letter
        class_names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            language=class_names.take(
                np.where(has_letter, logits.argmax(axis=1), len(self.languages))
            ),
            score=scores * (self.languages != [UNDETERMINED]),
            rejected=(scores < self.min_score) | (coverage < self.min_coverage),
        )

    def identify(self, text: Column | str = "text") -> Column:
        """Return a `(language, score, rejected)` struct column. Texts are never truncated.

        `language` is the most likely language even if the text is rejected; ties are broken alphabetically. Null
        texts and texts without letters are labelled `und`, score 0 and are rejected.
        """
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        result_type = "language string, score double, rejected boolean"
        return map_text_column(
            lambda texts: model_bc.value.predict(texts), result_type, text, _SLICE_BYTES
        )


def train(
    passages: pa.Array,
    labels: np.ndarray,
    languages: list[str],
    steps: int,
    seed: int = 0,
) -> LanguageModel:
    """Train the model by minimising cross-entropy, running `steps` SGD steps per language.

    Each step uses random spans from a mini-batch of passages so that the model also handles short texts.
    """
    steps *= len(languages)
    letters, offsets = _extract_letters(passages)
    buckets = np.column_stack(list(_hash_subwords(letters)))
    sizes = np.diff(offsets)
    seen = np.bincount(buckets[:, -1], minlength=1 << _BUCKET_BITS) > 0
    rng = np.random.default_rng(seed)
    non_empty_idx = np.flatnonzero(sizes)
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output = rng.normal(0, 1, (_EMBEDDING_DIM, len(languages)))
    for step in range(steps if len(non_empty_idx) else 0):
        batch = rng.choice(non_empty_idx, _BATCH_SIZE)
        lengths = np.minimum(
            sizes[batch], rng.integers(20, _PASSAGE_CHARACTERS, _BATCH_SIZE)
        )
        starts = offsets[batch] + rng.integers(0, sizes[batch] - lengths + 1)
        row_idx = segment_ids(lengths)
        active, col_idx = np.unique(
            buckets[starts[row_idx] + segment_positions(lengths)], return_inverse=True
        )
        counts = np.bincount(
            (row_idx[:, None] * len(active) + col_idx).ravel(),
            minlength=_BATCH_SIZE * len(active),
        )
        frequencies = (
            counts.reshape(_BATCH_SIZE, -1) / (lengths * _MAX_SUBWORD_LENGTH)[:, None]
        )
        means = frequencies @ embeddings[active]
        errors = _softmax(means @ output)
        errors[np.arange(_BATCH_SIZE), labels[batch]] -= 1
        learning_rate = 1 - step / steps
        embeddings[active] -= frequencies.T @ (learning_rate * errors @ output.T)
        output -= learning_rate * 0.1 / _BATCH_SIZE * means.T @ errors
    if len(languages) < _EMBEDDING_DIM:
        # The mean commutes with the linear layer, so applying the layer first leaves fewer columns to average.
        embeddings = (embeddings @ output).astype(np.float32)
        output = np.eye(len(languages))
    return LanguageModel(languages, embeddings, output, seen)


def calibrate(
    model: LanguageModel,
    logits: np.ndarray,
    coverage: np.ndarray,
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Fit the temperature and rejection thresholds on held-out documents.

    The score threshold is the lowest at which the accepted documents reach `precision`, with a floor of 0.5. The
    coverage threshold is half the 1st percentile of `coverage`.
    """
    smoothing = 1 / (len(labels) + 2) ** 1.5
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )
    inverse_temperature = min(
        np.geomspace(0.1, 10, 41),
        key=lambda factor: -(
            targets * np.log(_softmax(logits * factor) + 1e-300)
        ).sum(),
    )
    probs = _softmax(logits * inverse_temperature)
    order = np.argsort(probs.max(axis=1))
    scores = probs.max(axis=1)[order]
    errors = (probs.argmax(axis=1) != labels)[order]
    # Treat errors in the most confident half as label noise, which no threshold can remove.
    max_error_rate = 1 - precision + errors[len(errors) // 2 :].mean()
    first_accepted = np.argmax(
        errors[::-1].cumsum()[::-1]
        <= np.ceil(max_error_rate * np.arange(len(errors), 0, -1))
    )
    return replace(
        model,
        output=model.output * inverse_temperature,
        min_score=max(
            np.nextafter(scores[first_accepted - 1], 1) if first_accepted else 0.0, 0.5
        ),
        min_coverage=float(np.quantile(coverage, 0.01)) / 2,
    )


def _count_docs_by_language(docs: DataFrame) -> dict[str, int]:
    counts = dict(
        sorted(
            docs.filter("lang IS NOT NULL")
            .groupBy("lang")
            .count()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    return counts


def _sample_documents(docs: DataFrame, counts: dict[str, int], size: int) -> DataFrame:
    """Return a stratified sample of about `size` documents as `(label, text, draw, trained)`.

    Every language has at least one document in the training split.
    """
    label = F.array_position(F.lit(list(counts)), F.col("lang")).cast("int") - 1
    fraction = F.lit(
        [min(size / len(counts) / count, 1.0) for count in counts.values()]
    )[label]
    candidates = docs.select(
        label.alias("label"),
        sanitize_text().alias("text"),
        (draw("doc_id") / fraction).alias("draw"),
    )
    sample = materialize(
        candidates.filter(r"draw < 1 AND text RLIKE '\\p{L}'").distinct()
    )
    cutoffs = sample.groupBy("label").agg(
        F.greatest(F.min("draw"), F.lit(0.75)).alias("last_trained")
    )
    return sample.join(F.broadcast(cutoffs), "label").withColumn(
        "trained", F.expr("draw <= last_trained")
    )


def _sample_passages(sample: DataFrame, per_language: int) -> pa.Table:
    """Sample about `per_language` `(label, passage)` rows per language, weighting documents by sqrt(length)."""
    passages = F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{_PASSAGE_CHARACTERS}}}\S{{0,20}}"), 0
    )
    weighted = sample.select("label", "draw", passages.alias("passages")).withColumn(
        "share", F.sqrt(F.size("passages"))
    )
    totals = weighted.groupBy("label").agg(F.sum("share").alias("all_shares"))
    sampled = (
        weighted.join(F.broadcast(totals), "label")
        .select("*", F.posexplode("passages").alias("place", "passage"))
        .filter(
            draw("draw", "place") * F.col("share") * F.col("all_shares") < per_language
        )
    )
    return (
        sampled.select("label", "passage")
        .toArrow()
        .sort_by([("label", "ascending"), ("passage", "ascending")])
    )


def fit_language_model(
    docs: DataFrame,
    sample_docs: int = 6_000,
    sample_passages: int = 12_000,
    steps: int = 150,
    precision: float = 0.98,
) -> LanguageModel:
    """Fit a language identifier on the `(doc_id, text, lang)` rows that have an id, a `lang` and at least one letter.

    Samples about `sample_docs` documents, balanced across languages. Three quarters supply about `sample_passages`
    short training passages, and the rest are held out for calibration. Duplicate rows count once. If no row has a
    `lang`, the model labels every text `und` with score 0 and rejects only texts without letters.
    """
    docs = docs.select("doc_id", "text", "lang").filter("doc_id IS NOT NULL")
    counts = _count_docs_by_language(docs)
    if not counts:
        return train(pa.array([], pa.string()), np.zeros(0, int), [UNDETERMINED], steps)

    sample = _sample_documents(docs, counts, sample_docs)
    passages = _sample_passages(
        sample.filter("trained"), max(sample_passages // len(counts), 1)
    )
    model = train(
        passages["passage"].combine_chunks(),
        passages["label"].to_numpy(),
        list(counts),
        steps,
    )
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        logits, coverage, _ = model_bc.value.evidence(texts)
        return to_struct_array(logits=matrix_to_list_array(logits), coverage=coverage)

    evidence = map_text_column(
        score_batch, "logits array<double>, coverage double", "text", _SLICE_BYTES
    )
    held_out = sample.filter("NOT trained").select(
        "label", "draw", evidence.alias("evidence")
    )
    scored = held_out.select("label", "draw", "evidence.*").toArrow().sort_by("draw")
    if not scored.num_rows:
        return model
    logits = list_array_to_matrix(scored["logits"], len(counts))
    return calibrate(
        model,
        logits,
        scored["coverage"].to_numpy(),
        scored["label"].to_numpy(),
        precision,
    )
