"""Quality, language and toxicity on held-out documents and odd rows. The abusive texts are made up for the tests."""

import zlib
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.frames import rows
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    table,
    with_conflicting_columns,
    words,
)
from tillbook.llm import queries, toxicity
from tillbook.llm.language import calibrate, fit_language_model, train
from tillbook.llm.quality import estimate_prior, fit_quality_model
from tillbook.llm.sampling import in_fold
from tillbook.llm.toxicity import Lexicon, fit_toxicity


def get_held_out_rows(
    scores_df, data_dir: str, label_table: str, num_folds: int, fold: int
) -> pd.DataFrame:
    scored = table(scores_df)
    assert len(scored) == 1000 and scored.score.between(0, 1).all()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in scored.doc_id
    ]
    return scored[scored.held_out].merge(
        pd.read_parquet(f"{data_dir}/{label_table}.parquet")
    )


@pytest.fixture(scope="module")
def with_odd_rows(spark, supplied):
    """Return the supplied documents with `doc_id >= 100`, unioned with the edge-case rows."""
    docs = with_conflicting_columns(
        queries.read_table(spark, supplied, "documents")
    ).where("doc_id >= 100")
    return docs.unionByName(
        documents(spark, build_edge_case_rows()), allowMissingColumns=True
    )


@pytest.fixture(scope="module")
def odd_labels(spark, supplied):
    labels = queries.read_table(spark, supplied, "labels").where("doc_id >= 100")
    edge_case_labels = spark.sql(
        "VALUES (NULL, 1, 1), (101L, NULL, NULL), (-1L, 1, 1), (0L, 0, 0)"
    )
    return with_conflicting_columns(labels.union(labels).union(edge_case_labels))


def test_quality_model_learns_without_negative_examples(spark, supplied):
    held_out = get_held_out_rows(
        queries.quality_scores(spark, supplied), supplied, "labels", 4, 2
    )
    acceptance_rate = held_out.groupby("quality").predicted.mean()
    assert acceptance_rate[1] >= 0.99 and acceptance_rate[0] <= 0.1


def test_quality_model_treats_trusted_documents_as_positive_class(spark, supplied):
    docs, labels = (
        queries.read_table(spark, supplied, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("quality = 0"))
    scored = table(
        docs.join(labels, "doc_id").select("quality", model.score().alias("score"))
    )
    acceptance_rate = (scored.score >= 0.5).groupby(scored.quality).mean()
    assert (
        model.prior < 0.3 and acceptance_rate[0] >= 0.7 and acceptance_rate[1] <= 0.01
    )


def test_class_prior_is_estimated_from_positive_only_tail():
    positive_counts = np.array([0, 0, 1000, 3000, 6000])
    negative_counts = np.array([7000, 2000, 1000, 0, 0])
    assert estimate_prior(
        positive_counts, 6 * positive_counts + 4 * negative_counts
    ) == pytest.approx(0.6)


def test_quality_model_ignores_held_out_labels_and_scores_edge_cases(
    spark, with_odd_rows, odd_labels
):
    model = queries.train_quality_model(with_odd_rows, odd_labels)
    flipped = odd_labels.withColumn(
        "quality",
        F.when(in_fold(4, 2), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    assert list(
        queries.train_quality_model(with_odd_rows.repartition(5), flipped).weights
    ) == list(model.weights)
    assert model.prior == pytest.approx(0.86, abs=0.08)
    scores = dict(
        rows(documents(spark, build_edge_case_rows()).select("doc_id", model.score()))
    )
    assert [scores[blank_id] for blank_id in (0, 1, 2)] == [0, 0, 0] and scores[
        10
    ] < 0.7 <= scores[-7]
    assert all(0 <= score <= 1 for score in scores.values())


def test_identifies_languages_and_keeps_clean_documents(spark, supplied):
    held_out = get_held_out_rows(
        queries.languages(spark, supplied), supplied, "documents", 4, 2
    )
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert accuracy >= 0.99 and held_out.rejected.mean() <= 0.01
    assert held_out.score.mean() == pytest.approx(accuracy, abs=0.02)


def test_rejects_texts_with_no_letters_or_unknown_script(spark, with_odd_rows):
    model = fit_language_model(with_odd_rows)
    german = with_odd_rows.where("lang = 'de' AND length(text) > 3000").first().text
    english = with_odd_rows.where("lang = 'en' AND length(text) > 3000").first().text
    input_rows = [
        *build_edge_case_rows(),
        (20, "Это предложение написано по-русски"),
        (21, english + german * 200),
    ]
    predictions = dict(
        documents(spark, input_rows).select("doc_id", model.identify()).collect()
    )
    assert {
        doc_id
        for doc_id, prediction in predictions.items()
        if prediction == ("und", 0, True)
    } == {0, 1, 2, 4}
    assert all(
        predictions[doc_id].language in model.languages and predictions[doc_id].rejected
        for doc_id in (7, 20)
    )
    assert predictions[21].language == "de" and not predictions[21].rejected


def test_distinguishes_thirty_similar_languages():
    rng = Random(14)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    languages = {f"l{i}": rng.sample(syllables, 25) for i in range(30)}

    def generate_passages(count: int) -> tuple[pa.Array, np.ndarray]:
        passages = (
            [rng.choices(lang_syllables, k=3) for _ in range(18)]
            for lang_syllables in list(languages.values()) * count
        )
        return pa.array(
            [" ".join(map("".join, passage)) for passage in passages]
        ), np.tile(np.arange(30), count)

    model, (texts, labels) = train(
        *generate_passages(100), list(languages), steps=150
    ), generate_passages(10)
    assert (model.evidence(texts)[0].argmax(axis=1) == labels).mean() >= 0.98


def test_calibration_raises_rejection_threshold_to_meet_target_precision():
    rng = np.random.default_rng(11)
    model = train(pa.array(["a"]), np.zeros(1, int), ["x", "y"], steps=0)
    margins = rng.normal(0, 6, 5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(-margins))).astype(int)
    calibrated = calibrate(
        model,
        np.column_stack([0 * margins, 3 * margins]),
        np.ones(5000),
        labels,
        precision=0.98,
    )
    assert calibrated.output[0, 0] == pytest.approx(1 / 3, rel=0.15)
    accepted = (
        1 / (1 + np.exp(-3 * calibrated.output[0, 0] * np.abs(margins)))
        >= calibrated.min_score
    )
    assert (
        0.5 < accepted.mean() < 0.9
        and ((margins > 0) == labels)[accepted].mean() >= 0.97
    )


def test_detects_toxic_documents_in_every_language(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = table(queries.toxicity_scores(spark, data_dir)).merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{data_dir}/documents.parquet")
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert held_out[held_out.toxic == 1].groupby("lang").predicted.mean().min() >= 0.5
    assert (held_out.predicted == held_out.toxic).mean() >= 0.98
    assert ((held_out.score - held_out.toxic) ** 2).mean() <= 0.02


def test_toxicity_features_capture_obfuscation_and_second_person_proximity():
    lexicon = Lexicon(
        pa.array([], pa.string()), np.zeros(0), np.zeros(0), 0.1, toxicity.INSULTS
    )
    texts = ["YOU 1d10t!!", "what an i.d.i.o.t", "thank you", "idiot"]
    features = pd.DataFrame(
        lexicon.features(pa.array(texts)), columns=toxicity.FEATURES
    )
    assert list(features.insult_hits) == [1, 1, 0, 1] and list(
        features.obfuscated_abuse
    ) == [1, 1, 0, 0]
    assert list(features.second_person_nearness) == [1, 0, 0, 0]
    assert (
        list(features.capitals > 0)
        == list(features.emphasis > 0)
        == [True, False, False, False]
    )


def test_toxicity_model_learns_new_term_and_detects_it_anywhere_in_text(spark):
    rng = Random(12)
    texts = [
        " ".join(words(rng, rng.randint(5, 300)) + ["grobnik"] * (doc_id % 5 == 0))
        for doc_id in range(100, 400)
    ]
    labels = spark.range(-10, 400).selectExpr(
        "id AS doc_id", "int(id >= 100 AND id % 5 = 0) AS toxic"
    )
    model = fit_toxicity(
        documents(spark, [*build_edge_case_rows(), *enumerate(texts, 100)]), labels
    )
    filler = " ".join(words(rng, 250))
    eval_docs = documents(
        spark, [*build_edge_case_rows(), (20, filler), (21, f"{filler} Gr0bnik!")]
    )
    scores = dict(rows(eval_docs.select("doc_id", model.score())))
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {21}
    assert [scores[blank_id] for blank_id in (0, 1, 2)] == [0, 0, 0]


def test_toxicity_model_handles_null_and_duplicate_labels(with_odd_rows, odd_labels):
    scores = fit_toxicity(with_odd_rows, odd_labels).predict(
        pa.array(["you stupid, pathetic idiot", "a fine day"])
    )
    assert scores[1] < 0.5 <= scores[0]


def test_models_trained_on_empty_tables_accept_non_blank_text(spark):
    empty_docs = documents(spark, []).withColumn("lang", F.lit("en"))
    empty_labels = spark.range(0).selectExpr("id AS doc_id", "1 AS toxic")
    predictions = documents(spark, [(1, "some text")]).select(
        fit_quality_model(empty_docs, empty_labels).score(),
        fit_toxicity(empty_docs, empty_labels).score(),
        fit_language_model(empty_docs).identify(),
    )
    quality_score, toxicity_score, language = predictions.first()
    assert (
        quality_score > 0.99
        and toxicity_score < 0.01
        and tuple(language) == ("und", 0, False)
    )
