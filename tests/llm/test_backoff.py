import re
import zlib
from collections import Counter
from math import log10
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import rows
from tests.llm.corpus import documents, build_edge_case_rows, table, words
from tests.work import counted_work
from tillbook.llm import queries
from tillbook.llm.backoff import Smoothing, score_texts, train_and_score, train_model
from tillbook.sources.scratch import materialize, scratch_scope

BEGIN, END = "begin mark", "end mark"


def tokens(text: str | None) -> list[str]:
    return [
        BEGIN,
        *re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode()),
        END,
    ]


class ReferenceBackoffModel:
    """Dictionary-based reference model that follows the recursive definition of the smoothing."""

    def __init__(self, texts: list[str | None], smoothing: Smoothing):
        self.smoothing = smoothing
        self.counts = Counter()
        self.claimed = Counter()
        for doc_tokens in map(tokens, texts):
            for length in range(1, smoothing.order + 1):
                self.counts.update(
                    zip(*(doc_tokens[offset:] for offset in range(length)))
                )
        self.denominator = 1 + sum(
            n + 1
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != (BEGIN,)
        )
        for ngram in self.counts:
            self.claimed[ngram[:-1]] += self.kept(ngram)

    def kept(self, ngram: tuple) -> float:
        return (
            self.counts[ngram] - self.smoothing.discount
            if self.counts[ngram] >= self.smoothing.min_count
            else 0
        )

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.denominator
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.chance(ngram[1:])
        return (
            (
                self.kept(ngram)
                + (context_count - self.claimed[ngram[:-1]]) * backoff_prob
            )
            / context_count
            if context_count
            else backoff_prob
        )

    def figures(self, text: str | None) -> tuple:
        doc_tokens = tokens(text)
        ngrams = Counter(
            tuple(doc_tokens[max(end - self.smoothing.order, 0) : end])
            for end in range(2, len(doc_tokens) + 1)
        )
        n_known = sum(n for ngram, n in ngrams.items() if self.counts[ngram[-1:]])
        scores = [
            sum(n * log10(self.chance(ngram[start:])) for ngram, n in ngrams.items())
            for start in (-1, 0)
        ]
        return (
            len(doc_tokens) - 1,
            n_known,
            *(pytest.approx(score, rel=1e-9) for score in scores),
        )


@pytest.mark.parametrize(
    "smoothing",
    [
        Smoothing(),
        Smoothing(min_count=3),
        Smoothing(order=4, min_count=1),
        Smoothing(order=1),
    ],
)
def test_automaton_scores_match_reference_model(spark, smoothing):
    rng = Random(9)
    synthetic_rows = [
        (100 + i, " ".join(words(rng, rng.randrange(60), 12))) for i in range(400)
    ]
    train_rows = [*build_edge_case_rows()[:7], *synthetic_rows[:150]]
    eval_rows = [
        *build_edge_case_rows(),
        *synthetic_rows,
        (999, " ".join(words(rng, 30_000, 14)).upper()),
    ]
    model = train_model(documents(spark, train_rows), smoothing, block_bytes=3_000)
    reference = ReferenceBackoffModel([text for _, text in train_rows], smoothing)
    expected = [
        (doc_id, *reference.figures(text))
        for doc_id, text in rows(documents(spark, eval_rows), "doc_id", "text")
    ]
    assert (
        rows(score_texts(documents(spark, eval_rows), model, block_bytes=40_000))
        == expected
    )


@pytest.mark.parametrize(
    "smoothing", [Smoothing(), Smoothing(order=4, min_count=3), Smoothing(order=1)]
)
def test_train_and_score_matches_reference_model(spark, smoothing):
    rng = Random(11)
    synthetic_rows = [
        (100 + i, " ".join(words(rng, rng.randrange(60), 12))) for i in range(400)
    ]
    docs = documents(
        spark,
        [
            *build_edge_case_rows(),
            *synthetic_rows,
            (999, " ".join(words(rng, 30_000, 14)).upper()),
        ],
    )
    is_train = F.col("doc_id") < 250
    train_texts = [text for (text,) in rows(docs.where(is_train), "text")]
    reference = ReferenceBackoffModel(train_texts, smoothing)
    train_tokens = sum(len(tokens(text)) - 1 for text in train_texts)
    expected = [
        (doc_id, *reference.figures(text), train_tokens)
        for doc_id, text in rows(docs, "doc_id", "text")
    ]
    assert (
        rows(train_and_score(docs, is_train, smoothing, block_bytes=20_000)) == expected
    )


def test_train_and_score_handles_empty_training_set(spark):
    assert rows(
        train_and_score(documents(spark, [(1, "two words")]), F.lit(False))
    ) == [(1, 3, 0, 0.0, 0.0, 0)]
    assert rows(train_and_score(documents(spark, []), F.lit(True))) == []


@pytest.mark.parametrize("adaptive", [True, False])
def test_train_and_score_shuffles_texts_once(spark, settings, adaptive):
    docs = materialize(
        documents(spark, [(i, f"w{i % 7} w{i % 11}") for i in range(2_000)])
    )
    with settings({"spark.sql.adaptive.enabled": adaptive}), counted_work(
        spark
    ) as metrics:
        assert len(rows(train_and_score(docs, F.col("doc_id") % 2 == 0))) == 2_000
    assert 2_000 < metrics.rows_shuffled < 2_100


def test_train_and_score_includes_null_ids_null_texts_and_duplicates(spark):
    input_rows = [
        (None, "a b c"),
        (None, None),
        (1, None),
        (2, ""),
        (3, "a b d"),
        (3, "a b d"),
        (3, "b a"),
        (4, "c a b"),
    ]
    docs = documents(spark, input_rows)
    train_texts = [text for doc_id, text in input_rows if doc_id != 4]
    reference = ReferenceBackoffModel(train_texts, Smoothing())
    train_tokens = sum(len(tokens(text)) - 1 for text in train_texts)
    expected = [
        (doc_id, *reference.figures(text), train_tokens) for doc_id, text in input_rows
    ]
    scores = rows(train_and_score(docs, ~F.col("doc_id").eqNullSafe(4), block_bytes=20))
    assert scores == sorted(expected, key=lambda row: (row[0] or 0, row[1]))


def test_text_checkpoint_is_deleted_on_scratch_scope_exit(spark):
    with scratch_scope():
        assert rows(
            train_and_score(documents(spark, [(1, "two words")]), F.lit(True)),
            "n_tokens",
        ) == [(3,)]
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        text_checkpoint = max(
            checkpoint_dir.iterdir(),
            key=lambda path: int(path.name.removeprefix("rdd-")),
        )
    assert not text_checkpoint.exists() and checkpoint_dir.exists()


def test_rare_ngrams_contribute_to_scores(spark, tmp_path):
    train_rows = [(2, "a b c"), (3, "d e f"), (4, "d e f")]
    documents(spark, train_rows).write.parquet(f"{tmp_path}/documents.parquet")
    # 12 tokens of 7 types (plus unknown) give an add-one denominator of 20. Every word has a single successor.
    expected = []
    for doc_id, count in [(2, 1), (3, 2), (4, 2)]:
        word_prob, end_prob, backoff_weight = (count + 1) / 20, 4 / 20, 0.75 / count
        first_prob = (count - 0.75) / 3 + 2 * 0.75 / 3 * word_prob
        remaining_probs = [
            1 - backoff_weight**2 * (1 - unigram_prob)
            for unigram_prob in (word_prob, word_prob, end_prob)
        ]
        expected.append(
            (
                doc_id,
                False,
                pytest.approx(sum(map(log10, [first_prob, *remaining_probs]))),
            )
        )
    assert (
        rows(
            queries.language_model_scores(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "score",
        )
        == expected
    )


@pytest.mark.parametrize("smoothing", [Smoothing(), Smoothing(min_count=3)])
def test_conditional_probabilities_sum_to_one(smoothing):
    rng = Random(10)
    reference = ReferenceBackoffModel(
        [" ".join(words(rng, 30, 6)) for _ in range(30)], smoothing
    )
    vocabulary = [*(f"w{i}" for i in range(6)), END, "unknown"]
    for context in [(BEGIN,), ("w1", "w2"), ("unknown", "w3"), ("w0", "unknown")]:
        assert sum(
            reference.chance((*context, token)) for token in vocabulary
        ) == pytest.approx(1)


def test_score_texts_shuffles_texts_once(spark, supplied, capsys):
    docs = queries.read_table(spark, supplied, "documents")
    score_texts(docs, train_model(docs, Smoothing(order=1))).explain()
    plan = capsys.readouterr().out
    assert (plan.count("- Exchange "), plan.count("ReusedExchange")) == (4, 1)


def test_score_texts_handles_empty_tables(spark):
    model = train_model(documents(spark, []))
    assert rows(score_texts(documents(spark, [(1, "two words")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert rows(score_texts(documents(spark, []), model)) == []


def test_held_out_scores_match_reference_and_beat_unigram_baseline(spark, supplied):
    docs = pd.read_parquet(f"{supplied}/documents.parquet")
    scores = table(queries.language_model_scores(spark, supplied)).merge(docs)
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out]
    reference = ReferenceBackoffModel(list(scores.text[~scores.held_out]), Smoothing())
    actual = held_out[["n_tokens", "n_known", "base_score", "score"]].itertuples(
        index=False, name=None
    )
    assert list(actual) == [reference.figures(text) for text in held_out.text]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert held_out.score.sum() > 0.97 * held_out.base_score.sum()
