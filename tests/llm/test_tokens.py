"""The shortcut against the tokenizers' own libraries. The garbled texts are made up for the tests."""

from collections import Counter
from random import Random

import pandas as pd
import pyarrow as pa
import pytest

from tests.frames import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_encoder,
    build_edge_case_rows,
)
from tillbook.llm import queries, tokens
from tillbook.llm.tokens import ShortcutTokenizer, count_tokens, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,'<|>-1é▁\xa0\x85 \x1c\xadЖ漢ǅ\U0001f600",
    " the",
    "ing",
    "'s",
    "'ll",
    "<|endoftext|>",
    " " * 17,
]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_token_ids_match_reference_with_and_without_caching(spark, monkeypatch, name):
    rng = Random(1)
    encode = load_reference_encoder(name)
    tokenizer = ShortcutTokenizer.from_file(spark, get_tokenizer_path(name))
    for cache_bytes in (0, 2**30, 2**30):
        monkeypatch.setattr(tokens, "_MEMO_BYTES", cache_bytes)
        texts = EDGE_CASE_TEXTS[1:-2] + [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(4000)
        ]
        tokenized, expected = tokenizer.tokenize(pa.array(texts)), [
            encode(text) for text in texts
        ]
        assert list(tokenized.counts()) == [len(ids) for ids in expected]
        assert list(tokenized.ids()) == [token for ids in expected for token in ids]


def test_whole_tokens_contain_only_single_token_strings(spark):
    name = "byte_bpe_50k.json"
    tokenizer = ShortcutTokenizer.from_file(spark, get_tokenizer_path(name))
    encode = load_reference_encoder(name)
    assert len(tokenizer.whole_tokens) > 45_000 and all(
        len(encode(text)) == 1 for text in tokenizer.whole_tokens
    )
    assert list(
        tokenizer.tokenize(pa.array(["The cat sat.", "The qzxjv"])).whole_counts()
    ) == [4, 1]


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark):
    name = queries.COUNTING_TOKENIZER
    tokenizer = ShortcutTokenizer.from_file(spark, get_tokenizer_path(name))
    encode = load_reference_encoder(name)
    actual = rows(
        count_tokens(documents(spark, build_edge_case_rows()), tokenizer),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in build_edge_case_rows()
    ]
    assert Counter(actual) == Counter(expected)
    assert rows(count_tokens(documents(spark, []), tokenizer)) == []
    assert rows(count_tokens(documents(spark, [(1, None)]), tokenizer)) == [
        (1, 0, 0, 0)
    ]


def test_token_counts_match_reference_on_supplied_documents(spark, supplied):
    docs = pd.read_parquet(f"{supplied}/documents.parquet")
    encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    expected_counts = [
        (doc_id, len(encode(text))) for doc_id, text in zip(docs.doc_id, docs.text)
    ]
    actual = rows(
        queries.token_counts(spark, supplied), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == sorted(
        (doc_id, n_tokens, n_tokens > 4096) for doc_id, n_tokens in expected_counts
    )
