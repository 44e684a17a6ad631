"""Small test corpora and reference implementations. All texts are synthetic, including the malformed ones."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterable
from random import Random

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """block class_id copies count draw features fingerprint found group held_out id label length matches
    n_links n_tokens node offset order path piece quality row row_hash score sequence_id shard size start toxic
    trusted""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "a",
    "12 + 34 = 46 !!!",
    "\0 nul \x1c\x85\xa0 　 spaces﻿",
    "ÀÉÎ İstanbul ǅ ß ﬁ é \U0001f600\U0001f600",
    "漢字とひらがな、空白なし。",
    "<s> </s> <unk> <0x0A> <|endoftext|> x<|endoftext|>'s ▁mark ▁▁ it's we'll",
    "x" * 30_000,
    "word after word, " * 30_000,
]


def words(rng: Random, count: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy of `original` with up to `num_edits` random insertions, deletions and substitutions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return edited


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    key: str = "doc_id",
) -> DataFrame:
    """Create a multi-partition `(doc_id, text)` DataFrame with extra columns that collide with internal names."""
    schema = pa.schema([(key, pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """The odd texts under their positions as ids, then a repeated row and a row without an id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *[(-7, "the same row twice")] * 2,
        (None, "a row without an id"),
    ]


def table(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_reference_encoder(name: str) -> Callable[[str], list[int]]:
    """Return an encode function backed by the tokenizer's native library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def compute_components_and_degrees(
    ids: list[int], edges: list[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return `(id, minimum id in its connected component, degree)` for each node, sorted by id."""
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return [
        (node_id, component_ids[node_id], len(neighbours[node_id]))
        for node_id in sorted(ids)
    ]
