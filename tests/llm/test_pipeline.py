"""The junk, copies and leaks that are planted here are made up for the tests."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.frames import rows
from tests.llm.corpus import documents, build_edge_case_rows, with_conflicting_columns
from tillbook.llm.__main__ import main
from tillbook.llm.queries import read_table
from tillbook.sources.scratch import materialize

FILTERS = corpus_pipeline.STAGES[:-1]
INPUTS = ("documents", "labels", "benchmark")


def test_each_stage_drops_its_injected_rows_and_clean_documents_are_packed(
    spark, supplied
):
    source_docs, labels, benchmark = (
        pd.read_parquet(f"{supplied}/{name}.parquet") for name in INPUTS
    )
    high_quality_docs = source_docs.merge(labels).query("quality == 1")
    clean_docs = high_quality_docs[
        [
            not any(item in text for item in benchmark.text)
            for text in high_quality_docs.text
        ]
    ]
    text_to_duplicate, text_to_contaminate = clean_docs.query(
        "lang == 'en' and n_chars > 3000"
    ).text[:2]
    injected_by_stage = {
        "quality": [(5000, "BUY!! NOW!! " * 200), (5001, None)],
        "language": [
            (
                5002,
                "Мы шли по реке и видели, как над водой поднимался туман, а в лесу пели птицы.",
            )
        ],
        "near_duplicates": [
            (5003, text_to_duplicate),
            (5004, f"Reposted. {text_to_duplicate}"),
        ],
        "decontamination": [
            (
                5005,
                f"{text_to_contaminate[:900]} {benchmark.text[0].replace(' ', ' new ', 1)}",
            )
        ],
    }
    injected_docs = documents(
        spark, [row for stage_rows in injected_by_stage.values() for row in stage_rows]
    )
    docs = with_conflicting_columns(
        read_table(spark, supplied, "documents")
    ).unionByName(injected_docs, allowMissingColumns=True)

    for name, stage in FILTERS:
        filtered_docs = materialize(stage(spark, docs, supplied))
        dropped_ids = set(dict(rows(docs, "doc_id", "lang"))) - set(
            dict(rows(filtered_docs, "doc_id", "lang"))
        )
        assert filtered_docs.dtypes == docs.dtypes
        assert {doc_id for doc_id in dropped_ids if doc_id >= 5000} == set(
            dict(injected_by_stage[name])
        )
        assert (
            name == "near_duplicates" or len(dropped_ids & set(clean_docs.doc_id)) <= 1
        )
        docs = filtered_docs
    assert (
        docs.select("text").distinct().count() == docs.count() > 0.7 * len(source_docs)
    )
    chunks = corpus_pipeline.pack_sequences(spark, docs, supplied)
    assert rows(chunks.where("piece = 0"), "doc_id") == rows(docs, "doc_id")


@pytest.mark.parametrize(("name", "stage"), FILTERS)
def test_filter_returns_non_empty_subset_of_edge_case_rows(
    spark, supplied, name, stage
):
    docs = documents(spark, build_edge_case_rows()).withColumn(
        "lang", F.expr("if(doc_id % 2 = 0, 'en', NULL)")
    )
    assert set() < set(rows(stage(spark, docs, supplied))) <= set(rows(docs))


def test_pipeline_handles_empty_inputs(spark, supplied, tmp_path):
    for name in INPUTS:
        read_table(spark, supplied, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_writes_contamination_results(spark, supplied, tmp_path):
    main(["contamination", supplied, f"{tmp_path}/out"])
    result = pd.read_parquet(f"{tmp_path}/out").merge(
        pd.read_parquet(f"{supplied}/documents.parquet")
    )
    benchmark_items = pd.read_parquet(f"{supplied}/benchmark.parquet").text.str.upper()
    assert list(result.contaminated) == [
        any(item in text.upper() for item in benchmark_items) for text in result.text
    ]
