"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and pack documents into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is a data directory as described in `tillbook.llm.queries`.
Filter stages preserve all input columns regardless of their names, and empty input produces empty output. Texts are
never truncated.

When run as a script, it takes a data directory and a new output directory for the packed chunks.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import queries
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.session import build_session
from tillbook.sources.scratch import leaving_one_table, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a quality score at or above the threshold. Null and blank texts are dropped."""
    model = queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score() >= queries.MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows rejected by the language identifier, including texts with no letters. A null `lang` is allowed."""
    return docs.filter(~queries.train_language_model(docs).identify()["rejected"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the lowest id. Blank texts and null ids are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null or empty text becomes a single EOS token."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = leaving_one_table(stage)(spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument("source", help="the data folder")
    parser.add_argument("out", help="the Parquet folder to create")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.source).write.parquet(args.out)
