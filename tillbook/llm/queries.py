"""Built-in corpus queries, each taking a Spark session and a data directory.

The directory contains the Parquet tables `documents (doc_id, text, lang, ...)`, `labels (doc_id, quality, toxic)`,
`benchmark (item_id, text)`, `embeddings (vec_id, embedding, label)` and `pages (page_id, url, html)`. Each model
excludes one fold of the documents from training, and its query flags that fold as `held_out` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.backoff import train_and_score
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.embeddings import link_vectors
from tillbook.llm.extraction import fit_extractor
from tillbook.llm.jaccard import similarity_join
from tillbook.llm.language import LanguageModel, fit_language_model
from tillbook.llm.packing import chunk_documents, pack_chunks
from tillbook.llm.quality import QualityModel, fit_quality_model
from tillbook.llm.sampling import in_fold
from tillbook.llm.tokens import ShortcutTokenizer, count_tokens, get_tokenizer_path
from tillbook.llm.toxicity import fit_toxicity

# (number of folds, held-out fold) for each model.
QUALITY_FOLD = (4, 2)
LANGUAGE_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)
NGRAM_FOLD = (7, 2)
MIN_QUALITY, MIN_TOXICITY = 0.7, 0.5
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out_column(fold: tuple[int, int]) -> Column:
    return in_fold(*fold).alias("held_out")


def _classify_documents(
    docs: DataFrame, fold: tuple[int, int], score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", _held_out_column(fold), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier on the training folds, using only positive labels."""
    return fit_quality_model(
        docs.filter(~in_fold(*QUALITY_FOLD)), labels.filter("quality = 1")
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identifier on the training folds."""
    return fit_language_model(docs.filter(~in_fold(*LANGUAGE_FOLD)))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Chunk `docs` and assign each chunk a position in a sequence of `SEQUENCE_LENGTH` tokens."""
    tokenizer = ShortcutTokenizer.from_file(
        docs.sparkSession, get_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_chunks(
        chunk_documents(docs, tokenizer, SEQUENCE_LENGTH, END_ID), SEQUENCE_LENGTH
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets `MIN_QUALITY`."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return _classify_documents(docs, QUALITY_FOLD, model.score(), MIN_QUALITY)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether the identifier rejects the text."""
    docs = read_table(spark, data_dir, "documents")
    predictions = docs.select(
        "doc_id",
        _held_out_column(LANGUAGE_FOLD),
        train_language_model(docs).identify().alias("found"),
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.language AS lang_pred",
        "found.score",
        "found.rejected",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds `TOKEN_LIMIT`."""
    tokenizer = ShortcutTokenizer.from_file(
        spark, get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_whole_tokens",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is classified as toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    )
    return _classify_documents(docs, TOXICITY_FOLD, model.score(), MIN_TOXICITY)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label and flag one per cluster to keep."""
    return link_vectors(read_table(spark, data_dir, "embeddings")).withColumn(
        "kept", F.expr("vec_id = component_id")
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum edit distance."""
    doc_matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return doc_matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "array_min(matches.distance) AS min_distance",
        "matches",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, and flag one document per cluster to keep."""
    return similarity_join(read_table(spark, data_dir, "documents")).withColumn(
        "kept", F.expr("doc_id = class_id")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, along with its length."""
    pages = read_table(spark, data_dir, "pages")
    extracted = pages.select(
        "page_id", "url", fit_extractor(pages).main_text().alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model fitted on the training folds."""
    docs = read_table(spark, data_dir, "documents")
    return train_and_score(docs, ~in_fold(*NGRAM_FOLD)).select(
        "doc_id",
        _held_out_column(NGRAM_FOLD),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its position in a training sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"))
