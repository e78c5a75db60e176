"""Corpus preparation stages. Each takes (spark, docs, data_dir) and returns a documents DataFrame.

Retained rows pass through unchanged, including extra columns, and empty input produces empty
output. The quality filter drops null and blank texts. If they do reach later stages, exact
deduplication keeps one empty text and the remaining stages keep them all. Both deduplication stages
keep one row among duplicates or ties, and prefer non-null ids. Texts are never truncated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm import decontamination, exact_dedup, jaccard_join, sentence_pieces
from tallywatch.llm.columns import unpack_columns, pack_columns
from tallywatch.llm.quality import fit_quality_model

MIN_QUALITY = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a classifier with the documents labelled as good as positives, and score ``text``."""
    return fit_quality_model(docs, labels.filter("quality = 1")).score(F.col("text"))


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that score below ``MIN_QUALITY``, including those with null or blank text."""
    score = quality_score(docs, read_corpus_table(spark, data_dir, "labels"))
    return unpack_columns(
        pack_columns(docs, score=score).filter(F.col("score") >= MIN_QUALITY)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. ``n_tokens`` is 0 for null text."""
    encoded_df = pack_columns(
        docs, ids=sentence_pieces.encode("text", sentence_pieces.read_model())
    )
    n_tokens = F.coalesce(F.array_size("ids"), F.lit(0)).cast("long")
    return unpack_columns(encoded_df, {"token_ids": F.col("ids"), "n_tokens": n_tokens})
