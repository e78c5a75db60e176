"""Turn raw documents into a tokenized training corpus.

Cheap filters run first so that the expensive ones process fewer documents. Each stage's output is
checkpointed to Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywatch.llm import stages
from tallywatch.llm.storage import store_result

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("exact_dedup", stages.drop_copies),
    ("ngram_jaccard_join", stages.drop_near_copies),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("sentencepiece_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = stages.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_result(partial(stage, spark, docs, sf_dir), name)
    return docs
