"""Test the query plan and data skew properties that let the corpus operators scale."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallywatch.llm import jobs, repeats, stages
from tallywatch.llm.blocks import BLOCK_BITS, assign_addresses
from tallywatch.llm.substring_dedup import remove_repeated_windows
from tallywatch.sources import scratch
from tests.llm.corpora import create_df
from tests.support.comparing import get_physical_plan


def test_exact_dedup_and_decontamination_avoid_python_udfs_and_cross_joins(
    spark, small_dir, monkeypatch
):
    written_dfs = []
    original_write = scratch.write_parquet

    def spy_write(df, *args):
        written_dfs.append(df)
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "write_parquet", spy_write)
    docs_df = stages.read_corpus_table(spark, small_dir, "documents")
    result_dfs = [
        jobs.exact_dedup(spark, small_dir),
        jobs.benchmark_contamination(spark, small_dir),
        stages.drop_copies(spark, docs_df, small_dir),
    ]
    for df in written_dfs + result_dfs:
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
        )


def test_substring_dedup_shuffles_text_column_once(spark, configure):
    deduped_df = remove_repeated_windows(create_df(spark, [(1, "a b")]))
    configure("spark.sql.adaptive.enabled", "false")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\btext#",
                get_physical_plan(deduped_df.select("*")),
            )
        )
        == 1
    )


def test_duplicate_texts_are_split_across_size_bounded_blocks(spark):
    duplicates_df = spark.range(200, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    block_sizes = (
        assign_addresses(duplicates_df).rows.groupBy("block").sum("n_bytes").collect()
    )
    assert (
        len(block_sizes) == 5
        and max(size for _, size in block_sizes) <= 2**BLOCK_BITS + 100_000
    )


def test_hot_window_is_distributed_across_buckets():
    hot_windows = repeats.windows(np.full((1000, 2), 7, np.uint64), np.arange(1000))
    packed = pa.concat_tables(
        repeats.pack_by_digest(block, hot_windows, 50) for block in range(200)
    )
    bucket_sizes = np.bincount(
        packed["bucket"], [len(payload) for payload in packed["records"].to_pylist()]
    )
    assert bucket_sizes.max() < 0.1 * bucket_sizes.sum()
