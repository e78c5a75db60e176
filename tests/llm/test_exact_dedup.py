"""Test exact deduplication and its Misra-Gries heavy-hitter summary."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tallywatch.llm import jobs
from tallywatch.llm.exact_dedup import (
    drop_exact_duplicates,
    report_exact_duplicates,
    misra_gries,
)
from tallywatch.llm.jobs_sql import EXACT_DEDUP_SQL
from tests.llm.brute_force import sha256, encode_utf8
from tests.llm.corpora import collect, create_df, build_edge_case_documents, sort_rows

HOT_KEY_ROWS = [(100 + i, "Hot Text" if i % 2 else "hot text") for i in range(30)]
ROWS = build_edge_case_documents() + HOT_KEY_ROWS + HOT_KEY_ROWS[-1:] * 3


def build_expected_report(rows):
    ids_by_digest = {}
    for doc_id, text in rows:
        ids_by_digest.setdefault(sha256(encode_utf8(text).lower()), []).append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (member_id, ids[0], len(ids), rank == 0, digest)
            for rank, member_id in enumerate(ids)
        )


def test_job_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result_df = jobs.exact_dedup(spark, sample_dir)
    assert result_df.columns == conn.sql(EXACT_DEDUP_SQL).columns
    assert sorted(result_df.collect()) == sorted(conn.sql(EXACT_DEDUP_SQL).fetchall())


@pytest.mark.parametrize("counters", [1, 1000])
def test_report_is_independent_of_heavy_hitter_detection(spark, counters):
    report_df = report_exact_duplicates(create_df(spark, ROWS), counters=counters)
    assert sort_rows(map(tuple, report_df.collect())) == sort_rows(
        build_expected_report(ROWS)
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    expected = [
        (doc_id,) for doc_id, _, _, is_kept, _ in build_expected_report(ROWS) if is_kept
    ]
    deduped_df = drop_exact_duplicates(create_df(spark, ROWS), counters=2)
    assert collect(deduped_df, "doc_id") == sort_rows(expected)


def test_misra_gries_is_bounded_and_finds_all_heavy_hitters(spark):
    key_col = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") < 1000, -2)
        .otherwise(F.col("id") % 999)
    )
    df = spark.range(6000, numPartitions=40).select(key_col.alias("key"))
    counts = Counter(row.key for row in df.collect())
    estimates = dict(misra_gries(df, "key", counters=9).collect())
    assert {-1, -2} <= estimates.keys() and len(estimates) <= 9
    assert all(
        0 <= counts[key] - estimate <= 6000 / 10 for key, estimate in estimates.items()
    )


def test_empty_input_returns_empty_report(spark):
    assert report_exact_duplicates(create_df(spark, [])).collect() == []
