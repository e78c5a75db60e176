"""Test substring deduplication against a brute-force count of word windows."""

import numpy as np
import pytest

from tallywatch.llm import count_min, jobs
from tallywatch.llm.substring_dedup import remove_repeated_windows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect,
    create_df,
    build_edge_case_documents,
    sort_rows,
    generate_text,
    read_rows,
)

ROWS = build_edge_case_documents() + [
    (20, f"a {generate_text('just enough', 35)} b"),
    (21, "c\n" + generate_text("just enough", 35).replace(" ", " \t") + "\nd  e"),
    (22, f"f {generate_text('too short', 34)} g {generate_text('too short', 34)} h"),
    (23, "same " * 36),
    (24, "once " * 35),
    (25, generate_text("just enough", 35).upper()),
    *[(100 + i, f"own{i} {generate_text('hot', 40)} end{i}") for i in range(30)],
]


def build_expected_rows(rows):
    tokenized_docs = [tuple(brute_force.encode_utf8(text).split()) for _, text in rows]
    for (doc_id, _), words, mask in zip(
        rows, tokenized_docs, brute_force.compute_duplicate_masks(tokenized_docs, 35)
    ):
        yield doc_id, len(words), sum(mask), b" ".join(
            brute_force.remove_masked(words, mask)
        )


@pytest.mark.parametrize("cells_per_window", [4, 0.001])
def test_result_is_independent_of_sketch_size(spark, cells_per_window):
    deduped_df = remove_repeated_windows(
        create_df(spark, ROWS), cells_per_window=cells_per_window
    )
    actual = collect(deduped_df, "doc_id", "n_words", "n_removed", "text")
    normalized = [
        (*row[:3], b" ".join(brute_force.encode_utf8(row[3]).split())) for row in actual
    ]
    assert sort_rows(normalized) == sort_rows(build_expected_rows(ROWS))
    assert {(1, 0, 0, None), (21, 38, 35, "c\nd  e"), (23, 36, 36, "")} <= set(actual)


def test_job_matches_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (*row[:3], brute_force.sha256(row[3])) for row in build_expected_rows(rows)
    ]
    assert sorted(jobs.substring_dedup(spark, small_dir).collect()) == sorted(expected)


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    base_hashes = np.random.default_rng(1).integers(2**32, size=50_000, dtype=np.uint32)
    hashes = np.concatenate([base_hashes, base_hashes[:1000], base_hashes[:10]])
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    estimates = count_min.estimate_counts(
        hashes, int(len(hashes) * count_min.CELLS_PER_ITEM)
    )
    assert (estimates >= counts[inverse]).all()
    assert (estimates > counts[inverse]).mean() < 0.02


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_windows(create_df(spark, [])).collect() == []
