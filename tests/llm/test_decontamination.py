"""Test benchmark decontamination against a brute-force n-gram search."""

import pytest

from tallywatch.llm import jobs
from tallywatch.llm.decontamination import (
    MatchParams,
    drop_contaminated,
    mark_contamination,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect,
    create_df,
    build_edge_case_documents,
    sort_rows,
    generate_text,
    read_rows,
)

QUESTION_WORDS = generate_text("question", 14).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[2:12])),
    (2, "TWO"),
    (3, "Naïve, plan!"),
    (4, "a b c d e"),
    (5, "la " * 12),
    (None, "only words are hit"),
    (6, None),
    (7, "?!"),
]
ROWS = build_edge_case_documents() + [
    (20, "-".join(QUESTION_WORDS).upper()),
    (21, f"{generate_text(21, 30)} {' '.join(QUESTION_WORDS[:10])}"),
    (22, f"{' '.join(QUESTION_WORDS[1:10])} other {' '.join(QUESTION_WORDS[5:])}"),
    (23, "naïve plan, NAÏVE plan, a b c d"),
    (24, "b c d e a b c d e"),
    (25, "la " * 9 + "stop " + "la " * 11),
    (26, "Only_words_are_hit"),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "params", [MatchParams(), MatchParams(10, 5, max_broadcast_bytes=0)]
)
def test_broadcast_and_shuffle_joins_find_all_matches(spark, configure, params):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    marked_df = mark_contamination(
        create_df(spark, ROWS), create_benchmark_df(spark), params=params
    )
    actual = collect(marked_df, "doc_id", "n_words", "hit_words", "item_ids")
    assert actual == sort_rows(brute_force.find_contamination(ROWS, BENCHMARK_ITEMS))
    assert (20, 14, list(range(14)), [9, 10]) in actual and (22, 19, [], []) in actual


@pytest.mark.parametrize("params", [MatchParams(10, 3, 50), MatchParams(50, 1, 80, 0)])
def test_lower_threshold_matches_passages_with_replaced_words(spark, params):
    edits = [(0,), (6,), (13,), (3, 10), (6, 7), (2, 6, 11), (1, 4, 7, 10)]
    variants = [
        ["other" if i in positions else QUESTION_WORDS[i] for i in range(14)]
        for positions in edits
    ]
    rows = ROWS + [(30 + i, " ".join(words)) for i, words in enumerate(variants)]
    marked_df = mark_contamination(
        create_df(spark, rows), create_benchmark_df(spark), params=params
    )
    actual = collect(marked_df, "doc_id", "n_words", "hit_words", "item_ids")
    match_args = params.window_words, params.shingle_words, params.percent
    assert actual == sort_rows(
        brute_force.find_partial_contamination(rows, BENCHMARK_ITEMS, *match_args)
    )
    assert (31, 14, list(range(14)), [9, 10]) in actual and (36, 14, [], []) in actual


def test_drops_only_contaminated_rows(spark):
    expected = [
        (row[0],)
        for row in brute_force.find_contamination(ROWS, BENCHMARK_ITEMS)
        if not row[2]
    ]
    clean_df = drop_contaminated(create_df(spark, ROWS), create_benchmark_df(spark))
    assert collect(clean_df, "doc_id") == sort_rows(expected)


def test_job_matches_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    items = read_rows(small_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, hits, item_ids in brute_force.find_contamination(rows, items):
        digest = brute_force.sha256(",".join(sorted(map(str, item_ids))).encode())
        expected.append((doc_id, n_words, len(hits), len(item_ids), digest, bool(hits)))
    assert any(row[-1] for row in expected)
    assert sorted(jobs.benchmark_contamination(spark, small_dir).collect()) == sorted(
        expected
    )


def test_handles_empty_inputs(spark):
    assert (
        mark_contamination(create_df(spark, []), create_benchmark_df(spark)).collect()
        == []
    )
    marked_df = mark_contamination(
        create_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert collect(marked_df, "n_words", "hit_words", "item_ids") == [(2, [], [])]
