"""Test suffix array construction and substring deduplication against brute-force references."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywatch.llm import jobs, phrases
from tallywatch.llm.suffix_array import sort_suffixes
from tallywatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    collect,
    create_df,
    build_edge_case_documents,
    sort_rows,
    generate_text,
    read_rows,
)


def boundary_cases():
    """Build repeats near the minimum length, some split mid-character or across documents."""
    passage = generate_text("passage", 300)
    split_text = generate_text("split", 100)[:500]
    rows = build_edge_case_documents() + [
        (20, f"<{passage}>"),
        (21, f"<{passage}>"),
        (22, f"a{passage[100:500]}a|b{passage[700:1099]}b"),
        (23, split_text[:250]),
        (24, split_text[250:]),
        (25, split_text),
        (26, f"é{generate_text('inside', 90)}é"),
        (27, f"©{generate_text('inside', 90)}è"),
        (28, "x" * 70_000),
        (29, f"{'y' * 400}.{'z' * 401}.{'uv' * 200}u.{'st' * 201}"),
    ]
    for i in range(8):
        rows += [(50 + i, f"{generate_text(i, 50)}{'q' * 350}"), (60 + i, passage)]
    for length in range(396, 405):
        substring = generate_text(length, 100)[:length]
        rows += [
            (length, f"{generate_text(-length, 40)}({substring})"),
            (-length, f"[{substring}]{length}"),
        ]
    return rows + [(1000 + i, f"{i}:{generate_text('hot', 80)}:{i}") for i in range(30)]


def tangled_cases():
    """Build texts over a two-letter alphabet with many overlapping and periodic repeats."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(60)]
    return list(enumerate([*texts, "c" * 16, "d" * 17, "ef" * 8 + "e", "gh" * 9]))


def build_expected_rows(rows, min_bytes):
    texts = [brute_force.encode_utf8(text) for _, text in rows]
    for (doc_id, _), text, mask in zip(
        rows, texts, brute_force.compute_duplicate_masks(texts, min_bytes)
    ):
        yield doc_id, brute_force.mask_to_spans(mask), bytes(
            brute_force.remove_masked(text, mask)
        )


@pytest.mark.parametrize(
    "build, min_bytes", [(boundary_cases, 400), (tangled_cases, 16)]
)
def test_removes_exactly_the_repeated_bytes(spark, build, min_bytes):
    deduplicated_df = remove_repeated_bytes(
        create_df(spark, build()), min_bytes=min_bytes
    )
    rows = collect(deduplicated_df, "doc_id", "text", "removed_spans", "kept_bytes")
    assert [row[:2] for row in rows] == sort_rows(build())
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, _, spans, kept_bytes in rows
    ]
    assert sort_rows(actual) == sort_rows(build_expected_rows(build(), min_bytes))


def test_job_matches_brute_force(spark, small_dir):
    expected = []
    for doc_id, spans, kept_bytes in build_expected_rows(
        read_rows(small_dir, "documents", "doc_id", "text"), 400
    ):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + num_removed,
                num_removed,
                len(spans),
                brute_force.sha256(kept_bytes),
            )
        )
    assert sorted(jobs.suffix_array_dedup(spark, small_dir).collect()) == sorted(
        expected
    )


def test_sorts_suffixes_and_computes_longest_common_prefixes(spark):
    rng, depth = random.Random(3), 12
    strings = [rng.choices([0, 1, 2], [1, 9, 4], k=length) for length in range(60)]
    strings += [[1] * 200, strings[-1]]
    rows = [
        (string_id, symbols, [depth] * len(symbols))
        for string_id, symbols in enumerate(strings)
    ]
    schema = "string long, symbols array<long>, depths array<long>"
    actual = (
        sort_suffixes(spark.createDataFrame(rows, schema).coalesce(2))
        .orderBy("rank")
        .collect()
    )

    suffix_keys = list(dict.fromkeys((row.string, row.position) for row in actual))
    assert sorted(suffix_keys) == [
        (row[0], position) for row in rows for position in range(len(row[1]))
    ]
    prefixes = [
        strings[string_id][position : position + depth]
        for string_id, position in suffix_keys
    ]
    padded = [prefix + [0] * (depth - len(prefix)) for prefix in prefixes]
    assert padded == sorted(padded)
    adjacent_lcps = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes)), 0]
    lcp_by_suffix = {
        (row.string, row.position): row.shared
        for row in sorted(actual, key=lambda r: r[3])
    }
    assert [lcp_by_suffix[key] for key in suffix_keys] == [
        max(pair) for pair in pairwise(adjacent_lcps)
    ]


@given(st.text("ab", min_size=16, max_size=16), st.text("abc"), st.text("abc"))
def test_first_phrase_is_independent_of_surrounding_text(passage, prefix, suffix):
    standalone = phrases.split_phrases(passage.encode(), len(prefix), spacing=4)[
        ["digest", "offset", "step"]
    ]
    embedded = phrases.split_phrases((prefix + passage + suffix).encode(), 0, spacing=4)
    first_index = np.searchsorted(embedded["offset"], len(prefix))
    assert embedded[["digest", "offset", "step"]][first_index] == standalone[0]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_bytes(create_df(spark, [])).collect() == []
