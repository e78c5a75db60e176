"""End-to-end tests for the corpus preparation pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from tallywatch.llm import sentence_pieces, stages
from tallywatch.llm.storage import store
from tests.llm import brute_force
from tests.llm.corpora import (
    collect,
    create_df,
    build_edge_case_documents,
    sort_rows,
    generate_text,
    read_rows,
)


def test_each_stage_consumes_previous_stage_output(spark, small_dir):
    docs_df = stages.read_corpus_table(spark, small_dir, "documents")
    filtered = (
        stages.keep_good_documents(spark, docs_df, small_dir)
        .select("doc_id", "text")
        .collect()
    )
    exact_deduped = list(
        {
            brute_force.encode_utf8(row.text).lower(): row for row in sorted(filtered)
        }.values()
    )
    root_ids = {
        root_id
        for _, _, root_id in brute_force.find_connected_components(exact_deduped)
    }
    near_deduped = [row for row in exact_deduped if row.doc_id in root_ids]
    contamination = brute_force.find_contamination(
        near_deduped, read_rows(small_dir, "benchmark", "item_id", "text")
    )
    decontaminated = [
        row for row, (_, _, hits, _) in zip(near_deduped, contamination) if not hits
    ]
    assert (
        docs_df.count()
        > len(filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
        > 0
    )

    result_df = corpus_pipeline.run(spark, small_dir)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=sentence_pieces.read_model()
    )
    assert result_df.columns == [*docs_df.columns, "token_ids", "n_tokens"]
    assert dict(result_df.select("doc_id", "token_ids").collect()) == {
        row.doc_id: reference_tokenizer.encode(row.text) for row in decontaminated
    }


def run_stages(spark, rows, input_dir):
    labels = {"doc_id": pa.array([None, 4]), "quality": pa.array([1, None])}
    pq.write_table(pa.table(labels), input_dir / "labels.parquet")
    items = {"item_id": [1, None], "text": [generate_text("first", 12), None]}
    pq.write_table(pa.table(items), input_dir / "benchmark.parquet")
    docs_df = input_df = create_df(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = store(stage(spark, docs_df, str(input_dir)), name)
    return collect(docs_df, "doc_id")


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    expected_ids = [4, 6, 7, 8, 9, None, -(2**62), 2**62]
    assert run_stages(spark, build_edge_case_documents(), tmp_path) == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert run_stages(spark, [], tmp_path) == []
