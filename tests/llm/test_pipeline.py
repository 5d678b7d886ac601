"""Test each pipeline stage, and run every corpus job on empty and all-null tables."""

import pytest

import corpus_pipeline
from jetsieve.core.scratch import materialize
from jetsieve.llm import queries
from tests.llm.corpora import (
    PASSAGE,
    make_document,
    generate_corrupted_text,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

# Maps each job to its expected output row count when the input is a single all-null row.
JOBS = {
    queries.count_document_tokens: 1,
    queries.format_conversations: 0,
    queries.search_embeddings: 0,
    queries.pack_corpus: 1,
    queries.find_near_duplicates: 1,
    queries.classify_quality: 1,
    queries.predict_languages: 1,
    queries.mix_corpus: 0,
    queries.remove_repeated_passages: 1,
    queries.find_similar_embeddings: 0,
    queries.align_document_tokens: 1,
    corpus_pipeline.run: 0,
}


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_handles_single_all_null_row(spark, tmp_path, job):
    column_counts = {"documents": 5, "labels": 3, "conversations": 4, "embeddings": 3}
    data_dir = write_corpus(
        tmp_path,
        **{name: [(None,) * n_columns] for name, n_columns in column_counts.items()},
    )
    assert len(job(spark, data_dir).collect()) == JOBS[job]


def test_each_stage_transforms_documents_and_preserves_conflicting_columns(
    spark, tmp_path
):
    rows = [
        make_document(
            n,
            generate_text(n, 80) if n % 3 else generate_corrupted_text(n, 80),
            source="web" if n > 9 else "books",
        )
        for n in range(90)
    ]
    rows += [
        make_document(100, generate_text(100, 2000)),
        make_document(101, generate_text(100, 2000)),
        make_document(102, generate_text(100, 2001)),
    ]
    rows += [
        make_document(103, f"{generate_text(103, 70)} {PASSAGE}"),
        make_document(104, f"{PASSAGE} {generate_text(104, 70)}"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=[(n, int(n % 3 > 0), 0) for n in range(90)]
    )
    docs = with_conflicting_columns(table(spark, "documents", rows))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        assert name == "packing" or docs.dtypes == input_df.dtypes
        stage_outputs.append(docs.collect())
    filtered, deduplicated, passage_deduplicated, mixed, chunks = stage_outputs

    clean_ids = [n for n in range(90) if n % 3]
    assert sorted(row.doc_id for row in filtered) == [
        *clean_ids,
        100,
        101,
        102,
        103,
        104,
    ]
    assert sorted(row.doc_id for row in deduplicated) == [*clean_ids, 100, 103, 104]
    expected_texts = {row.doc_id: row.text for row in deduplicated} | {
        104: generate_text(104, 70)
    }
    assert {row.doc_id: row.text for row in passage_deduplicated} == expected_texts
    assert all(
        (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
        for row in mixed
    )
    assert sum(row.source == "books" for row in mixed) > sum(
        row.source == "books" for row in passage_deduplicated
    )
    assert sorted(chunk.doc_id for chunk in chunks if chunk.start == 0) == sorted(
        row.doc_id for row in mixed
    )


def test_pipeline_handles_edge_case_documents(spark, odd_corpus):
    chunks = corpus_pipeline.run(spark, odd_corpus).collect()
    assert (
        sum(chunk.length for chunk in chunks)
        == sum(chunk.doc_tokens for chunk in chunks if chunk.start == 0)
        > 0
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_map_and_variant_columns(spark, empty_corpus, name, stage):
    docs = table(
        spark,
        "documents",
        [make_document(n % 8, generate_text(n % 8, 30)) for n in range(10)],
    )
    docs = docs.selectExpr(
        "*", "map('id', doc_id) AS tags", "parse_json(string(doc_id)) AS meta"
    )
    rows = stage(spark, docs, empty_corpus).collect()
    assert rows and (
        name == "packing"
        or all(row.tags["id"] == row.meta.toPython() == row.doc_id for row in rows)
    )
