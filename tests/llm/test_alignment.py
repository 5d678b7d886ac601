"""Tests for tokenizer alignment, checked against both tokenizer libraries run on unchunked texts."""

import os
import random

import pytest

from jetsieve.llm import alignment, queries
from jetsieve.llm.byte_bpe import ByteBpe
from jetsieve.llm.piece_bpe import PieceBpe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, read_rows, capture_results, session_setting


@pytest.fixture(scope="module")
def files():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


@pytest.fixture(scope="module")
def tokenizers(files):
    return ByteBpe(files[0], plain_specials=True), PieceBpe(files[1])


def assert_matches_brute_force(spark, data_dir, files):
    documents = read_rows(data_dir, "documents")
    stats = brute_force.alignment_stats(
        brute_force.align_token_groups([row["text"] for row in documents], *files)
    )
    expected = [(row["doc_id"], *doc_stats) for row, doc_stats in zip(documents, stats)]
    assert_rows(queries.align_document_tokens(spark, data_dir), expected)


def test_sample_documents_match_brute_force(spark, sample_dir, files):
    assert_matches_brute_force(spark, sample_dir, files)


@pytest.mark.parametrize("window_ids", [101, alignment._WINDOW_IDS])
def test_edge_case_documents_with_small_batches_and_slices(
    spark, tmp_path, files, monkeypatch, window_ids
):
    # Fuzz with synthetic strings built from tokenizer edge cases.
    fragments = [
        *"aeT1'.\n\r\t\0\x85\xa0 　é日🙂",
        " ",
        " ",
        "  ",
        "the",
        "'s",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    fuzz_docs = [
        make_document(100 + n, "".join(rng.choices(fragments, k=rng.randint(1, 30))))
        for n in range(400)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            *EDGE_CASE_DOCUMENTS,
            make_document(99, "a space mark ▁ is lost"),
            *fuzz_docs,
        ],
    )
    monkeypatch.setattr(alignment, "_TEXT_SLICE_BYTES", 2000)
    monkeypatch.setattr(alignment, "_ID_SLICE_BYTES", 500)
    monkeypatch.setattr(alignment, "_WINDOW_IDS", window_ids)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "150"):
        assert_matches_brute_force(spark, data_dir, files)


def test_aligns_groups_longer_than_window(spark, tmp_path, files, monkeypatch):
    texts = [
        "in 1984 and 20242024 日本語🙂 the end",
        None,
        "",
        "x",
        "=" * 300,
        "a" + " " * 70 + "b",
    ]
    data_dir = write_corpus(
        tmp_path, documents=[make_document(n, text) for n, text in enumerate(texts)]
    )
    monkeypatch.setattr(alignment, "_WINDOW_IDS", 2)
    assert_matches_brute_force(spark, data_dir, files)


def test_pair_counts_and_groups_with_conflicting_columns(spark, files, tokenizers):
    texts = ["the year 2024", "the year 2024", "in 1984", "lost ▁"]
    docs_df = with_conflicting_columns(
        table(spark, "documents", [make_document(7, text) for text in texts])
    )
    pairs_df, aligned_df = alignment.align_tokenizers(docs_df, *tokenizers)
    counts = brute_force.count_token_links(
        brute_force.align_token_groups(texts, *files)
    )
    is_best = {
        pair: n == max(m for other, m in counts.items() if other[1] == pair[1])
        for pair, n in counts.items()
    }
    assert_rows(pairs_df, [(*pair, n, is_best[pair]) for pair, n in counts.items()])
    assert not all(is_best.values())
    assert sorted(row.groups.count(";") for row in aligned_df.collect()) == [0, 1, 2, 2]


def test_one_to_one_groups_use_count_vector_instead_of_pair_rows(
    spark, tokenizers, monkeypatch
):
    materialized = capture_results(monkeypatch, alignment, "materialize")
    pairs_df, _ = alignment.align_tokenizers(
        table(spark, "documents", [make_document(1, "the year of the 2024")]),
        *tokenizers
    )
    assert sorted(row["count"] for row in pairs_df.collect()) == [1, 1, 1, 2]
    _, task_counts_df, _ = materialized
    assert task_counts_df.where("b_id IS NOT NULL").count() == 1
