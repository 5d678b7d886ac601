"""Test token counts against a reference Viterbi search over each pre-token."""

import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jetsieve.llm import queries
from jetsieve.llm.token_counts import (
    UNKNOWN_PENALTY,
    PieceMatcher,
    UnigramModel,
    count_tokens,
    count_tokens_per_pretoken,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan

SCORES = {
    "▁": -1.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "ba": -3.0,
    "abab": -9.0,
    "éa": -1.5,
    "▁a": -2.5,
}


@given(st.sets(st.text("abé🙂", max_size=12), min_size=1, max_size=20).map(sorted))
@settings(max_examples=200, deadline=None, database=None)
def test_trie_has_one_node_per_prefix_and_counts_match_viterbi(pretokens):
    counts, n_nodes = count_tokens_per_pretoken(
        pa.array(pretokens), PieceMatcher(UnigramModel(SCORES))
    )
    assert counts.tolist() == [
        brute_force.count_unigram_tokens(text, SCORES, -9.0 - UNKNOWN_PENALTY)
        for text in pretokens
    ]
    assert n_nodes == len(
        {text[: end + 1] for text in pretokens for end in range(len(text))}
    )


def test_counts_edge_case_documents_without_shuffle(spark, odd_corpus):
    scores = UnigramModel.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).scores
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    expected = []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        pretokens = text.split(" ") if text else []
        expected.append(
            (
                doc_id,
                len(pretokens),
                sum(
                    brute_force.count_unigram_tokens(f"▁{p}", scores, unknown_score)
                    for p in pretokens
                ),
            )
        )
    counts_df = queries.count_document_tokens(spark, odd_corpus)
    assert_rows(counts_df, expected)
    assert "Exchange" not in physical_plan(counts_df)


def test_preserves_conflicting_columns(spark):
    docs = with_conflicting_columns(
        table(spark, "documents", [make_document(1, "a ba")])
    )
    assert_rows(
        count_tokens(docs, UnigramModel(SCORES)).select("n_tokens", "_fields"),
        [(3, "extra")],
    )


def test_counts_are_unchanged_when_batch_is_sliced(spark, monkeypatch):
    monkeypatch.setattr("jetsieve.llm.token_counts._SLICE_BYTES", 32)
    texts = ["a ba", "", "éa ab", None]
    expected_counts = [(2, 3), (0, 0), (2, 4), (0, 0)]
    docs = table(
        spark, "documents", [make_document(n, texts[n % 4]) for n in range(60)]
    ).coalesce(1)
    counts_df = count_tokens(docs, UnigramModel(SCORES)).select(
        "doc_id", "n_pretokens", "n_tokens"
    )
    assert_rows(counts_df, [(n, *expected_counts[n % 4]) for n in range(60)])


def test_million_character_pretokens_need_few_vectorized_steps(monkeypatch):
    step_calls, original_step = [], PieceMatcher.step
    monkeypatch.setattr(
        PieceMatcher,
        "step",
        lambda *args: step_calls.append(None) or original_step(*args),
    )
    pretokens = pa.array(["ba" * 500_000, "ba" * 500_000 + "🙂"])
    counts, n_nodes = count_tokens_per_pretoken(
        pretokens, PieceMatcher(UnigramModel(SCORES))
    )
    assert (counts.tolist(), n_nodes) == ([500_000, 500_004], 1_000_001) and len(
        step_calls
    ) < 10
