"""Test packing: compare the tournament tree with naive first-fit and round-trip sequences back to token IDs."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jetsieve.llm import packing, queries
from jetsieve.llm.byte_bpe import ByteBpe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "a",
    "The",
    "'s",
    "é",
    "\xa0",
    " ",
    "　",
    "\x85",
    "🙂",
    "12",
    "!",
]


@pytest.fixture(scope="module")
def tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return ByteBpe(path), Tokenizer.from_file(path)


@given(st.lists(st.integers(1, 16), max_size=40))
@settings(max_examples=200, deadline=None, database=None)
def test_tournament_tree_matches_naive_first_fit(sizes):
    assert packing.first_fit(sizes, 16) == brute_force.first_fit(sizes, 16)


@given(
    texts=st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    byte_bpe, reference_tokenizer = tokenizers
    ids, offsets = byte_bpe.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_documents_round_trip_through_contiguous_sequences(
    spark, odd_corpus, tokenizers
):
    chunks = queries.pack_with_checksums(
        with_conflicting_columns(table(spark, "documents", EDGE_CASE_DOCUMENTS))
    ).collect()
    ids_by_document = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = ids_by_document[chunk.doc_id, chunk.copy_no, chunk.doc_tokens]
        assert (chunk.start, chunk.length * 4, chunk.ids_crc32) == (
            len(ids),
            len(chunk.ids),
            zlib.crc32(chunk.ids),
        )
        ids += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(sequence_lengths.values()) <= 1024
        and len(sequence_lengths) <= sequence_lengths.total() // 1024 + 2
    )

    expected = [
        (row[0], (*tokenizers[1].encode(row[1] or "", add_special_tokens=False).ids, 0))
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        (key[0], tuple(ids)) for key, ids in ids_by_document.items()
    ) == Counter(expected)
    packed_df = queries.pack_corpus(spark, odd_corpus)
    assert_rows(
        packed_df, [[chunk[name] for name in packed_df.columns] for chunk in chunks]
    )


def test_duplicates_are_distributed_across_groups_regardless_of_partitioning(
    spark, tokenizers
):
    docs = table(
        spark,
        "documents",
        [make_document(0, generate_text(0, 20))] * 200
        + [make_document(n, generate_text(n, n)) for n in range(1, 60)],
    )
    baseline, repartitioned = (
        packing.pack_documents(df, tokenizers[0], 256, group_bytes=16_000)
        .drop("ids")
        .collect()
        for df in (docs, docs.repartition(7))
    )
    assert_rows(baseline, repartitioned)
    assert (
        max(
            Counter(
                chunk.sequence_id >> 32 for chunk in baseline if chunk.doc_id == 0
            ).values()
        )
        < 100
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokenizers):
    docs = table(
        spark, "documents", [make_document(1, "a b c d"), make_document(2, "a b c")]
    )
    sequences = packing.assemble_sequences(
        packing.pack_documents(docs, tokenizers[0], 8), 8, pad_id=9
    ).collect()
    a, b, c, d = tokenizers[1].encode("a b c d").ids
    assert sorted(np.frombuffer(row.ids, "<u4").tolist() for row in sequences) == [
        [a, b, c, 0],
        [a, b, c, d, 0, 9, 9, 9],
    ]
