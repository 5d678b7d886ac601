"""Fixtures that write small corpus tables to temporary directories."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_EMBEDDINGS,
    EDGE_CASE_TURNS,
    generate_clustered_embeddings,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[
            (1, 0, 0),
            (8, 0, 0),
            (9, 1, 0),
            (10, 1, None),
            (10, 1, None),
            (11, 1, 0),
            (12, None, 0),
            (None, 1, 0),
        ],
        conversations=EDGE_CASE_TURNS,
        embeddings=[*generate_clustered_embeddings(400), *EDGE_CASE_EMBEDDINGS],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
