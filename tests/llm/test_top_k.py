"""Test block-max top-k search against brute-force scoring of all pairs."""

import numpy as np

from jetsieve.llm import queries, queries_sql, top_k
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_EMBEDDINGS,
    generate_clustered_embeddings,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, assert_rows


def test_edge_case_vectors_match_sql_and_brute_force(spark, odd_corpus):
    neighbors_df = queries.search_embeddings(spark, odd_corpus)
    assert_matches_sql(neighbors_df, odd_corpus, queries_sql.NEAREST_BY_INNER_PRODUCT)
    assert_rows(
        neighbors_df,
        brute_force.top_inner_products(
            [*generate_clustered_embeddings(400), *EDGE_CASE_EMBEDDINGS], 10
        ),
    )


def test_sample_vectors_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.search_embeddings(spark, sample_dir),
        sample_dir,
        queries_sql.NEAREST_BY_INNER_PRODUCT,
    )


def test_breaks_ties_across_blocks_and_tiles_with_conflicting_columns(spark, tmp_path):
    vectors = np.random.default_rng(0).integers(-1, 2, (450, 3)).astype(float).tolist()
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    quantized_df = top_k.quantize(
        with_conflicting_columns(table(spark, "embeddings", rows))
    )
    index = top_k.build_index(quantized_df, block_size=7, shard_bytes=3000)
    neighbors_df = top_k.search(
        index, quantized_df.where("vec_id % 100 = 0"), queries_per_tile=2
    )
    assert index.n_shards > 1
    assert_matches_sql(
        neighbors_df,
        write_corpus(tmp_path, embeddings=rows),
        queries_sql.NEAREST_BY_INNER_PRODUCT,
    )


def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, embeddings=[(0, [1.0], 0), (1, [-0.0001], 0), (2, [0.5], None)]
    )
    assert_rows(
        queries.search_embeddings(spark, data_dir),
        [(0, 1, 2, 1024 * 512), (0, 2, 1, -1024)],
    )


def test_prunes_blocks_below_kth_score():
    blocks = top_k.Blocks.build(
        np.arange(1000), np.arange(1000)[:, None], block_size=10
    )
    ids, _, n_scored = blocks.search(np.array([-1, -2]), np.array([[1], [-1]]), k=3)
    assert ids.tolist() == [[999, 998, 997], [0, 1, 2]] and n_scored == 2
