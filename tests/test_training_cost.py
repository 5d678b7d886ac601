"""Tests for the resource usage of recurrent network training. All reviews and weights are synthetic."""

import threading
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from jetsieve.core.bounded import create_local_df
from jetsieve.operators.token_lookup import TokenLookup
from jetsieve.plans import training


@pytest.mark.parametrize("max_broadcast", [1, 10])
def test_read_resolved_preserves_token_order(spark, max_broadcast):
    lookup = TokenLookup(
        create_local_df(spark, [("a", 5), ("b", 7)], "token string, value int"),
        max_broadcast,
    )
    texts_df = create_local_df(
        spark,
        [(1, ["b", "x", "a", "b"]), (2, []), (3, ["x"])],
        "id int, words array<string>",
    )
    resolved_df = lookup.resolve(
        lookup.attach(texts_df, ["id"], texts_df["words"], "words"), ["words"]
    )
    values, row_indices, offsets = lookup.read_resolved(
        resolved_df.orderBy("id").toArrow()["words"].combine_chunks()
    )
    assert values.take(pa.array(row_indices, mask=row_indices < 0)).to_pylist() == [
        7,
        None,
        5,
        7,
        None,
    ]
    assert offsets.tolist() == [0, 4, 4, 5]
