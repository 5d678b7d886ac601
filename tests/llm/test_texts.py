"""Test that the text helpers treat Arrow slices like standalone arrays, since tasks slice large batches."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jetsieve.llm.simhash import _fingerprints
from jetsieve.llm.texts import split_bytes, split_words, flatten_text_bytes

TEXTS = st.lists(st.none() | st.text("aBé🙂 \n", max_size=20), min_size=1, max_size=12)


@given(TEXTS, TEXTS, TEXTS)
@settings(max_examples=200, deadline=None, database=None)
def test_sliced_array_matches_standalone_array(prefix, texts, suffix):
    standalone = pa.array(texts, pa.string())
    sliced = pa.array(prefix + texts + suffix, pa.string()).slice(
        len(prefix), len(texts)
    )
    assert split_words(sliced).to_pylist() == [
        (text or "").split() or None for text in texts
    ]
    assert split_bytes(*flatten_text_bytes(sliced)).to_pylist() == [
        (text or "").encode() for text in texts
    ]
    assert _fingerprints(sliced, 2).tolist() == _fingerprints(standalone, 2).tolist()
