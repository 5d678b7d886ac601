"""Tests that chunking very long texts preserves results and keeps peak memory to a fixed multiple of input size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from jetsieve.llm import minhash, quality, simhash, substrings, suffix_groups, texts
from jetsieve.llm.minhash import MinHasher
from tests.llm.corpora import generate_corrupted_text, generate_text
from tests.support import capture_results


def repeated_windows(column: pa.Array) -> list[np.ndarray]:
    batch = pa.record_batch(
        {"doc_id": range(len(column)), "variant": [0] * len(column), "text": column}
    )
    step = substrings._RoutingStep(
        suffix_groups.PrefixGroups(13, np.empty(0, np.uint64), 50), reach=1
    )
    return [np.array([sum(map(len, step.from_texts([batch])))])]


TEXT_TRANSFORMS = {
    "simhash": lambda column: [simhash._fingerprints(column, 4)],
    "quality": lambda column: quality.NgramHasher(bits=16).features(column),
    "minhash": lambda column: [
        MinHasher(n_bands=2).fingerprints(column).to_numpy(False)
    ],
}


@pytest.mark.parametrize("name", TEXT_TRANSFORMS)
def test_chunking_does_not_change_result(monkeypatch, name):
    column = pa.array(
        [
            generate_text(1, 500),
            None,
            " \n",
            "again " * 70,
            generate_corrupted_text(2, 90),
            "x" * 300,
            "two words",
        ]
    )
    expected = TEXT_TRANSFORMS[name](column)
    monkeypatch.setattr(texts, "_PIECE_BYTES", 50)
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 11)
    monkeypatch.setattr(quality, "_WORDS_AT_ONCE", 13)
    assert all(map(np.array_equal, TEXT_TRANSFORMS[name](column), expected))


@pytest.mark.parametrize(
    "work",
    [*TEXT_TRANSFORMS.values(), repeated_windows],
    ids=[*TEXT_TRANSFORMS, "substrings"],
)
def test_peak_memory_is_bounded_for_very_long_text(monkeypatch, work):
    monkeypatch.setattr(texts, "_PIECE_BYTES", 1 << 17)
    monkeypatch.setattr(quality, "_WORDS_AT_ONCE", 1 << 15)
    monkeypatch.setattr(suffix_groups, "_WINDOWS_AT_ONCE", 1 << 15)
    column = pa.array([generate_text(0, 600_000)])
    default_pool = pa.default_memory_pool()
    tracemalloc.start()
    try:
        arrow_baseline = default_pool.max_memory()
        work(column)
        assert (
            tracemalloc.get_traced_memory()[1]
            + default_pool.max_memory()
            - arrow_baseline
            < 8 * column.nbytes
        )
    finally:
        tracemalloc.stop()


def test_fingerprints_long_and_short_text_columns_in_slices(monkeypatch):
    titles = pa.array([None, "a title"] * 10)
    bodies = pa.array([generate_text(seed, 400) for seed in range(20)])
    expected = zip(
        *(MinHasher().fingerprints(column).to_pylist() for column in (titles, bodies))
    )
    monkeypatch.setattr(minhash, "_SLICE_BYTES", 1000)
    slices = capture_results(monkeypatch, MinHasher, "fingerprints")
    assert minhash._fingerprint_rows(MinHasher(), [titles, bodies]).to_pylist() == list(
        map(list, expected)
    )
    assert max(map(len, slices)) <= 4
