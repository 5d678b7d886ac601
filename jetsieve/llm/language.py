"""Language identification with rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization").

A profile ranks the most frequent character n-grams of a text or language. A text is assigned to the language whose
profile has the smallest out-of-place distance from its own. N-grams are one to three characters of a lowercased,
space-padded word, where a word is a run of letters. Each n-gram is encoded losslessly by packing its code points into
one integer.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import collect_if_small
from jetsieve.core.grouping import top_k_per_group
from jetsieve.llm.arrays import concat_ranges
from jetsieve.llm.rows import sanitized_text, with_struct_fields
from jetsieve.llm.texts import slices_by_size

UNDETERMINED_LANGUAGE = "und"

_CHARACTER_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_CHARACTERS_PER_BATCH = 1 << 18
_SLICE_BYTES = 8 << 20


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the full text and their counts, sorted by length and then by code point."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    code_points = np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, _SPACE_CODE_POINT
    )
    batch_counts = []
    for start in range(0, len(code_points) - 1, _CHARACTERS_PER_BATCH):
        unigrams = code_points[start : start + _CHARACTERS_PER_BATCH + 2].astype(
            np.int64
        )
        bigrams = unigrams[:-1] << _CHARACTER_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CHARACTER_BITS | unigrams[2:]
        is_letter = unigrams != _SPACE_CODE_POINT
        in_batch = slice(_CHARACTERS_PER_BATCH)
        ngrams = (
            unigrams[in_batch][is_letter[in_batch]],
            bigrams[in_batch][(is_letter[:-1] | is_letter[1:])[in_batch]],
            trigrams[is_letter[1:-1]],
        )
        batch_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    if len(batch_counts) == 1:
        return batch_counts[0]
    ngrams, counts = np.hstack(batch_counts)
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


class LanguageProfiles(NamedTuple):
    """Language profiles of at most ``size`` n-grams each.

    ``grams``, ``language`` (an index into ``languages``) and ``rank`` (zero-based) are parallel arrays sorted by n-gram.
    """

    languages: list[str]
    size: int
    grams: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def identify(self, text: str) -> tuple[str, float]:
        """Return the closest language and its score, ``1 - distance / max_distance``.

        Each n-gram adds its absolute rank difference to the distance, or ``size`` if the language's profile lacks it.
        """
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        top_indices = np.argsort(-counts, kind="stable")[: self.size]
        rank = np.argsort(top_indices)
        profile = ngrams[top_indices[rank]]
        starts = np.searchsorted(self.grams, profile)
        n_entries = np.searchsorted(self.grams, profile, side="right") - starts
        entries = concat_ranges(starts, n_entries)
        match_scores = self.size - np.abs(self.rank[entries] - rank.repeat(n_entries))
        max_distance = self.size * len(profile)
        distances = max_distance - np.bincount(
            self.language[entries], match_scores, len(self.languages)
        )
        return self.languages[distances.argmin()], 1 - distances.min() / max_distance


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], _SLICE_BYTES):
            by_language = (
                pa.table(batch[row_slice])
                .group_by("lang", use_threads=False)
                .aggregate([("text", "list")])
            )
            for language, texts in zip(by_language["lang"], by_language["text_list"]):
                ngrams, counts = count_ngrams(" ".join(texts.as_py()))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def fit_language_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each ``lang``, using the full ``text`` of every row.

    Counts are pre-aggregated before the shuffle, so a dominant language does not become a hot key. Ties are broken by
    n-gram length, shortest first, then by code point. Rows with a null language or no letters are skipped, duplicate
    rows are each counted, and other columns are ignored.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram bigint, n bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    entries = collect_if_small(
        top_k_per_group(totals, ["lang"], [F.col("n").desc(), "gram"], size, "rank")
    )
    if entries is None:
        raise ValueError(
            "there are too many languages for every task to hold their profiles"
        )
    entries = entries.sort_by("gram")
    languages, language_idx = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    return LanguageProfiles(
        languages.tolist(),
        size,
        entries["gram"].to_numpy(),
        language_idx,
        entries["rank"].to_numpy() - 1,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the closest language to the full ``text``, and ``score``, from 0 to 1 (identical profiles).

    Ties go to the language that sorts first. Texts that are null or have no letters get ``UNDETERMINED_LANGUAGE`` and
    score 0, as do all texts if ``profiles`` has no languages. Each row is classified independently, including
    duplicates. Existing ``lang_pred`` and ``score`` columns are replaced; other columns pass through unchanged,
    including nulls. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [profiles.identify(text.as_py()) for text in texts], result_type
        )

    return with_struct_fields(docs, identify(sanitized_text()))
