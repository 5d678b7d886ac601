"""Tests for column expressions against hand-computed values. All text is synthetic."""

import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.functions import conversions, scores, strings, text, vectors
from jetsieve.operators.evaluation import classification_report
from tests.support import assert_rows


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", expression(F.col("value"))).collect())


def make_converter(text_format):
    return lambda value: F.when(~text_format.rejects(value), text_format.convert(value))


TEXT_CASES = {
    "whole number": (
        make_converter(conversions.WHOLE_NUMBER),
        {" 07 ": 7, "8.5": None, "+1": None, "7\n": None, "": None},
    ),
    "date": (
        make_converter(conversions.ISO_DATE),
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
    ),
    "month": (
        make_converter(conversions.MONTH_AND_YEAR),
        {"May 2024": date(2024, 5, 1), "may 2024": None, "Mar 24": None},
    ),
    "trim": (strings.trim_chars, {"\N{NO-BREAK SPACE}\t a b \r\n": "a b", " ": ""}),
    "place": (
        strings.extract_parenthesized,
        {"A (Mr) (Peru)\n(x)": "Peru", ") (\n(a (b))": "b", "()": "", "a": None},
    ),
    "tags": (
        text.strip_tags,
        {"se<i>at": "seat", "a<\n>b": "a<\n>b", "<<b>>": ">", "<\r>$1": "$1"},
    ),
    "digits": (
        text.strip_digits,
        {"seat23": "seat", "a\N{ARABIC-INDIC DIGIT TWO}b": "ab", "m²": "m²"},
    ),
    "words": (
        text.find_words,
        {"Check-in--O'Clock- a1_É": ["check-in", "o'clock", "a1", "é"], None: []},
    ),
    "tokens": (
        text.basic_tokens,
        {
            'It\'s;"o"k<BR />(a-b)!': ["it", "'", "s", "ok", "(", "a-b", ")", "!"],
            None: [],
        },
    ),
    "word class": (
        text.word_class,
        {"JJR": "a", "VBD": "v", "RB": "r", "NN": "n", "DT": "n", None: "n"},
    ),
}


@pytest.mark.parametrize(
    ("expression", "expected"), TEXT_CASES.values(), ids=TEXT_CASES
)
def test_text_expressions(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_text_expressions_do_not_truncate_long_input(spark):
    long_texts = ["<" * 500_000 + "end", "a-" * 500_000 + "a end"]
    assert set(
        evaluate_expression(
            spark, lambda value: F.element_at(text.find_words(value), -1), long_texts
        ).values()
    ) == {"end"}


def test_distance_metrics_match_hand_computed_values(spark):
    metrics = [
        (vectors.squared_euclidean, 25),
        (vectors.summed_difference, 7),
        (vectors.largest_difference, 4),
        (vectors.axis_difference(0), 3),
        (vectors.quadratic_form([[Fraction(1, 9), -1.0], [0.5, 2]]), 1 - 6 + 32),
    ]
    distances = spark.range(1).select(
        *(metric([F.lit(-3.0), F.lit(-4.0)]) for metric, _ in metrics)
    )
    assert list(distances.first()) == [distance for _, distance in metrics]


def test_cross_entropy_stays_finite_for_extreme_logits(spark):
    expected = {-750.0: 750.0, 0.0: math.log(2), 750.0: 0.0}
    losses = evaluate_expression(
        spark, lambda logit: scores.cross_entropy(logit, F.lit(1)), expected, "double"
    )
    assert losses == pytest.approx(expected)


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [
        (0.0, (5, 3, 1, 0, 1, 0.8, 0.75, 1.0, 6 / 7)),
        (0.5, (5, 1, 1, 2, 1, 0.4, 0.5, 1 / 3, 0.4)),
    ],
)
def test_logit_equal_to_threshold_predicts_class_zero(spark, threshold, expected):
    scores_df = create_local_df(
        spark,
        [(1, 2.0), (1, 0.3), (0, -1.0), (0, 0.8), (1, 0.5)],
        "label int, logit double",
    )
    assert_rows(
        classification_report(scores_df, [], threshold).drop("log_loss"), [expected]
    )
