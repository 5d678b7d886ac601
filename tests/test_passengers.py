"""Tests for passenger job behavior not covered by the SQL comparison. All passenger data is synthetic."""

import math

import numpy as np
import pytest

from jetsieve.plans import passengers
from jetsieve.sources.versions import read_published_table
from tests.support import assert_rows, write_tables


def is_missing(value):
    return (
        value is None or value == "" or (isinstance(value, float) and math.isnan(value))
    )


def test_age_binning_at_bin_boundaries(spark, tmp_path):
    ages = [0.0, 10.0, 10.5, 15.9, 16.0, 90.0, 91.0, None]
    data_dir = write_tables(
        tmp_path, passengers=[(n, 1, 1, "N", "male", age) for n, age in enumerate(ages)]
    )
    rows = sorted(passengers.prepare_passengers(spark, data_dir).collect())
    assert rows[-1].age == 15.9
    assert [row.age_bin for row in rows] == [
        None,
        "(0, 10]",
        *["(10, 20]"] * 3,
        "(80, 90]",
        None,
        "(10, 20]",
    ]
    assert [row.child for row in rows] == [1, 1, 1, 1, 0, 0, 0, 1]
    assert {row.embarked_filled for row in rows} == {"S"}


def test_report_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_bytes(
        b'Survived,Name,Age,Sex,Pclass,Embarked\r\n1,"Doe, J",4,male,3,\r\n0,Roe,,female,1,C\r\n'
    )
    counts = passengers.survival_report_from_files(spark, str(path)).where(
        "dimension = 'child'"
    )
    assert_rows(counts, [("child", "1", 1, 2, 1), ("child", "0", 2, 0, 0)])


def test_report_rejects_non_numeric_age(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_text("survived,age,sex,pclass,embarked\n1,young,male,3,S\n")
    with pytest.raises(Exception, match="column age is not double: young"):
        passengers.survival_report_from_files(spark, str(path))


def test_survival_model_minimizes_regularized_loss(spark, sample_dir, output_dir):
    scores_by_id = {
        row.passenger_id: row
        for row in passengers.fit_survival_model(
            spark, sample_dir, output_dir
        ).collect()
    }
    saved_coefficients = dict(
        read_published_table(spark, output_dir, "coefficients").collect()
    )
    terms = [
        "intercept",
        "age",
        "child",
        "female",
        "class_2",
        "class_3",
        "embarked_c",
        "embarked_q",
    ]
    coefficients = np.array([saved_coefficients[term] for term in terms])
    gradient = np.array([0, *coefficients[1:]])
    for p in passengers.prepare_passengers(spark, sample_dir).collect():
        row, port = scores_by_id.pop(p.passenger_id), p.embarked_filled
        if not (
            p.pclass in (1, 2, 3)
            and p.sex in ("male", "female")
            and port in ("S", "C", "Q")
        ):
            assert (row.in_fit, row.probability) == (False, None)
            continue
        features = np.array(
            [
                1,
                p.age,
                p.child,
                p.sex == "female",
                p.pclass == 2,
                p.pclass == 3,
                port == "C",
                port == "Q",
            ]
        )
        assert row.probability == pytest.approx(
            1 / (1 + math.exp(-features @ coefficients))
        )
        assert row.in_fit == (p.survived in (0, 1))
        if row.in_fit:
            gradient += (row.probability - p.survived) * features
    assert not scores_by_id and np.abs(gradient).max() < 1e-5


def test_survival_model_is_not_fitted_on_single_class(spark, tmp_path):
    rows = [
        (1, 1, 1, "A", "male", 30.0),
        (2, 2, None, "B", "female", 9.0),
        (3, 3, 0, "C", "male", math.inf),
    ]
    scored_df = passengers.fit_survival_model(
        spark, write_tables(tmp_path, passengers=rows)
    )
    assert_rows(scored_df, [(1, True, None), (2, False, None), (3, False, None)])
