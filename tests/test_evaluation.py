"""Tests for metrics, estimators and model selection on synthetic data."""

import math

import numpy as np
import pytest

from tablecraft.ml import models
from tests import brute_force
from tests.comparison import assert_rows


def test_logistic_regression_cost_scales_summed_loss(table):
    features = np.arange(20.0)[:, None]
    labels = [0] * 8 + [1, 0] * 2 + [1] * 8
    df = table(zip(features[:, 0], labels), "x double, y int").coalesce(1)
    model = models.build_assembler_pipeline(
        ["x"], models.logistic_regression("y", cost=0.01)
    ).fit(df)
    result_df = model.transform(df).select(models.positive_probability())
    # Two-class softmax splits the binary coefficient across both classes, so double the penalty.
    expected = brute_force.predict_softmax_probabilities(
        features, labels, features, penalty=2 / 0.01
    )
    assert_rows(result_df, expected[:, 1:], tolerance=1e-4)


def test_random_forest_trained_on_only_negatives_returns_zero_positive_probability(
    table,
):
    train_df = models.filter_binary_labels(
        table([(1.0, 0), (2.0, 0), (3.0, 7)], "x double, y int"), "y"
    )
    model = models.build_assembler_pipeline(
        ["x"], models.random_forest("y", trees=2)
    ).fit(train_df)
    assert_rows(
        model.transform(train_df).select(models.positive_probability()),
        [(0.0,), (0.0,)],
    )


def test_empty_training_data_raises_value_error(table):
    with pytest.raises(ValueError, match="no usable rows"):
        models.materialize_training_data(table([], "x double"))
