"""Tests for ML jobs using exact reference fits and holdout metrics."""

import math

import numpy as np
import pytest
from tablecraft.plans import (
    passengers,
    wine,
)
from tablecraft.sources.files import write_csv
from tests import brute_force


@pytest.fixture(scope="module")
def scaled(spark, built_dir):
    return to_indexed_pandas(wine.scaled_samples(spark, built_dir))


@pytest.fixture
def landed(tmp_path):
    def write_input_csv(df):
        write_csv(df, str(tmp_path / "csv"))
        return str(tmp_path / "csv")

    return write_input_csv


def to_indexed_pandas(df):
    return df.toPandas().set_index(df.columns[0]).sort_index()


def held_out_accuracy(scored_pdf, label):
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    return (test_pdf.prediction == test_pdf[label]).mean()


def max_linear_residual(features, targets):
    weights = brute_force.fit_least_squares(features, targets)
    return abs(weights[0] + features @ weights[1:] - targets).max()


def test_wine_splits_are_min_max_scaled_using_training_ranges(spark, built_dir, scaled):
    feature_cols = scaled.columns[1:-1]
    raw_pdf = to_indexed_pandas(wine.clean_samples(spark, built_dir))[feature_cols]
    train_pdf = raw_pdf[scaled.split == "train"]
    assert len(raw_pdf) - len(train_pdf) == math.ceil(len(raw_pdf) / 5)
    assert np.allclose(
        scaled[feature_cols],
        (raw_pdf - train_pdf.min()) / (train_pdf.max() - train_pdf.min()),
    )


def test_survival_model_scores_only_test_split(spark, built_dir, landed):
    input_dir = landed(passengers.read_passengers(spark, built_dir))
    scored_pdf = to_indexed_pandas(passengers.run_survival_model(spark, input_dir))
    expected_split = to_indexed_pandas(
        passengers.random_holdout(spark, built_dir)
    ).split
    test_pdf = scored_pdf.dropna()
    assert (scored_pdf.split == expected_split[scored_pdf.index]).all()
    assert list(test_pdf.index) == list(scored_pdf.index[scored_pdf.split == "test"])
    assert np.allclose(
        scored_pdf.test_auc,
        brute_force.compute_roc_auc(test_pdf.survived, test_pdf.probability),
    )
    assert scored_pdf.test_auc.min() > 0.7


def test_grid_search_reports_all_candidates_and_evaluates_best_on_test_split(
    spark, built_dir
):
    grid = passengers.forest_grid(spark, built_dir).toPandas()
    assert len(grid.groupby(["max_depth", "num_trees"])) == 10
    assert (
        list(grid.index[grid.chosen])
        == list(grid.dropna().index)
        == [grid.cv_auc.idxmax()]
    )
    assert grid.cv_auc.max() > 0.65
