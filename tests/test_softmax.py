"""Tests comparing softmax regression on large datasets with an exact reference fit."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablecraft.ml import models
from tests import brute_force


def test_softmax_converges_quickly_on_large_correlated_dataset_and_reloads(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    classes = np.array([3, 5, 9])
    x, y = rng.uniform(size=(2, 60_000))
    logits = np.column_stack([np.sin(6 * x), 4 * x * y - 1, 9 * y**2 - 10])
    labels = classes[(logits + rng.gumbel(size=logits.shape)).argmax(axis=1)]
    polynomial_features = {f"x{power}": x**power for power in range(1, 6)}
    features = pd.DataFrame(
        {**polynomial_features, "y": y, "copy": y, "xy": x * y, "constant": 2.0}
    )
    features.assign(row=range(len(x)), label=labels).to_parquet(tmp_path / "rows")
    train_df = spark.read.parquet(str(tmp_path / "rows"))
    estimator = models.softmax_regression("label", iterations=30)
    model = models.build_assembler_pipeline(list(features), estimator).fit(
        train_df.repartition(4, "label")
    )
    models.save_model(model, str(tmp_path / "model"))
    scored_df = models.load_model(str(tmp_path / "model")).transform(
        train_df.where("row < 500")
    )
    probabilities = vector_to_array(F.col("probability")).alias("chances")
    actual = (
        scored_df.select("row", probabilities, "prediction")
        .toPandas()
        .sort_values("row")
    )
    expected = brute_force.predict_softmax_probabilities(
        features, labels, features[:500], 1.0
    )
    assert abs(np.stack(actual.chances) - expected).max() < 0.001
    assert list(actual.prediction) == list(
        classes[np.stack(actual.chances).argmax(axis=1)]
    )
