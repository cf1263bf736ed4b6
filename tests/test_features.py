"""Tests for categorical encoding, scaling, derived features and their pipeline stages."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tablecraft.functions.draws import random_bits_by_key
from tablecraft.ml.featurizer import Featurizer

NAN = math.nan


def test_reloaded_featurizer_applies_fitted_parameters_to_new_rows(table, tmp_path):
    schema = "id int, a int, b double, s string"
    train_df = table(
        [(1, 1, None, "y"), (2, 2, NAN, "x"), (3, None, None, "y")], schema
    )
    Pipeline(stages=[Featurizer(excludeCols=["id"])]).fit(train_df).save(
        str(tmp_path / "model")
    )
    test_df = table([(4, None, 4.0, "unseen"), (5, 3, NAN, "x")], schema)
    actual = (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(test_df)
        .orderBy("id")
        .collect()
    )
    assert [list(row.features) for row in actual] == [[6, 1.5, 4, 0], [0, 3, 0, 1]]
