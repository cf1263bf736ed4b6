"""Passenger survival prediction with schema-driven features and a tuned random forest."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.execution import run_concurrently
from tablecraft.functions.columns import numeric_columns, text_columns
from tablecraft.literals import create_literal_df
from tablecraft.ml import models
from tablecraft.ml.evaluation import area_under_roc
from tablecraft.ml.featurizer import Featurizer, FeaturizerModel
from tablecraft.ml.selection import Selection, select_by_cross_validation
from tablecraft.ml.stages import PairwiseProducts
from tablecraft.operators.encoding import CategoryCodes
from tablecraft.operators.features import product_names
from tablecraft.operators.imputation import (
    fill_missing,
    compute_mean_fills,
    compute_string_mode_fills,
)
from tablecraft.operators.profile import count_distinct_values
from tablecraft.operators.sampling import TEST, TRAIN, assign_random_folds, split_random
from tablecraft.sources.files import read_csv
from tablecraft.sources.tables import load_table
from tablecraft.workspace import checkpoint, new_staging_path

log = logging.getLogger(__name__)

KEY = "passenger_id"
LABEL = "survived"
NAME = "full_name"
NON_FEATURE_COLUMNS = [KEY, LABEL, NAME]

SEED = 7576
TEST_FRACTION = 0.2
FOLDS = 3
DEPTHS = (2, 4, 6, 8, 10)
FOREST_SIZES = (20, 40)
GRID_SCHEMA = """
    max_depth int, num_trees int, n_labelled bigint, cv_auc double, chosen boolean, test_auc double
"""


class TuningResult(NamedTuple):
    """The ``(max_depth, num_trees)`` grid search, labelled rows with test scores, and test AUC."""

    selection: Selection[tuple[int, int]]
    scored: DataFrame
    test_auc: float


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passengers from the data directory."""
    return load_table(spark, data_dir, "passengers")


def filter_labelled(passengers: DataFrame) -> DataFrame:
    """Return the passengers with a valid survival label."""
    return models.filter_binary_labels(passengers, LABEL)


def tune_forest(
    passengers: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    squares: bool = False,
) -> TuningResult:
    """Cross-validate random forests on the training set, refit the best and score the test set.

    Imputation and category encoding are refitted within each fold to prevent data leakage. Ties
    are broken by position in ``depths``, then in ``tree_counts``.
    """
    split_df = split_random(
        filter_labelled(passengers).drop(NAME), KEY, TEST_FRACTION, SEED
    )
    dataset = models.materialize_training_data(
        assign_random_folds(split_df, KEY, FOLDS, SEED), KEY
    )
    train, test = (
        dataset.filter(F.col("split") == split_name) for split_name in (TRAIN, TEST)
    )
    featurizer = Featurizer(
        excludeCols=[*NON_FEATURE_COLUMNS, "split", "fold"], includeSquares=squares
    )
    grid = {
        (max_depth, num_trees): models.random_forest(LABEL, num_trees, max_depth, SEED)
        for max_depth, num_trees in product(depths, tree_counts)
    }
    compute_auc = partial(area_under_roc, label=LABEL)
    selection = select_by_cross_validation(train, grid, compute_auc, FOLDS, featurizer)
    probability = models.positive_probability().alias("probability")
    test_predictions = checkpoint(
        selection.model.transform(test).select(KEY, LABEL, "split", probability)
    )
    scored = test_predictions.unionByName(
        train.select(KEY, LABEL, "split"), allowMissingColumns=True
    )
    return TuningResult(selection, scored, compute_auc(test_predictions))


def run_survival_model(
    spark: SparkSession, source: str, multi_line: bool = False
) -> DataFrame:
    """Tune random forest depth on a directory of CSV files with headers and score the test set."""
    passengers = read_csv(spark, source, infer_types=True, multi_line=multi_line)
    with_long_ids = passengers.withColumn(KEY, F.col(KEY).cast("long"))
    selection, scored, test_auc = tune_forest(with_long_ids, DEPTHS, FOREST_SIZES[:1])
    best_depth, _ = selection.winner
    log.info("depth %d was chosen; its test area is %.4f", best_depth, test_auc)
    return scored.withColumns(
        {"best_depth": F.lit(best_depth), "test_auc": F.lit(test_auc)}
    )


def forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search depth and tree count, including squared features, and report each combination."""
    tuning = tune_forest(
        read_passengers(spark, data_dir), DEPTHS, FOREST_SIZES, squares=True
    )
    n_labelled = tuning.scored.count()
    rows = []
    for params, cv_auc in tuning.selection.scores.items():
        is_best = params == tuning.selection.winner
        rows.append(
            (*params, n_labelled, cv_auc, is_best, tuning.test_auc if is_best else None)
        )
    return create_literal_df(spark, rows, GRID_SCHEMA)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a featurizer on the labelled rows and return every passenger's feature vector."""
    passengers = read_passengers(spark, data_dir)
    path = new_staging_path(spark, "featurizer")
    Featurizer(excludeCols=NON_FEATURE_COLUMNS).fit(filter_labelled(passengers)).save(
        path
    )
    vectors = FeaturizerModel.load(path).transform(passengers)
    return vectors.select(KEY, vector_to_array(F.col("features")).alias("features"))


def imputed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all rows using the numeric means and categorical modes of the labelled rows.

    The result is a human-readable view of the values used to build the feature vectors.
    """
    passengers = read_passengers(spark, data_dir)
    train = filter_labelled(passengers)
    mean_fills, mode_fills = run_concurrently(
        spark,
        [
            partial(
                compute_mean_fills, train, numeric_columns(train, NON_FEATURE_COLUMNS)
            ),
            partial(
                compute_string_mode_fills,
                train,
                text_columns(train, NON_FEATURE_COLUMNS),
            ),
        ],
    )
    return fill_missing(passengers, mean_fills | mode_fills)


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save frequency-ordered category codes on the labelled rows, then encode all rows."""
    passengers = read_passengers(spark, data_dir)
    output_cols = {
        name: f"{name}_index" for name in text_columns(passengers, NON_FEATURE_COLUMNS)
    }
    path = new_staging_path(spark, "codes")
    CategoryCodes.fit(filter_labelled(passengers), list(output_cols), "frequency").save(
        path
    )
    return (
        CategoryCodes.load(spark, path)
        .apply(passengers, output_cols)
        .select(KEY, *output_cols.values())
    )


def numeric_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute products and squares of the numeric features using a saved and reloaded stage."""
    passengers = read_passengers(spark, data_dir)
    numeric_cols = numeric_columns(passengers, NON_FEATURE_COLUMNS)
    path = new_staging_path(spark, "products")
    PairwiseProducts(inputCols=numeric_cols, includeSquares=True).save(path)
    expanded = PairwiseProducts.load(path).transform(passengers)
    return expanded.select(KEY, *product_names(numeric_cols, squares=True))


def text_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each string column's cardinality to help identify categorical features."""
    return count_distinct_values(read_passengers(spark, data_dir))


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passenger to the test set with probability 0.2, reproducibly across runs."""
    return split_random(
        read_passengers(spark, data_dir).select(KEY), KEY, TEST_FRACTION, SEED
    )
