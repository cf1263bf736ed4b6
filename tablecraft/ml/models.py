"""Estimators that read a ``features`` vector; every fitted model adds a ``prediction`` column."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.execution import collect_bounded
from tablecraft.functions.columns import column
from tablecraft.ml.softmax import fit_softmax
from tablecraft.ml.stages import ClassLabels, RandomFourierFeatures, SoftmaxScores
from tablecraft.workspace import checkpoint

MAX_CLASSES = 1000
KERNEL_FEATURES = "kernel_features"

# Aggregating a curvature matrix per class saves most passes, which pays off on tall, narrow data.
MIN_CURVATURE_ROWS = 50_000
MAX_CURVATURE_CELLS = 2**20

# Random forests bootstrap per partition, so the partition count affects the model like a seed does.
PARTITIONS_SETTING = "tablecraft.trainingPartitions"
DEFAULT_PARTITIONS = "4"
# Training caches up to about 1 KB per row, and each task reads one cached partition.
ROWS_SETTING = "tablecraft.trainingRowsPerPartition"
DEFAULT_ROWS = "125000"


def num_training_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the configured partition count, raised as needed to meet the per-partition row limit."""
    min_partitions = int(spark.conf.get(PARTITIONS_SETTING, DEFAULT_PARTITIONS))
    return max(
        min_partitions,
        math.ceil(num_rows / int(spark.conf.get(ROWS_SETTING, DEFAULT_ROWS))),
    )


def materialize_training_data(
    df: DataFrame, key: str | None = None, num_rows: int | None = None
) -> DataFrame:
    """Checkpoint training data to shared storage in a fixed order, with the ``key`` column first.

    Rows are hash-partitioned and sorted within partitions by ``key`` (default: the first column),
    with the partition count derived from the row count. This makes training independent of input
    partitioning and cluster size, and resilient to executor loss. Pass ``num_rows`` to save a scan.
    """
    key = key or df.columns[0]
    num_rows = df.count() if num_rows is None else num_rows
    if not num_rows:
        raise ValueError("there are no usable rows to train on")
    num_partitions = num_training_partitions(df.sparkSession, num_rows)
    partitioned_df = df.repartition(num_partitions, column(key)).sortWithinPartitions(
        column(key)
    )
    return checkpoint(
        partitioned_df.select(*map(column, dict.fromkeys([key, *df.columns])))
    )


def filter_binary_labels(df: DataFrame, label: str) -> DataFrame:
    """Keep rows labelled 0 or 1 and set label metadata so Spark need not infer the class count."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return df.filter(column(label).isin(0, 1)).withMetadata(label, label_metadata)


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Replace numeric columns with a single ``features`` vector that can be reused across fits."""
    return _assembler(feature_cols).transform(df).drop(*feature_cols)


def build_assembler_pipeline(
    feature_cols: Sequence[str], estimator: Estimator
) -> Pipeline:
    """Prepend an assembler so the estimator and its model read named columns; nulls become NaN."""
    return Pipeline(stages=[_assembler(feature_cols), estimator])


def logistic_regression(
    label: str, cost: float | None = None, iterations: int = 1000
) -> Estimator:
    """Build a binary logistic regression with an intercept.

    If ``cost`` is set, apply the same L2 regularization as ``softmax_regression``.
    """
    if cost is not None:
        return _PenalisedLogistic(label, cost, iterations)
    return LogisticRegression(
        labelCol=label, family="binomial", maxIter=iterations, tol=1e-8
    )


def softmax_regression(
    label: str, cost: float = 1.0, iterations: int = 1000
) -> Estimator:
    """Build a multinomial logistic regression over the labels found in the training data.

    It minimizes ``cost`` times the summed log loss plus half the sum of the squared weights.
    """
    return _SoftmaxRegression(label, cost, iterations)


def random_forest(
    label: str, trees: int = 20, max_depth: int = 10, seed: int = 42
) -> Estimator:
    """Build a random forest classifier. Spark limits ``max_depth`` to 30."""
    # Cache each row's node ID to avoid traversing the tree from the root at every level.
    cache_params = {"cacheNodeIds": True, "checkpointInterval": -1}
    return RandomForestClassifier(
        labelCol=label, numTrees=trees, maxDepth=max_depth, seed=seed, **cache_params
    )


def linear_svm(label: str, iterations: int = 100) -> Estimator:
    """Build a linear SVM with hinge loss and an intercept."""
    return LinearSVC(labelCol=label, maxIter=iterations)


def rbf_svm(
    label: str, cost: float = 1.0, iterations: int = 100, **kernel_params: float
) -> Estimator:
    """Build an RBF-kernel SVM on standardized features.

    The kernel is approximated by ``RandomFourierFeatures``, which receives ``kernel_params``.
    """
    scaler = StandardScaler(
        inputCol="features", outputCol="standard_features", withMean=True
    )
    feature_map = RandomFourierFeatures(
        inputCol="standard_features", outputCol=KERNEL_FEATURES, **kernel_params
    )
    return Pipeline(
        stages=[scaler, feature_map, _SoftMarginSVM(label, cost, iterations)]
    )


def unscaled_rbf_svm(label: str, cost: float = 1.0, iterations: int = 100) -> Estimator:
    """Build an RBF-kernel SVM on unscaled features.

    Gamma is ``1 / (num_features * variance)``, where the variance is computed over all values in
    the training feature matrix.
    """
    return Pipeline(
        stages=[_VarianceScaledKernel(), _SoftMarginSVM(label, cost, iterations)]
    )


def least_squares(label: str) -> Estimator:
    """Build an OLS regression with an intercept, solved in one pass via the normal equations."""
    return LinearRegression(labelCol=label, solver="normal", maxIter=1000, tol=1e-14)


def save_model(model: PipelineModel, path: str, *, replace: bool = False) -> None:
    """Save a fitted model, failing if ``path`` already exists unless ``replace`` is set."""
    writer = model.write()
    (writer.overwrite() if replace else writer).save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model written by ``save_model``."""
    return PipelineModel.load(path)


def positive_probability() -> Column:
    """Return a binary classifier's probability for the positive class (label 1)."""
    return vector_to_array(F.col("probability"))[1]


def top_probability() -> Column:
    """Return the probability of the predicted class."""
    return F.array_max(vector_to_array(F.col("probability")))


def margin() -> Column:
    """Return the value of an SVM's decision function."""
    return vector_to_array(F.col("rawPrediction"))[1]


def _assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features", handleInvalid="keep"
    )


class _VarianceScaledKernel(Estimator):
    def _fit(self, dataset: DataFrame) -> Transformer:
        moments = Summarizer.metrics("count", "mean", "normL2").summary(
            F.col("features")
        )
        count, means, norms = dataset.select(moments).first()[0]
        variance = np.mean(norms.toArray() ** 2) / count - np.mean(means.toArray()) ** 2
        gamma = float(1 / (len(means) * variance)) if variance > 0 else 1.0
        return RandomFourierFeatures(
            inputCol="features", outputCol=KERNEL_FEATURES, gamma=gamma
        )


class _CostWeightedEstimator(Estimator):
    """Base estimator that converts ``cost`` (summed loss) to Spark's ``regParam`` (mean loss)."""

    def __init__(self, label: str, cost: float, iterations: int) -> None:
        super().__init__()
        self.label = label
        self.cost = cost
        self.iterations = iterations

    def solver_settings(self, num_rows: int) -> dict[str, object]:
        reg_param = 1 / (self.cost * max(num_rows, 1))
        return {
            "regParam": reg_param,
            "standardization": False,
            "maxIter": self.iterations,
        }


class _PenalisedLogistic(_CostWeightedEstimator):
    def _fit(self, dataset: DataFrame) -> Transformer:
        settings = self.solver_settings(dataset.count())
        return LogisticRegression(
            labelCol=self.label, family="binomial", **settings
        ).fit(dataset)


class _SoftMarginSVM(_CostWeightedEstimator):
    def _fit(self, dataset: DataFrame) -> Transformer:
        # Kernel features take about 1 KB per row, so leave caching them to LinearSVC.
        estimator = LinearSVC(labelCol=self.label, featuresCol=KERNEL_FEATURES)
        return estimator.setParams(**self.solver_settings(dataset.count())).fit(dataset)


class _SoftmaxRegression(_CostWeightedEstimator):
    def _fit(self, dataset: DataFrame) -> Transformer:
        class_counts_df = dataset.groupBy(column(self.label)).count()
        class_counts = dict(collect_bounded(class_counts_df, MAX_CLASSES, "classes"))
        labels = sorted(class_counts)
        class_index = F.array_position(F.lit(labels), column(self.label)) - 1
        model = self._solve(
            dataset, class_index, sum(class_counts.values()), len(labels)
        )
        label_decoder = ClassLabels(
            inputCol="class_index", outputCol="prediction", labels=labels
        )
        return PipelineModel([model, label_decoder])

    def _solve(
        self, dataset: DataFrame, class_index: Column, num_rows: int, num_classes: int
    ) -> Transformer:
        features = vector_to_array(F.col("features"))
        if num_rows >= MIN_CURVATURE_ROWS:
            num_features = dataset.select(F.size(features)).first()[0]
            if num_classes * (num_features + 1) ** 2 <= MAX_CURVATURE_CELLS:
                solution = fit_softmax(
                    dataset,
                    class_index,
                    features,
                    num_classes,
                    self.cost,
                    self.iterations,
                )
                weights, intercepts = (array.tolist() for array in solution)
                column_params = {"inputCol": "features", "outputCol": "class_index"}
                return SoftmaxScores(
                    weights=weights, intercepts=intercepts, **column_params
                )
        estimator = LogisticRegression(
            labelCol="_class",
            predictionCol="class_index",
            family="multinomial",
            **self.solver_settings(num_rows),
        )
        return estimator.fit(dataset.withColumn("_class", class_index))
