"""Schema-driven featurization that produces one numeric feature vector per row."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import (
    column,
    numeric_columns,
    quote_identifier,
    text_columns,
)
from tablecraft.functions.numeric import double_or_null
from tablecraft.ml.stages import HasSquares, param, sized_vector
from tablecraft.operators.encoding import CategoryCodes
from tablecraft.operators.features import product_names, with_products
from tablecraft.operators.imputation import compute_mean_fills


class _FeaturizerParams(
    HasFeaturesCol, HasSquares, DefaultParamsReadable, DefaultParamsWritable
):
    """Params shared by ``Featurizer`` and ``FeaturizerModel``."""


class Featurizer(Estimator, _FeaturizerParams):
    """Learns a mean for each numeric column and frequency-ordered codes for each string column.

    Columns in ``excludeCols``, such as the ID and the label, are not used as features.
    """

    excludeCols = param(
        "excludeCols", "columns that are no features", TypeConverters.toListString
    )

    def __init__(self, **settings: Any) -> None:
        super().__init__()
        self._setDefault(excludeCols=[])
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> FeaturizerModel:
        excluded = self.getOrDefault(self.excludeCols)
        numeric_cols = numeric_columns(dataset, excluded)
        text_cols = text_columns(dataset, excluded)
        means = compute_mean_fills(dataset, numeric_cols) if numeric_cols else {}
        return FeaturizerModel(
            CategoryCodes.fit(dataset, text_cols, "frequency") if text_cols else None,
            numericCols=numeric_cols,
            fills=[float(means[name] or 0.0) for name in numeric_cols],
            textCols=text_cols,
            includeSquares=self.getIncludeSquares(),
            featuresCol=self.getFeaturesCol(),
        )


class FeaturizerModel(Model, _FeaturizerParams):
    """Adds a vector of pairwise products of imputed numerics, those numerics and category codes.

    Null and unseen categories map to code 0, the most frequent category in the training data.
    """

    numericCols = param(
        "numericCols", "the numeric features", TypeConverters.toListString
    )
    fills = param(
        "fills", "each numeric feature's training mean", TypeConverters.toListFloat
    )
    textCols = param("textCols", "the text features", TypeConverters.toListString)

    def __init__(self, codes: CategoryCodes | None = None, **settings: Any) -> None:
        super().__init__()
        self.codes = codes
        self._set(**settings)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_fills = zip(
            self.getOrDefault(self.numericCols), self.getOrDefault(self.fills)
        )
        imputed = {
            f"_number_{index}": F.coalesce(double_or_null(column(name)), F.lit(fill))
            for index, (name, fill) in enumerate(column_fills)
        }
        text_cols = self.getOrDefault(self.textCols)
        code_cols = {name: f"_code_{index}" for index, name in enumerate(text_cols)}
        encoded_df = (
            self.codes.apply(dataset, code_cols, unknown="first")
            if self.codes
            else dataset
        )
        include_squares = self.getIncludeSquares()
        expanded_df = with_products(
            encoded_df.withColumns(imputed), list(imputed), include_squares
        )
        feature_cols = [
            *product_names(list(imputed), include_squares),
            *imputed,
            *code_cols.values(),
        ]
        vector = sized_vector(
            F.array(*feature_cols), len(feature_cols), self.getFeaturesCol()
        )
        return expanded_df.select(*map(quote_identifier, dataset.columns), vector)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the category codes alongside the params."""
        return _FeaturizerModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the params and category codes."""
        return _FeaturizerModelReader(cls)


class _FeaturizerModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.codes:
            self.instance.codes.save(f"{path}/codes")


class _FeaturizerModelReader(DefaultParamsReader):
    def load(self, path: str) -> FeaturizerModel:
        model = super().load(path)
        if model.getOrDefault(model.textCols):
            model.codes = CategoryCodes.load(self.sparkSession, f"{path}/codes")
        return model
