"""Equal-width histograms in one and two dimensions.

The first pass computes value ranges and the second counts rows per bin. Only bin counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import column
from tablecraft.functions.numeric import finite_or_null
from tablecraft.literals import create_literal_df
from tablecraft.operators.correlation import pearson


class HistogramSpec(NamedTuple):
    """The expression to bin (null for excluded rows) and the number of bins."""

    values: Column
    bins: int


class _Axis(NamedTuple):
    low: float
    high: float
    bins: int

    @classmethod
    def spanning(cls, low: float, high: float, bins: int) -> _Axis:
        return cls(low - 0.5, high + 0.5, bins) if low == high else cls(low, high, bins)

    def edge(self, index: int) -> float:
        return self.low + index * (self.high - self.low) / self.bins

    def bin_of(self, value: Column) -> Column:
        index = F.floor((value - self.low) * self.bins / (self.high - self.low))
        return F.when(value.isNotNull(), F.least(index, F.lit(self.bins - 1))).cast(
            "int"
        )


def histograms(df: DataFrame, specs: Mapping[str, HistogramSpec]) -> DataFrame:
    """Compute a histogram of each series' finite values over its own range, including empty bins.

    The last bin includes its upper edge, and a constant series gets a range of width 1. Every row
    includes ``series_n`` and ``series_mean``. A series with no finite values produces no rows.
    """
    values_df = df.select(
        *[finite_or_null(spec.values) for spec in specs.values()]
    ).toDF(*specs)
    series_stats = values_df.agg(
        *[
            F.array(F.min(value), F.max(value), F.avg(value))
            for value in map(column, specs)
        ]
    ).first()
    bin_rows, bin_exprs = [], {}
    for (name, spec), (low, high, mean) in zip(specs.items(), series_stats):
        bin_exprs[name] = F.lit(None)
        if low is not None:
            axis = _Axis.spanning(low, high, spec.bins)
            bin_exprs[name] = axis.bin_of(column(name))
            bin_rows += [
                (name, i, axis.edge(i), axis.edge(i + 1), mean, 0)
                for i in range(spec.bins)
            ]
    schema = "series string, bin int, bin_low double, bin_high double, series_mean double, n int"
    binned_df = values_df.select(
        *[expr.cast("int").alias(name) for name, expr in bin_exprs.items()]
    )
    binned_df = binned_df.unpivot([], None, "series", "bin").filter(
        F.col("bin").isNotNull()
    )
    counts_df = (
        create_literal_df(df.sparkSession, bin_rows, schema)
        .unionByName(binned_df.withColumn("n", F.lit(1)), allowMissingColumns=True)
        .groupBy("series", "bin")
        .agg(
            F.max("bin_low").alias("bin_low"),
            F.max("bin_high").alias("bin_high"),
            F.sum("n").alias("n"),
            F.max("series_mean").alias("series_mean"),
        )
    )
    return counts_df.withColumn(
        "series_n", F.sum("n").over(Window.partitionBy("series"))
    )


def column_histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Return the histogram of each column as ``(measure, bin, bin_low, bin_high, n)`` rows."""
    counts_df = histograms(
        df, {name: HistogramSpec(column(name), bins) for name in columns}
    )
    return counts_df.select(
        F.col("series").alias("measure"), "bin", "bin_low", "bin_high", "n"
    )


def histogram_2d(df: DataFrame, first: str, second: str, bins: int) -> DataFrame:
    """Return the non-empty bins of a 2D histogram of two columns, with their Pearson correlation."""
    x, y = F.col("x"), F.col("y")
    points_df = df.select(
        finite_or_null(column(first)).alias("x"),
        finite_or_null(column(second)).alias("y"),
    ).dropna()
    *bounds, correlation = points_df.agg(
        F.min(x), F.max(x), F.min(y), F.max(y), pearson(x, y)
    ).first()
    x_low, x_high, y_low, y_high = (bound or 0.0 for bound in bounds)
    grouped = points_df.groupBy(
        _Axis.spanning(x_low, x_high, bins).bin_of(x).alias(f"{first}_bin"),
        _Axis.spanning(y_low, y_high, bins).bin_of(y).alias(f"{second}_bin"),
    )
    return grouped.agg(
        F.count("*").alias("n"), F.lit(correlation).cast("double").alias("pearson_r")
    )
