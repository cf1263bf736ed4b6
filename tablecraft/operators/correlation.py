"""Pairwise Pearson correlations and scatter plot data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, quote_identifier
from tablecraft.functions.numeric import finite_or_null
from tablecraft.literals import create_literal_df

ColumnPair = tuple[str, str]


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of complete pairs, or null if either column is constant.

    Spark's ``corr`` raises a division error on a constant column.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def correlations(df: DataFrame, pairs: Iterable[ColumnPair]) -> DataFrame:
    """Correlate each pair of columns over the ``n`` rows where both are finite, in one scan."""
    pairs = list(pairs)
    placeholders = [(index, None, None) for index in range(len(pairs))]
    placeholder_df = create_literal_df(
        df.sparkSession, placeholders, "pair int, x double, y double"
    ).coalesce(1)
    stats_df = (
        _explode_pairs(df, pairs)
        .union(placeholder_df)
        .groupBy("pair")
        .agg(
            F.count("x").alias("n"), pearson(F.col("x"), F.col("y")).alias("pearson_r")
        )
    )
    return stats_df.select(
        _pair_column_name(pairs, 0).alias("column_a"),
        _pair_column_name(pairs, 1).alias("column_b"),
        "n",
        "pearson_r",
    )


def scatter_points(df: DataFrame, x_col: str, measures: Sequence[str]) -> DataFrame:
    """Return the distinct points of each measure against ``x_col``, with their row count ``n``.

    ``pearson_r`` is computed over the input rows, not over the distinct points.
    """
    pairs = [(x_col, measure) for measure in measures]
    points_df = _explode_pairs(df, pairs).dropna()
    corr_df = points_df.groupBy("pair").agg(
        pearson(F.col("x"), F.col("y")).alias("pearson_r")
    )
    counts_df = points_df.groupBy("pair", "x", "y").agg(F.count("*").alias("n"))
    return counts_df.join(F.broadcast(corr_df), "pair").select(
        _pair_column_name(pairs, 1).alias("measure"),
        F.col("x").cast(df.schema[x_col].dataType).alias(x_col),
        F.col("y").alias("reading"),
        "n",
        "pearson_r",
    )


def _explode_pairs(df: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    """Return a ``(pair, x, y)`` row per input row and pair, nulling x and y unless both are finite."""
    names = dict.fromkeys(name for pair in pairs for name in pair)
    values_df = df.select(*[finite_or_null(column(name)).alias(name) for name in names])
    stack_args = ", ".join(
        f"{index}, {quote_identifier(a)}, {quote_identifier(b)}"
        for index, (a, b) in enumerate(pairs)
    )
    stacked_df = values_df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)"
    )
    x, y = F.col("x"), F.col("y")
    return stacked_df.withColumns(
        {"x": F.when(y.isNotNull(), x), "y": F.when(x.isNotNull(), y)}
    )


def _pair_column_name(pairs: Sequence[ColumnPair], side: int) -> Column:
    return F.get(F.lit([pair[side] for pair in pairs]), F.col("pair"))
