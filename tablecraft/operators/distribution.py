"""Exact quantiles, moments, modes and box plot statistics for many columns in a single scan.

Spark's ``percentile`` and ``mode`` collect all distinct values of a column in one task. This module
first aggregates to counts per distinct value, then uses ``add_running_totals`` to rank the values
across the cluster. Each statistic is then a regular aggregation over the ranked counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import numeric_columns, quote_identifier
from tablecraft.functions.numeric import finite_or_null
from tablecraft.literals import create_literal_df
from tablecraft.operators.joins import null_safe_join
from tablecraft.operators.ordering import add_running_totals
from tablecraft.operators.profile import count_column_values

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# This sketch size has a worst-case rank error of about 0.2%.
SKETCH_SIZE = 1600
SKETCHES_PER_MERGE = 1000

ValueCleaner = Callable[[Column], Column]


def summarize(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    usable: ValueCleaner = finite_or_null,
) -> DataFrame:
    """Return one row of summary statistics per group and numeric column.

    The statistics are ``n``, ``n_missing``, ``mean``, ``stddev`` (sample), ``min_value``, ``q1``,
    ``median``, ``q3`` (linearly interpolated), ``max_value``, ``mode_value`` (smallest on ties)
    and ``skewness`` (bias-adjusted). Values that ``usable`` maps to null count as missing.
    """
    ranked_df = ranked_values(df, columns, by, usable)
    value = F.col("value")
    weight = F.col("weight")
    n = F.col("n")
    mean = F.try_divide("amount_total", "weight_total")
    stats_df = ranked_df.groupBy(*map(quote_identifier, by), "column_name").agg(
        F.sum(weight).alias("n"),
        F.sum(F.col("rows") - weight).alias("n_missing"),
        F.max(mean).alias("mean"),
        F.sum(weight * F.pow(value - mean, 2)).alias("m2"),
        F.sum(weight * F.pow(value - mean, 3)).alias("m3"),
        F.min(value).alias("min_value"),
        *_quartiles(),
        F.max(value).alias("max_value"),
        F.max(F.struct(weight, (-value).alias("negated")))["negated"].alias(
            "negated_mode"
        ),
    )
    is_constant = F.col("min_value") == F.col("max_value")
    skew = F.try_divide(F.col("m3") / n, F.pow(F.col("m2") / n, 1.5))
    stddev = F.sqrt(F.col("m2") / (n - 1))
    adjusted_skew = skew * F.sqrt(n * (n - 1.0)) / (n - 2)
    return stats_df.withColumns(
        {
            "mean": F.when(is_constant, F.col("min_value")).otherwise(F.col("mean")),
            "stddev": F.when(n < 2, None).when(is_constant, 0.0).otherwise(stddev),
            "mode_value": 0.0 - F.col("negated_mode"),
            "skewness": F.when(n < 3, None)
            .when(is_constant, 0.0)
            .otherwise(adjusted_skew),
        }
    ).drop("m2", "m3", "negated_mode")


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return summarize(df, columns).select(
        "column_name", "n", "mean", "stddev", "min_value", *QUARTILES, "max_value"
    )


def box_stats(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return box plot statistics per group and column.

    Whiskers extend to the furthest values within 1.5 interquartile ranges of the box. Values
    beyond that are counted as ``outliers_low`` and ``outliers_high``.
    """
    ranked_df = ranked_values(df, columns, by)
    keys = [*by, "column_name"]
    quartiles_df = ranked_df.groupBy(*map(quote_identifier, keys)).agg(*_quartiles())
    # Ungrouped quartiles are one row per column, so broadcast them. Otherwise let AQE decide by size.
    joined_df = null_safe_join(
        ranked_df, quartiles_df if by else F.broadcast(quartiles_df), keys
    )
    value = F.col("value")
    weight = F.col("weight")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_low_outlier = value < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_high_outlier = value > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return joined_df.groupBy(*map(quote_identifier, keys)).agg(
        F.sum(weight).alias("n"),
        F.try_divide(F.sum("amount"), F.sum(weight)).alias("mean"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.min(F.when(~is_low_outlier, F.least(value, q1))).alias("whisker_low"),
        F.max(F.when(~is_high_outlier, F.greatest(value, q3))).alias("whisker_high"),
        F.sum(F.when(is_low_outlier, weight).otherwise(0)).alias("outliers_low"),
        F.sum(F.when(is_high_outlier, weight).otherwise(0)).alias("outliers_high"),
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str] | None = None, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Return each column's exact count of finite values and its quartiles from a KLL sketch.

    Only fixed-size sketches are shuffled, regardless of cardinality. They are merged in two stages
    so that no single task receives a sketch from every other task.
    """
    names = numeric_columns(df) if columns is None else columns
    values_df = df.selectExpr(
        f"spark_partition_id() div {SKETCHES_PER_MERGE} AS _tasks",
        *[
            f"CAST({quote_identifier(name)} AS DOUBLE) AS _{index}"
            for index, name in enumerate(names)
        ],
    )
    sketches = [
        F.kll_sketch_agg_double(finite_or_null(F.col(name)), sketch_size)
        for name in values_df.columns[1:]
    ]
    merged_df = (
        values_df.groupBy("_tasks")
        .agg(
            F.map_from_arrays(F.lit(list(names)), F.array(*sketches)).alias("sketches")
        )
        .select(F.explode("sketches").alias("column_name", "sketch"))
        .groupBy("column_name")
        .agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    n = F.coalesce(F.kll_sketch_get_n_double("sketch"), F.lit(0))
    quartiles = [
        F.when(
            n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(probability))
        ).alias(name)
        for name, probability in QUARTILES.items()
    ]
    names_df = create_literal_df(
        df.sparkSession, [(name,) for name in names], "column_name string"
    )
    return names_df.join(F.broadcast(merged_df), "column_name", "left").select(
        "column_name", n.alias("n"), *quartiles
    )


def ranked_values(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    usable: ValueCleaner = finite_or_null,
) -> DataFrame:
    """Return one row per group, column and distinct value, with its position in sort order.

    ``rows`` is the value's frequency. ``weight`` equals ``rows``, or 0 for missing values, and
    ``amount`` is ``weight * value``. Running totals are added for ``weight`` and ``amount``.
    """
    counts_df = count_column_values(
        df, numeric_columns(df, by) if columns is None else columns, "double", by
    )
    value = usable(F.col("value"))
    row_count = F.col("rows")
    weighted_df = counts_df.withColumnRenamed("n", "rows").withColumns(
        {
            "value": value,
            "weight": F.nvl2(value, row_count, F.lit(0)),
            "amount": value * row_count,
        }
    )
    return add_running_totals(
        weighted_df, [*by, "column_name"], ["value"], ["weight", "amount"]
    )


def quantile(share: float) -> Column:
    """Aggregate ``ranked_values`` rows to the exact quantile at position ``(n - 1) * share``."""
    position = (F.col("weight_total") - 1) * share
    lower, upper = (
        F.max(F.when(F.col("weight_before") <= rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)


def _quartiles() -> list[Column]:
    return [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
