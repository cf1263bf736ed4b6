"""Data profiling: table shapes, missing values, value counts and rates by group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import (
    column,
    is_missing,
    nan_to_null,
    quote_identifier,
    text_columns,
)
from tablecraft.literals import create_literal_df
from tablecraft.operators.cleaning import is_complete
from tablecraft.operators.ordering import get_top_n, add_row_numbers_by_group


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and columns of each named table."""
    shapes = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, shapes)


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count null and NaN values per column, along with the total and complete row counts."""
    missing_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_missing(df, name)).alias("n_missing"),
        )
        for name in df.columns
    ]
    totals = df.agg(
        F.array(*missing_counts).alias("gaps"),
        F.count("*").alias("n_rows"),
        F.count_if(is_complete(df)).alias("n_complete"),
    )
    return totals.select(F.inline("gaps"), "n_rows", "n_complete")


def count_column_values(
    df: DataFrame, columns: Sequence[str], value_type: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each ``value`` per column and group, in a single scan.

    Without ``group_by``, every column also gets a placeholder null value with a count of 0, so
    that an empty table still reports all its columns.
    """
    group_keys = [quote_identifier(name) for name in group_by]
    values_sql = ", ".join(
        f"CAST({quote_identifier(name)} AS {value_type})" for name in columns
    )
    # Grouping by column index is nearly twice as fast as grouping by column name.
    unpivoted = df.selectExpr(
        *group_keys, f"posexplode(array({values_sql})) AS (_place, value)"
    )
    name = F.get(F.lit(list(columns)), F.col("_place")).alias("column_name")
    counts_by_index = unpivoted.groupBy(*group_keys, "_place", "value").agg(
        F.count("*").alias("n")
    )
    counts = counts_by_index.select(*group_keys, name, "value", "n")
    if group_by:
        return counts
    placeholders = create_literal_df(
        df.sparkSession, [(name, None, 0) for name in columns], counts.schema
    )
    return counts.union(placeholders.coalesce(1))


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count each non-null ``category`` per column; defaults to the string columns."""
    counts = count_column_values(
        df, text_columns(df) if columns is None else columns, "string"
    )
    return counts.filter(F.col("value").isNotNull()).withColumnRenamed(
        "value", "category"
    )


def rank_value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``frequency_rank`` to ``value_counts``: 1 for the mode, ties in code point order."""
    counts = value_counts(df, columns)
    order_by = [F.desc("n"), "category"]
    return add_row_numbers_by_group(
        counts, ["column_name"], order_by, "frequency_rank", start=1
    )


def get_most_frequent_keys(
    df: DataFrame, keys: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the top ``limit`` non-missing keys by count ``n``, breaking ties by ascending key."""
    key_columns = [quote_identifier(name) for name in keys]
    counts = (
        df.filter(is_complete(df, keys))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n"))
    )
    return get_top_n(counts, [F.desc("n"), *key_columns], limit)


def count_distinct_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return exact non-null cardinality and null count per column; defaults to string columns."""
    counts = count_column_values(
        df, text_columns(df) if columns is None else columns, "string"
    )
    return counts.groupBy("column_name").agg(
        F.count("value").alias("n_distinct"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
    )


def mean_by_group(df: DataFrame, group_by: Sequence[str], measure: str) -> DataFrame:
    """Return each group's row count ``n`` and mean of ``measure``, ignoring null and NaN."""
    return df.groupBy(*map(column, group_by)).agg(
        F.count("*").alias("n"),
        F.avg(nan_to_null(df, measure)).alias(f"average_{measure}"),
    )


def rate_by_group(
    df: DataFrame, group_by: Sequence[str], condition: Column
) -> DataFrame:
    """Return ``n_rows``, ``n_matches`` and ``percent`` matching per group; supports streaming."""
    counts = df.groupBy(*map(column, group_by)).agg(
        F.count("*").alias("n_rows"), F.count_if(condition).alias("n_matches")
    )
    return counts.withColumn("percent", 100.0 * F.col("n_matches") / F.col("n_rows"))
