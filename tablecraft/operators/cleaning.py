"""Drop incomplete or invalid rows and clip values to a range."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, is_missing
from tablecraft.functions.numeric import clip

Limits = tuple[float | None, float | None]


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no null or NaN in ``columns`` (default: all columns)."""
    names = df.columns if columns is None else columns
    return ~reduce(operator.or_, [is_missing(df, name) for name in names], F.lit(False))


def count_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the null and NaN values per row across ``columns``."""
    return reduce(operator.add, [is_missing(df, name).cast("int") for name in columns])


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all columns)."""
    return df.filter(is_complete(df, columns))


def drop_sentinels(
    df: DataFrame, columns: Sequence[str], sentinel: object = 0
) -> DataFrame:
    """Drop rows where any of ``columns`` equals ``sentinel``. Missing values do not match."""
    for name in columns:
        df = df.filter(~column(name).eqNullSafe(sentinel))
    return df


def clip_columns(df: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    """Clip each column to its ``(low, high)``. None is unbounded; missing values stay missing."""
    return df.withColumns(
        {name: clip(column(name), *bounds) for name, bounds in limits.items()}
    )
