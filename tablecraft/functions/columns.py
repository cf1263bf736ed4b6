"""Helpers for quoting column names, selecting columns by type and handling NaN."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)


def quote_identifier(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote_identifier(name))


def nan_to_null_sql(name: str) -> str:
    """Return a SQL expression that casts a column to double and replaces NaN with null.

    Expressions over many columns are far cheaper to build as SQL strings than from Column objects.
    """
    return f"nanvl(CAST({quote_identifier(name)} AS DOUBLE), NULL)"


def prevent_inlining(expr: Column) -> Column:
    """Ensure an expensive expression, such as document parsing, is evaluated once per row.

    The optimizer inlines a column's definition into each filter on it. It cannot inline generator
    output, so the expression is wrapped in a generator. Use at most once per ``select``.
    """
    return F.explode_outer(F.array(expr))


def columns_of_type(
    df: DataFrame, data_type: type, exclude: Collection[str] = ()
) -> list[str]:
    """List the columns whose Spark type is an instance of ``data_type``, in schema order."""
    return [
        field.name
        for field in df.schema.fields
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """List the numeric columns. ``exclude`` typically contains the id and label columns."""
    return columns_of_type(df, NumericType, exclude)


def integer_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """List the integer columns."""
    return columns_of_type(df, IntegralType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """List the string columns."""
    return columns_of_type(df, StringType, exclude)


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a predicate that matches null and, for floating-point columns, NaN."""
    template = "{0} IS NULL OR isnan({0})" if _is_floating(df, name) else "{0} IS NULL"
    return F.expr(template.format(quote_identifier(name)))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null so that all missing values are null, preserving the column's type."""
    return (
        F.when(~is_missing(df, name), column(name))
        if _is_floating(df, name)
        else column(name)
    )


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))
