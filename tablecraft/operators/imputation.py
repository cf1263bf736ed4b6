"""Imputation of missing values (null or NaN).

Fill values are first computed as a small mapping from column name to value, then applied with
``fill_missing``. This allows values computed on training data to be reused on new data.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, nan_to_null, quote_identifier
from tablecraft.functions.numeric import (
    Band,
    lookup_band_rate,
    valid_or_default,
    double_or_null,
)
from tablecraft.operators.cleaning import count_missing
from tablecraft.operators.distribution import summarize
from tablecraft.operators.profile import value_counts

SKEWNESS_THRESHOLD = 0.5

FillValues = dict[str, Any]


def fill_missing(df: DataFrame, fills: Mapping[str, Any]) -> DataFrame:
    """Replace missing values with each column's fill value. A float fill widens an integer column."""
    return df.withColumns(
        {
            name: F.coalesce(nan_to_null(df, name), F.lit(value))
            for name, value in fills.items()
        }
    )


def nullify_above(df: DataFrame, columns: Sequence[str], limit: float) -> DataFrame:
    """Set values above ``limit`` to null so that imputation also replaces invalid codes."""
    return df.withColumns(
        {name: F.when(column(name) <= limit, column(name)) for name in columns}
    )


def compute_max_fills(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return each column's maximum as its fill value."""
    return dict(
        zip(
            columns, df.agg(*[F.max(nan_to_null(df, name)) for name in columns]).first()
        )
    )


def compute_mean_fills(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return each column's mean as its fill value."""
    return dict(
        zip(
            columns, df.agg(*[F.avg(nan_to_null(df, name)) for name in columns]).first()
        )
    )


def compute_string_mode_fills(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return each string column's mode, choosing the first in code point order on ties."""
    mode_expr = F.min_by("category", F.struct(-F.col("n"), "category"))
    modes = dict(
        value_counts(df, columns).groupBy("column_name").agg(mode_expr).collect()
    )
    return {name: modes.get(name) for name in columns}


class ColumnStatistics:
    """Computes exact statistics of numeric columns in one scan and derives fill values from them."""

    def __init__(self, df: DataFrame, columns: Sequence[str]) -> None:
        rows = summarize(df, columns, usable=double_or_null).collect()
        self._of: dict[str, Row] = {row.column_name: row for row in rows}

    def modes(self, columns: Sequence[str]) -> FillValues:
        """Return each column's mode, choosing the smallest value on ties."""
        column_modes = {name: self._of[name].mode_value for name in columns}
        return {
            name: int(mode) if mode is not None and mode.is_integer() else mode
            for name, mode in column_modes.items()
        }

    def rounded_means(self, columns: Sequence[str], decimals: int) -> FillValues:
        """Return each column's mean, rounded half to even."""
        column_means = {name: self._of[name].mean for name in columns}
        return {
            name: None if mean is None else float(np.round(mean, decimals))
            for name, mean in column_means.items()
        }

    def by_skew(self, columns: Sequence[str], decimals: int) -> FillValues:
        """Return the rounded mean for symmetric columns and the median for skewed columns."""
        return {
            name: self._of[name].median if _is_skewed(self._of[name].skewness) else mean
            for name, mean in self.rounded_means(columns, decimals).items()
        }


def compute_approx_fills_by_skew(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> FillValues:
    """Return the mean for symmetric columns and an approximate median for skewed columns.

    Unlike ``ColumnStatistics``, this shuffles only one small sketch per task. Symmetry is measured
    by population skewness.
    """
    accuracy = round(1 / rank_error)
    values = [double_or_null(column(name)) for name in columns]
    stats = df.agg(
        *[
            F.array(F.skewness(x), F.avg(x), F.percentile_approx(x, 0.5, accuracy))
            for x in values
        ]
    ).first()
    return {
        name: median if _is_skewed(skewness) else mean
        for name, (skewness, mean, median) in zip(columns, stats)
    }


def drop_sparse_and_fill(
    df: DataFrame, columns: Sequence[str], max_missing: int, fill_value: object = 0
) -> DataFrame:
    """Drop rows with more than ``max_missing`` missing values and impute the remaining rows.

    Adds ``n_filled``, the number of values imputed in each row.
    """
    counted_df = df.withColumn("n_filled", count_missing(df, columns))
    return fill_missing(
        counted_df.filter(F.col("n_filled") <= max_missing),
        dict.fromkeys(columns, fill_value),
    )


def lookup_rate_by_group_and_band(
    group: Column, value: Column, bands_by_group: Mapping[object, Sequence[Band]]
) -> Column:
    """Look up the rate for ``value`` in its group's bands; null if the group has no bands."""
    return F.coalesce(
        *[
            F.when(group == key, lookup_band_rate(value, bands))
            for key, bands in bands_by_group.items()
        ]
    )


def fill_from_band_table(
    df: DataFrame,
    flag_col: str,
    valid_values: Collection[object],
    lookup_col: str,
    bands_df: DataFrame,
    largest_edge: int,
) -> DataFrame:
    """Add ``rate``, taken from ``flag_col`` if valid, else from the band containing ``lookup_col``.

    ``bands_df`` has ``band_low``, ``band_high`` (null if unbounded) and ``rate``, with integer
    bounds from 0 to ``largest_edge``. Overlaps resolve to the highest lower bound, then the lowest
    upper bound. Bands are expanded to one row per possible value, so the broadcast lookup table has
    at most ``largest_edge + 2`` rows and the range join becomes an equi-join. The output also
    includes ``band_low`` and ``band_high``.
    """
    overflow_key = F.lit(largest_edge + 1)
    low = F.col("band_low")
    high = F.coalesce("band_high", overflow_key)
    exploded_df = bands_df.filter(low <= high).withColumn(
        "_point", F.explode(F.sequence(low, high))
    )
    best_band = F.min_by(
        F.struct("rate", "band_low", "band_high"), F.struct(-low, high)
    )
    lookup_df = (
        exploded_df.groupBy("_point")
        .agg(best_band.alias("_band"))
        .select("_point", "_band.*")
    )
    is_valid = F.coalesce(column(flag_col).isin(*valid_values), F.lit(False))
    join_key = F.when(
        ~is_valid & column(lookup_col).isNotNull(),
        F.least(column(lookup_col), overflow_key),
    )
    joined_df = df.join(F.broadcast(lookup_df), join_key == F.col("_point"), "left")
    rate = valid_or_default(column(flag_col), valid_values, F.col("rate"))
    return joined_df.select(
        *map(quote_identifier, df.columns), rate.alias("rate"), "band_low", "band_high"
    )


def _is_skewed(skewness: float | None) -> bool:
    return skewness is not None and abs(skewness) >= SKEWNESS_THRESHOLD
