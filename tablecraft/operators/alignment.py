"""Positional joins for DataFrames without a common join key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablecraft.execution import run_concurrently
from tablecraft.operators.ordering import Order, add_row_numbers

POSITION_COLUMN = "row_position"


def join_by_position(
    left: DataFrame, right: DataFrame, left_order: Order, right_order: Order
) -> DataFrame:
    """Full outer join two DataFrames on row number, prefixing columns with ``left_`` or ``right_``.

    The shorter DataFrame's columns are null in unmatched rows.
    """

    def number_and_prefix(df: DataFrame, order: Order, prefix: str) -> DataFrame:
        prefixed_cols = [f"{prefix}_{name}" for name in df.columns]
        return add_row_numbers(df, order, f"_{POSITION_COLUMN}").toDF(
            *prefixed_cols, POSITION_COLUMN
        )

    numbered_left_df, numbered_right_df = run_concurrently(
        left.sparkSession,
        [
            lambda: number_and_prefix(left, left_order, "left"),
            lambda: number_and_prefix(right, right_order, "right"),
        ],
    )
    return numbered_left_df.join(numbered_right_df, POSITION_COLUMN, "full")
