"""Tests for row filtering, outlier removal, imputation, casting and projection."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import IntegerType, LongType, StructType

from tablecraft.operators import cleaning, imputation, outliers, projection
from tests.comparison import assert_rows

NAN = math.nan


def test_distinguishes_missing_values_from_sentinels(table):
    rows = [(1, 0.0, "a"), (2, NAN, "b"), (3, None, "c"), (4, 5.0, None)]
    df = table(rows, "id int, `x.y` double, s string")
    assert [row.id for row in cleaning.drop_incomplete(df).collect()] == [1]
    assert [row.id for row in cleaning.drop_sentinels(df, ["x.y"]).collect()] == [
        2,
        3,
        4,
    ]


def test_sequential_outlier_removal_recomputes_statistics_on_remaining_rows(table):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({name: rng.standard_t(2, 500) for name in "abc"}).assign(
        flat=0.1
    )
    sequential = pdf
    for name in "abc":
        sequential = sequential[
            (sequential[name] - sequential[name].mean()).abs() / sequential[name].std()
            - 3
            < 0.01
        ]
    z_scores = ((pdf - pdf.mean()).abs() / pdf.std())[list("abc")]
    single_pass = pdf[(z_scores - 3 < 0.01).all(axis=1)]
    df = table(pdf.itertuples(index=False), "a double, b double, c double, flat double")
    column_order = ["a", "flat", "b", "c"]
    assert len(sequential) != len(single_pass)
    assert_rows(
        outliers.drop_outliers(df.repartition(3), column_order),
        sequential.itertuples(index=False),
    )
    assert_rows(
        outliers.drop_outliers(df, column_order, in_turn=False),
        single_pass.itertuples(index=False),
    )


def test_outlier_pass_drops_no_rows_when_stddev_is_undefined(table):
    single_row_df = table([(7.0,)], "x double")
    assert_rows(
        outliers.trace_outlier_passes(single_row_df, ["x"]), [(1, "x", 1, 7.0, None, 1)]
    )
    assert_rows(
        outliers.trace_outlier_passes(table([], "x double"), ["x"]),
        [(1, "x", 0, None, None, 0)],
    )


def test_computes_fill_values_by_mode_skewness_and_max(table):
    rows = [(2, 1, 1, None), (1, 2, 2, None), (None, 3, 3, NAN), (None, 4.2, 50, None)]
    df = table(rows, "code int, even double, skewed double, empty double")
    statistics = imputation.ColumnStatistics(df, df.columns)
    assert statistics.modes(["code", "empty"]) == {"code": 1, "empty": None}
    assert statistics.by_skew(df.columns[1:], 1) == {
        "even": 2.6,
        "skewed": 2.5,
        "empty": None,
    }
    assert imputation.compute_max_fills(df, ["code", "empty"]) == {
        "code": 2,
        "empty": None,
    }


def test_approx_imputation_uses_observed_value_for_skewed_column(table):
    df = table(
        [(1, 1, None), (2, 2, None), (3.3, 50, None)], "a double, b double, c double"
    )
    fill_values = imputation.compute_approx_fills_by_skew(df, df.columns, 0.01)
    assert fill_values == {"a": pytest.approx(2.1), "b": 2.0, "c": None}


def test_fractional_fill_value_is_not_truncated_in_integer_column(table):
    df = table(
        [(None, NAN, None), (1, 1.0, "b"), (1, 1.0, "a")], "n int, x double, s string"
    )
    fill_values = {
        "n": 2.7,
        "x": None,
        **imputation.compute_string_mode_fills(df, ["s"]),
    }
    assert imputation.fill_missing(df, fill_values).first() == (2.7, None, "a")


def test_sparse_rows_are_dropped_before_imputation(table):
    df = table([(None, NAN, 1), (None, 2.0, 0), (1, 2.0, 3)], "a int, b double, c int")
    result_df = imputation.drop_sparse_and_fill(df, df.columns, max_missing=1)
    assert_rows(result_df, [(0, 2.0, 0, 1), (1, 2.0, 3, 0)])


def test_band_imputation_prefers_highest_lower_bound_then_narrowest_band(table):
    bands = [
        (10, None, 0.1),
        (20, 40, 0.2),
        (20, 30, 0.3),
        (20, None, 0.4),
        (50, 45, 0.5),
    ]
    people = [
        (None, 5),
        (None, 15),
        (9, 25),
        (None, 35),
        (None, 5000),
        (1, 25),
        (None, None),
    ]
    result_df = imputation.fill_from_band_table(
        table(people, "flag int, age int"),
        "flag",
        (0, 1),
        "age",
        table(bands, "band_low int, band_high int, rate double"),
        largest_edge=99,
    )
    no_match = (None, None, None)
    expected_bands = [
        no_match,
        (0.1, 10, None),
        (0.3, 20, 30),
        (0.2, 20, 40),
        (0.4, 20, None),
    ]
    expected_bands += [(1.0, None, None), no_match]
    assert_rows(
        result_df, [person + band for person, band in zip(people, expected_bands)]
    )


def test_cast_truncates_fractions_and_returns_null_for_invalid_values(table):
    df = table(
        [("63.0", -2.7), ("sixty", 1e30), (str(2**60 + 1), NAN)],
        "text string, x double",
    )
    result_df = projection.cast_columns(df, {"text": LongType(), "x": IntegerType()})
    assert_rows(result_df, [(63, -2), (None, None), (2**60 + 1, None)])


def test_conform_to_schema_reports_missing_columns(table):
    schema = StructType.fromDDL("b int, a int")
    with pytest.raises(ValueError, match="'b'"):
        projection.conform_to_schema(table([("1",)], "a string"), schema)


def test_projection_supports_positions_nested_paths_and_equality_filters(table):
    rows = [(" a\t ", (1, "x")), ("b", (2, "y"))]
    df = table(rows, '`"odd.name"` string, doc struct<k: int, v: string>')
    first_column_df = projection.strip_quotes_from_names(
        projection.select_by_position(df, [0])
    )
    assert projection.trim_string_columns(first_column_df).first().asDict() == {
        "odd.name": "a\t"
    }
    assert_rows(projection.find(df, {"doc.k": 2}, ["doc.v"]), [("y",)])
    assert projection.flatten_paths(df, {"key": "doc.k"}).columns == ["key"]
