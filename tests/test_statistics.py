"""Tests for profiling operators, using NumPy and pandas as reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecraft.operators import correlation, distribution, histograms, profile
from tests.comparison import assert_rows

NAN, INF = math.nan, math.inf


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data in three groups (one null), with a third of the values identical."""
    rng = np.random.default_rng(1)
    values = np.round(rng.lognormal(3, 1, 900), 1)
    values[::3] = 20.0
    groups = rng.choice(np.array(["big", "big", "big", "small", None]), 900)
    return pd.DataFrame({"g": groups, "x": values})


def test_summarize_matches_pandas_per_group(table, slicing, skewed):
    missing_value_rows = [("big", None), ("big", NAN), ("big", INF)]
    df = table(
        [*skewed.itertuples(index=False), *missing_value_rows], "g string, `x.y` double"
    )
    result_df = distribution.summarize(df, by=["g"]).select(
        *"g n n_missing mean stddev min_value q1 median q3 max_value mode_value skewness".split()
    )
    expected = [
        (None if pd.isna(key) else key, len(x), 3 * (key == "big"), x.mean(), x.std())
        + (*x.quantile([0, 0.25, 0.5, 0.75, 1]), x.mode()[0], x.skew())
        for key, x in skewed.groupby("g", dropna=False).x
    ]
    assert_rows(result_df, expected)


def test_summarize_handles_empty_single_value_constant_and_tied_columns(table, slicing):
    rows = [(None, 5.0, 0.1, 2), (None, None, 0.1, 1), (NAN, None, 0.1, None)]
    df = table(rows, "empty double, single double, constant double, tied int")
    result_df = distribution.summarize(df).select(
        "column_name", "n", "mean", "stddev", "median", "mode_value", "skewness"
    )
    expected = [
        ("empty", 0, None, None, None, None, None),
        ("single", 1, 5.0, None, 5.0, 5.0, None),
        ("constant", 3, 0.1, 0.0, 0.1, 0.1, 0.0),
        ("tied", 2, 1.5, math.sqrt(0.5), 1.5, 1.0, None),
    ]
    assert_rows(result_df, expected, tolerance=1e-15)


def test_profiling_operators_handle_empty_input(table):
    df = table([], "a int, s string")
    assert_rows(distribution.describe(df), [("a", 0, *[None] * 7)])
    assert_rows(distribution.box_stats(df), [("a", 0, *[None] * 6, 0, 0)])
    assert_rows(distribution.approximate_quartiles(df), [("a", 0, None, None, None)])
    assert_rows(profile.count_distinct_values(df), [("s", 0, 0)])
    assert_rows(profile.profile_missing_values(df), [("a", 0, 0, 0), ("s", 0, 0, 0)])
    assert_rows(correlation.correlations(df, [("a", "a")]), [("a", "a", 0, None)])
    assert histograms.column_histograms(df, ["a"], 5).isEmpty()
    assert histograms.histogram_2d(df, "a", "s", 5).isEmpty()


def test_sums_beyond_64_bits_do_not_overflow(table):
    stats = distribution.describe(table([(2**62,)] * 4 + [(0,)], "x bigint")).first()
    assert stats.mean == pytest.approx(2**62 * 0.8)


def test_box_stats_match_reference_implementation(table, slicing, skewed):
    def compute_box_stats(x):
        q1, median, q3 = x.quantile([0.25, 0.5, 0.75])
        low = q1 - 1.5 * (q3 - q1)
        high = q3 + 1.5 * (q3 - q1)
        whiskers = min(x[x >= low].min(), q1), max(x[x <= high].max(), q3)
        return (
            len(x),
            x.mean(),
            q1,
            median,
            q3,
            *whiskers,
            (x < low).sum(),
            (x > high).sum(),
        )

    df = table(skewed.itertuples(index=False), "g string, x double")
    groups = skewed.groupby("g", dropna=False).x
    expected = [
        (None if pd.isna(key) else key, "x", *compute_box_stats(x)) for key, x in groups
    ]
    assert_rows(distribution.box_stats(df, by=["g"]), expected)


def test_box_stats_clamps_upper_whisker_to_q3(table):
    stats = distribution.box_stats(table([(1,), (1,), (1,), (100,)], "x int")).first()
    assert (stats.q3, stats.whisker_high, stats.outliers_high) == (25.75, 25.75, 1)


def test_approximate_quartiles_are_input_values_within_rank_tolerance(spark):
    df = spark.range(0, 300_000, numPartitions=7).select(F.pow("id", 2).alias("x"))
    result_rows = distribution.approximate_quartiles(
        df.withColumn("gap", F.lit(NAN))
    ).collect()
    x_stats, nan_stats = sorted(result_rows, key=lambda row: -row.n)
    assert (x_stats.n, tuple(nan_stats)) == (300_000, ("gap", 0, None, None, None))
    for name, probability in distribution.QUARTILES.items():
        rank = math.sqrt(x_stats[name])
        assert rank.is_integer() and abs(rank / 300_000 - probability) < 0.005


def test_histograms_match_numpy_and_keep_empty_bins(table, skewed):
    rows = [(x, 3.0, None) for x in [*skewed.x, NAN, None]]
    df = table(rows, "x double, constant double, empty double")
    expected = []
    for name, values in {"x": skewed.x, "constant": [3.0] * len(rows)}.items():
        counts, edges = np.histogram(values, 20)
        expected += [(name, i, edges[i], edges[i + 1], counts[i]) for i in range(20)]
    assert_rows(histograms.column_histograms(df, df.columns, 20), expected)


def test_histogram_2d_excludes_rows_with_missing_values(table):
    df = table([(0, 0), (1, 1), (4, 2), (99, None), (NAN, 99)], "a double, b double")
    r = np.corrcoef([0, 1, 4], [0, 1, 2])[0, 1]
    assert_rows(
        histograms.histogram_2d(df, "a", "b", 2),
        [(0, 0, 1, r), (0, 1, 1, r), (1, 1, 1, r)],
    )


def test_correlations_use_pairwise_complete_observations(table):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, 1.0, 0.1),
        (4.0, 7.0, 0.1),
        (5.0, NAN, 0.1),
        (None, 3.0, 9.0),
    ]
    df = table(rows, "a double, b double, c double").repartition(3)
    expected = [
        ("a", "b", 3, np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1]),
        ("a", "c", 4, None),
        ("b", "c", 4, np.corrcoef([2, 1, 7, 3], [0.1, 0.1, 0.1, 9])[0, 1]),
    ]
    assert_rows(
        correlation.correlations(df, [("a", "b"), ("a", "c"), ("b", "c")]), expected
    )


def test_values_are_ranked_by_count_then_code_point(table, slicing):
    values = ["b", "b", "a", "B", "", "\N{LATIN SMALL LETTER AE}", None]
    df = table([(value,) for value in values], "s string")
    ranked = profile.rank_value_counts(df).orderBy("frequency_rank").collect()
    assert [row.category for row in ranked] == [
        "b",
        "",
        "B",
        "a",
        "\N{LATIN SMALL LETTER AE}",
    ]
    assert [row.frequency_rank for row in ranked] == [1, 2, 3, 4, 5]
    assert_rows(profile.get_most_frequent_keys(df, ["s"], 2), [("b", 2), ("", 1)])
    assert_rows(profile.count_distinct_values(df), [("s", 5, 1)])


def test_rate_is_zero_for_group_without_matches(table):
    df = table([("a", 1.0), ("a", None), ("a", NAN), ("b", 0.0)], "g string, x double")
    rates_df = profile.rate_by_group(df, ["g"], F.col("x") == 1)
    assert_rows(rates_df, [("a", 3, 1, 100 / 3), ("b", 1, 0, 0.0)])
    assert_rows(profile.mean_by_group(df, ["g"], "x"), [("a", 3, 1.0), ("b", 1, 0.0)])
    assert_rows(profile.profile_missing_values(df), [("g", 0, 4, 2), ("x", 2, 4, 2)])
