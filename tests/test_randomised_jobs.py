"""Tests for invariants of randomized jobs, which must also hold when failed tasks are retried."""

import math
from collections import Counter

import numpy as np
import pytest
from tablecraft.operators.ordering import add_row_numbers
from tablecraft.plans import flights, wine


def test_flight_sample_is_subset_of_source_rows(spark, built_dir):
    source_counts = Counter(map(repr, flights.read_flights(spark, built_dir).collect()))
    sample_counts = Counter(
        map(repr, flights.exact_sample(spark, built_dir, size=400).collect())
    )
    assert sample_counts.total() == 400 and sample_counts <= source_counts
    assert (
        Counter(map(repr, flights.exact_sample(spark, built_dir).collect()))
        == source_counts
    )


def test_approx_flight_quartiles_are_within_one_percent_rank_error(spark, built_dir):
    flights_pdf = flights.read_flights(spark, built_dir).toPandas()
    rows = flights.sketched_quartiles(spark, built_dir).collect()
    assert {row.column_name for row in rows} == {"day_of_week", "arr_delay"}
    for column_name, count, *quartiles in rows:
        values = flights_pdf[column_name][np.isfinite(flights_pdf[column_name])]
        assert count == len(values) and set(quartiles) <= set(values)
        for probability, value in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                (values < value).mean() - 0.01
                <= probability
                <= (values <= value).mean() + 0.01
            )


def test_noise_is_added_to_all_features_but_not_label(spark, built_dir):
    raw_pdf = wine.read_samples(spark, built_dir).toPandas().set_index("sample_id")
    noisy_pdf = wine.noisy_samples(spark, built_dir).toPandas().set_index("sample_id")
    noise = noisy_pdf - raw_pdf[noisy_pdf.columns]
    assert (noisy_pdf.isna() == raw_pdf[noisy_pdf.columns].isna()).all(axis=None)
    assert set(noise.pop("quality").dropna()) == {0}
    assert np.allclose(noise.std(), 1.2, atol=0.1) and np.allclose(
        noise.mean(), 0, atol=0.12
    )
