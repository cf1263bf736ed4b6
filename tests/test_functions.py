"""Edge case tests for column expressions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.functions import columns, draws, nested, numeric, text

NAN, INF = math.nan, math.inf


@pytest.fixture
def evaluate(table):
    def evaluate_expression(column_fn, values, data_type):
        result_df = table([(value,) for value in values], f"x {data_type}").select(
            column_fn(F.col("x"))
        )
        return [row[0] for row in result_df.collect()]

    return evaluate_expression


def test_column_names_with_dots_spaces_and_backticks_are_treated_literally(table):
    df = table([(1, NAN, "t")], "`a.b` int, `c d` double, `e``f` string")
    assert columns.numeric_columns(df, exclude=["a.b"]) == ["c d"]
    assert columns.integer_columns(df) == ["a.b"]
    assert columns.text_columns(df) == ["e`f"]
    assert df.select(
        *[columns.nan_to_null(df, name) for name in df.columns]
    ).first() == (1, None, "t")


def test_finite_or_null_replaces_nan_and_infinities(evaluate):
    assert (
        evaluate(numeric.finite_or_null, [1.5, NAN, INF, -INF, None], "double")
        == [1.5] + [None] * 4
    )


def test_clip_returns_null_for_missing_values(evaluate):
    values = [-1.0, 2.0, 9.0, INF, NAN, None]
    assert evaluate(lambda x: numeric.clip(x, 0, 4), values, "double") == [
        0,
        2,
        4,
        4,
        None,
        None,
    ]
    assert evaluate(lambda x: numeric.clip(x, low=3), values, "double")[:4] == [
        3,
        3,
        9,
        INF,
    ]


def test_round_half_even_matches_numpy(evaluate):
    values = [1.015, 0.125, 0.135, 2.675, -0.125, 8012.445, 10036.144578313253]
    actual = evaluate(lambda x: numeric.round_half_even(x, 2), values, "double")
    assert actual == np.round(values, 2).tolist()


def test_band_lookup_uses_inclusive_bounds_and_returns_null_when_unmatched(evaluate):
    closed_bands = [(10, 12, 0.1), (15, 15, 0.2)]
    open_ended_bands = [(10, 12, 0.1), (15, None, 0.2)]
    values = [-(2**31), 9, 10, 12, 13, 15, 16, 2**31 - 1, None]
    expected_prefix = [None, None, 0.1, 0.1, None, 0.2]
    assert (
        evaluate(lambda x: numeric.lookup_band_rate(x, closed_bands), values, "int")
        == expected_prefix + [None] * 3
    )
    actual = evaluate(
        lambda x: numeric.lookup_band_rate(x, open_ended_bands), values, "int"
    )
    assert actual == expected_prefix + [0.2, 0.2, None]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            numeric.parse_integer,
            {"2015": 2015, " +7 ": 7, "2015.0": None, "3000000000": None},
        ),
        (
            numeric.parse_truncated_integer,
            {"40.75": 40, "-0.9": 0, "1e3": None, "4\t": None, "": None},
        ),
        (
            numeric.parse_finite,
            {"1.5e3": 1500, "1d": None, "NaN": None, "1e999": None, "?": None},
        ),
    ],
)
def test_numeric_parsing_is_strict(evaluate, parse, cases):
    assert evaluate(parse, list(cases), "string") == list(cases.values())


def test_tokenization_preserves_empty_tokens(evaluate):
    actual = evaluate(text.words, ["", " a  b\tc "], "string")
    assert actual == [[""], ["", "a", "", "b\tc", ""]]


def test_cell_text_cleaning_applies_steps_in_order(evaluate):
    nbsp = text.NO_BREAK_SPACE
    cells = [" \n4.6\t ", "12<i>est</i>", f"7 {nbsp}", "<0.5", "a<b<c>d"]
    cleaned = evaluate(text.clean_cell_text, cells, "string")
    assert cleaned == ["4.6", "12 est ", "7 ", "<0.5", "a d"]
    assert evaluate(
        text.strip_whitespace, [f"{nbsp}\n a  b\N{EM SPACE}"], "string"
    ) == ["a  b"]


def test_json_parsing_requires_exactly_one_object(evaluate):
    # These synthetic documents are intentionally invalid.
    invalid_docs = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '[{"a":1}]',
        '{"a":1',
        "{'a':1}",
    ]
    invalid_docs += ['{"a":1,"b":NaN}', '{"a":1}]', "null", "5", "", None]
    invalid_docs += ['{"a":1},null] junk', '{"a":1},{"_end_of_text":"0"}] junk']
    valid_docs = [' {"a":1,"b":[{}]}\r', '{"a":"1"}', "{}"]
    actual = evaluate(
        lambda x: nested.parse_json_object(x, "struct<a: int>"),
        valid_docs + invalid_docs,
        "string",
    )
    assert actual == [(1,), (None,), (None,)] + [None] * len(invalid_docs)


def test_map_from_entries_keeps_last_value_for_duplicate_keys(evaluate):
    entry_arrays = [[("a", 1), ("b", 2), (None, 3), ("a", None)], [("c", 4)], [], None]
    actual = evaluate(
        nested.map_from_entries_last_wins,
        entry_arrays,
        "array<struct<key: string, value: int>>",
    )
    assert actual == [{"b": 2, "a": None}, {"c": 4}, {}, {}]


def test_random_bits_are_independent_of_key_width_and_partitioning(spark):
    def collect_random_bits(df, purpose="test"):
        return dict(
            df.select("id", draws.random_bits_by_key(df, "id", 1, purpose)).collect()
        )

    keys_df = spark.range(200)
    assert collect_random_bits(keys_df) == collect_random_bits(
        keys_df.repartition(3).select(F.col("id").cast("int"))
    )
    assert not set(collect_random_bits(keys_df).values()) & set(
        collect_random_bits(keys_df, "fold").values()
    )


def test_gaussian_samples_are_standard_normal(spark):
    keys_df = spark.range(40_000)
    noise = keys_df.select(
        draws.to_standard_normal(draws.random_bits_by_key(keys_df, "id", 1, "noise"))
    ).toArrow()[0]
    values = noise.to_numpy()
    assert abs(values.mean()) < 0.02
    assert abs(values.std() - 1) < 0.02
    assert abs((abs(values) < 1).mean() - 0.6827) < 0.01
