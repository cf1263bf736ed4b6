"""Tests for row numbering, deduplication, upserts and joins, including skewed keys."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.operators import alignment, joins, keys, ordering
from tablecraft.session import override_conf
from tests.comparison import assert_rows


def max_partition_fraction(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_row_numbers_are_consecutive_for_sparse_ids(table, slicing):
    ids = np.random.default_rng(3).choice(2**62, 500, replace=False).tolist()
    result_df = ordering.add_row_numbers(
        table([(i,) for i in ids], "id bigint"), [F.desc("id")], "no", 1
    )
    assert_rows(
        result_df,
        [
            (i, row_number)
            for row_number, i in enumerate(sorted(ids, reverse=True), start=1)
        ],
    )
    assert ordering.add_row_numbers(table([], "id int"), ["id"], "no").isEmpty()


def test_running_totals_accumulate_across_partitions(table, slicing):
    rows = [("hot" if i % 2 else [None, "a", "z"][i % 3], i, i % 7) for i in range(400)]
    group_totals = Counter()
    running_totals = Counter()
    expected = []
    for group, _, weight in rows:
        group_totals[group] += weight
    for group, position, weight in rows:
        expected.append(
            (group, position, weight, running_totals[group], group_totals[group])
        )
        running_totals[group] += weight
    df = table(reversed(rows), "g string, place int, w int")
    assert_rows(ordering.add_running_totals(df, ["g"], ["place"], ["w"]), expected)


def test_row_numbering_distributes_single_group_across_partitions(spark):
    df = spark.range(40_000).withColumn("g", F.lit("hot"))
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        assert (
            max_partition_fraction(
                ordering.add_row_numbers_by_group(df, ["g"], ["id"], "no")
            )
            < 0.2
        )


def test_pagination_has_no_overlaps_or_gaps(spark):
    df = spark.range(20).repartition(4)
    pages = [ordering.page(df, ["id"], offset, 8).collect() for offset in (0, 8, 16)]
    assert [row.id for rows in pages for row in rows] == list(range(20))


def test_join_by_position_pads_shorter_side_with_nulls(table, slicing):
    left_df = table([(30,), (10,), (20,)], "k int")
    right_df = table([("b",), ("a",)], "k string")
    result_df = alignment.join_by_position(left_df, right_df, ["k"], ["k"])
    assert result_df.columns == ["row_position", "left_k", "right_k"]
    assert_rows(result_df, [(0, 10, "a"), (1, 20, "b"), (2, 30, None)])
    right_only_df = alignment.join_by_position(
        table([], "k int"), right_df, ["k"], ["k"]
    )
    assert_rows(right_only_df, [(0, None, "a"), (1, None, "b")])


def test_deduplication_keeps_one_intact_row_per_key(table):
    rows = [
        ("old", "a", 1),
        (None, "a", 2),
        ("x", None, 5),
        ("y", None, 3),
        ("y", None, 3),
    ]
    df = table(rows, "v string, k string, place int")
    assert_rows(
        keys.deduplicate_by_key(df, ["k"], ["place"]), [("old", "a", 1), ("y", None, 3)]
    )
    assert_rows(
        keys.deduplicate_by_key(df, ["k"], ["place"], "last"),
        [(None, "a", 2), ("x", None, 5)],
    )
    assert_rows(keys.find_duplicate_keys(df, ["place"]), [(3, 2)])
    with pytest.raises(keys.DuplicateKeyError):
        keys.require_unique(df, ["k"])


def test_upsert_replaces_entire_row_including_nulls(table):
    target_df = table([(1, "a"), (2, "b")], "k int, v string")
    batch_df = table([(2, None), (3, "c")], "k int, v string")
    expected = [(1, "a", "kept"), (2, None, "replaced"), (3, "c", "inserted")]
    assert_rows(keys.upsert_by_key(target_df, batch_df, ["k"]), expected)
    assert_rows(keys.filter_new_keys(batch_df, target_df, ["k"]), [(3, "c")])


def test_merge_features_keeps_left_value_for_shared_columns(table):
    left_df = table([(1, "left"), (2, "left")], "id int, shared string")
    right_df = table(
        [(2, "right", 9), (3, "right", 9)], "id int, shared string, extra int"
    )
    assert_rows(joins.merge_features(left_df, right_df, "id"), [(2, "left", 9)])


def test_broadcast_full_join_matches_builtin_join(table):
    df = table([("a",), ("a",), ("b",), (None,)], "k string")
    lookup_df = table([("a", 1), ("c", 2), (None, 3)], "name string, v int")
    expected = df.join(lookup_df, df.k == lookup_df.name, "full").collect()
    assert_rows(joins.full_join_lookup(df, lookup_df, "k", "name"), expected)


def test_salted_join_matches_builtin_join_and_distributes_hot_keys(spark):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(6000).withColumn("k", join_key)
    lookup_df = spark.range(3000).select(
        F.col("id").alias("k"), (-F.col("id")).alias("v")
    )
    joined_df = joins.salted_left_join(df, lookup_df.hint("merge"), "k", "id")
    assert_rows(
        joined_df, df.join(lookup_df, "k", "left").select("id", "k", "v").collect()
    )
    with override_conf(spark, "spark.sql.adaptive.enabled", False):
        assert max_partition_fraction(joined_df) < 0.2


def test_salted_join_distributes_duplicate_rows_using_generated_ids(spark, table):
    df = joins.with_row_ids(spark.range(6000).selectExpr("7L AS k"), "row_id")
    lookup_df = table([(7, "seven")], "k long, v string").hint("merge")
    with override_conf(spark, "spark.sql.adaptive.enabled", False):
        assert (
            max_partition_fraction(joins.salted_left_join(df, lookup_df, "k", "row_id"))
            < 0.2
        )
