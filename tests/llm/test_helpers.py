"""Tests for word hashing, skew-safe lookups and connected components."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecraft.llm.arrays import RaggedArray
from tablecraft.llm.components import connected_components, local_connected_components
from tablecraft.llm.lookups import (
    join_binary_labels,
    filter_most_frequent,
    with_group_aggregates,
)
from tablecraft.llm.words import split_alphanumeric, split_on_whitespace, slice_by_bytes
from tablecraft.session import override_conf
from tests.comparison import assert_rows
from tests.llm.corpus import LABEL_SCHEMA

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00 \n\x0b\xa0", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    words = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    flat_words = [word for row in expected for word in row]
    assert np.diff(words.bounds).tolist() == [len(row) for row in expected]
    assert (
        len(set(flat_words))
        == len(set(words.hashes))
        == len(set(zip(flat_words, words.hashes)))
    )


def test_split_alphanumeric_ignores_case_and_punctuation_across_scripts():
    def hash_words(text):
        return split_alphanumeric(pa.array([text])).hashes.tolist()

    assert hash_words("“Été” — ДА,\xa0x2!") == hash_words("été да x2")
    assert hash_words("“Été”") == hash_words("été")
    assert hash_words("日本語") == hash_words("日 本 語")


def test_slice_by_bytes_covers_batch_without_splitting_texts():
    texts = pa.array(["a" * 5, None, "b" * 50, "c", "d"])
    assert list(slice_by_bytes(texts, 10)) == [slice(0, 3), slice(3, 5)]


@given(st.lists(st.lists(st.integers(0, 4), max_size=6), min_size=1, max_size=6))
def test_distinct_deduplicates_within_each_row(rows):
    values = np.array([value for row in rows for value in row], np.uint64)
    actual = RaggedArray.of_sizes(
        values, np.array([len(row) for row in rows])
    ).distinct()
    assert [actual.row(i).tolist() for i in range(len(rows))] == [
        sorted(set(row)) for row in rows
    ]


def test_group_aggregates_distribute_hot_key_across_partitions(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with (
        override_conf(spark, "spark.sql.adaptive.enabled", False),
        override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        actual = with_group_aggregates(skewed_df, "key", "id", F.count("*").alias("n"))
        hot_key_rows = (
            actual.withColumn("task", F.spark_partition_id())
            .toPandas()
            .query("key == -1")
        )
    assert len(hot_key_rows) == 2000 and set(hot_key_rows.n) == {2000}
    assert hot_key_rows.task.value_counts().max() < 600


def test_filter_most_frequent_uses_power_of_two_cutoff(table):
    counts = table([(1,), (2,), (3,), (3,), (4,), (100,)], "n long")
    assert_rows(filter_most_frequent(counts, "n", 4, "counts"), [(4,), (100,)])
    assert filter_most_frequent(counts, "n", 6, "counts").count() == 6


def test_join_binary_labels_skips_missing_labels_and_deduplicates(documents, table):
    labels = table(
        [(1, 0, 0), (1, 0, 1), (2, 1, None), (None, 1, 1), (3, 1, 0)], LABEL_SCHEMA
    )
    docs = documents([(doc_id, "text", "aa") for doc_id in (1, 2, 3, 4, None)])
    assert_rows(
        join_binary_labels(docs, labels, "toxic").select("doc_id", "label"),
        [(1, True), (3, False)],
    )


def test_random_chain_and_star_form_two_connected_components(table):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 99))]
    expected = {node: 0 if node < 40 else 50 for edge in edges for node in edge}
    edges_df = table([(max(edge), min(edge)) for edge in edges], "node long, root long")
    assert_rows(
        connected_components(edges_df),
        [row for row in expected.items() if row[0] != row[1]],
    )
    roots = local_connected_components(100, *np.array(edges).T)
    assert {node: roots[node] for node in expected} == expected
