"""Skew-safe helpers for joining lookup tables and aggregates back to a corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.joins import salted_left_join
from tablecraft.operators.keys import find_duplicate_keys, deduplicate_by_key
from tablecraft.workspace import materialize_as_parquet

# Broadcast threshold: the maximum measured size of a table, in fixed-size entries.
BROADCAST_SETTING = "tablecraft.llm.broadcastEntries"
BROADCAST_ENTRIES = 500_000

# The salts used by a key are tracked in a bitmask stored as a long, one bit per salt.
NUM_SALT_BUCKETS = 64


def materialize_with_broadcast_hint(
    df: DataFrame, label: str, entries_per_row: Column | None = None
) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is small. For joins on unique keys.

    ``entries_per_row`` gives the size of each row when rows contain arrays.
    """
    materialized = materialize_as_parquet(df, label)
    return (
        F.broadcast(materialized)
        if _is_broadcastable(materialized, entries_per_row)
        else materialized
    )


def skew_safe_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    row_id_col: str,
    entries_per_row: Column | None = None,
) -> DataFrame:
    """Left join on a possibly skewed key: broadcast ``lookup_df`` if small, otherwise salt."""
    if _is_broadcastable(lookup_df, entries_per_row):
        return df.join(F.broadcast(lookup_df), join_key, "left")
    return salted_left_join(df, lookup_df, join_key, row_id_col)


def with_group_aggregates(
    df: DataFrame, group_key: str, salt_by: str, *aggregates: Column, min_rows: int = 1
) -> DataFrame:
    """Add per-key aggregates to each row, like a window but without sending a key to one task.

    Rows are salted by ``salt_by``, and a key's aggregates are replicated only for the salts it
    uses. Adaptive query execution splits any partitions that are still too large. Rows are dropped
    if their key is null or has fewer than ``min_rows`` rows.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS)).cast("int")
    )
    salt_mask = F.expr("bit_or(shiftleft(1L, salt)) AS salts")
    n_rows = F.count("*").alias("n_rows")
    aggregated = (
        salted.groupBy(group_key)
        .agg(*aggregates, salt_mask, n_rows)
        .filter(F.col("n_rows") >= min_rows)
    )
    all_salts = F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.bit_get("salts", salt) == 1)
    replicated = aggregated.withColumn("salt", F.explode(used_salts)).drop(
        "salts", "n_rows"
    )
    return salted.join(replicated, [group_key, "salt"]).drop("salt")


def filter_most_frequent(
    df: DataFrame, count_col: str, max_rows: int, label: str
) -> DataFrame:
    """Filter by the lowest power-of-two count threshold that leaves at most ``max_rows`` rows.

    Unlike top-k, this keeps or drops ties together and collects only one count per power of two.
    """
    materialized = materialize_as_parquet(df, label)
    bit_length = F.length(F.bin(count_col)).alias("power")
    min_bit_length, cumulative_rows = 0, 0
    for n_bits, n_rows in sorted(
        materialized.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            min_bit_length = n_bits + 1
            break
    return materialized.filter(bit_length >= min_bit_length)


def deduplicate_by_id(df: DataFrame, id_col: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per id according to ``order_by``, and drop rows with a null id.

    Full rows are shuffled only if duplicate ids are found.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if find_duplicate_keys(non_null_df, [id_col]).isEmpty():
        return non_null_df
    return materialize_as_parquet(
        deduplicate_by_key(non_null_df, [id_col], order_by, keep="last"), "unique"
    )


def join_binary_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Inner join documents to their 0/1 labels, added as a boolean ``label`` column.

    Conflicting labels for a document resolve to 1. ``docs`` must not have a ``label`` column.
    """
    valid_labels = labels.filter(F.col(label).isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg((F.max(label) == 1).alias("label"))
    return docs.join(materialize_with_broadcast_hint(doc_labels, "labels"), "doc_id")


def _is_broadcastable(df: DataFrame, entries_per_row: Column | None) -> bool:
    n_entries = (
        df.count()
        if entries_per_row is None
        else df.agg(F.sum(entries_per_row)).first()[0] or 0
    )
    return n_entries <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_ENTRIES))
    )
