"""Key-based deduplication, uniqueness checks and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import quote_identifier

Keep = Literal["first", "last"]


class DuplicateKeyError(ValueError):
    """Raised when a table contains duplicate keys."""


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep: Keep = "first"
) -> DataFrame:
    """Keep the first or last row per key by ``order_by``, treating null as a regular key value.

    Map-side partial aggregation reduces rows before the shuffle, so a hot key costs no more than
    any other.
    """
    agg_func = {"first": F.min_by, "last": F.max_by}[keep]
    values = F.struct(
        *[quote_identifier(name) for name in df.columns if name not in keys]
    )
    selected_row = agg_func(values, F.struct(*map(quote_identifier, order_by))).alias(
        "_row"
    )
    deduplicated = df.groupBy(*map(quote_identifier, keys)).agg(selected_row)
    return deduplicated.select(*map(quote_identifier, keys), "_row.*").select(
        *map(quote_identifier, df.columns)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row counts as ``n_rows``."""
    counts = df.groupBy(*map(quote_identifier, keys)).agg(F.count("*").alias("n_rows"))
    return counts.filter(F.col("n_rows") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with a few examples if any key is duplicated."""
    if examples := find_duplicate_keys(df, keys).take(5):
        raise DuplicateKeyError(
            f"repeated keys, for example {[row.asDict() for row in examples]}"
        )


def filter_new_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target, reading only the target's key columns."""
    return source.join(
        target.select(*map(quote_identifier, keys)), list(keys), "left_anti"
    )


def upsert_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing matched rows entirely.

    Both inputs must have unique, non-null keys. The ``action`` column marks each row as
    'inserted', 'replaced' or 'kept'.
    """
    key_columns = [quote_identifier(name) for name in keys]
    values = F.struct(
        *[quote_identifier(name) for name in target.columns if name not in keys]
    )
    joined = target.select(*key_columns, values.alias("_old")).join(
        source.select(*key_columns, values.alias("_new")), list(keys), "full"
    )
    old, new = F.col("_old"), F.col("_new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise("replaced")
    )
    merged = joined.select(
        *key_columns, F.coalesce(new, old).alias("_row"), action.alias("action")
    )
    return merged.select(*key_columns, "_row.*", "action")
