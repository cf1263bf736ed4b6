"""Join helpers, including skew-resistant joins for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.execution import estimate_size_bytes
from tablecraft.functions.columns import column, quote_identifier
from tablecraft.workspace import materialize_as_parquet

SMALL_LOOKUP_BYTES = 2**20

# A key is hot if it has at least 1 / HOT_KEY_DIVISOR of the rows, which bounds the hot key count.
HOT_KEY_DIVISOR = 1000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join using null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {name: f"_group_{index}" for index, name in enumerate(keys)}
    conditions = [
        column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def merge_features(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two feature tables on ``key``, keeping the left value of overlapping columns."""
    overlapping_columns = [
        name for name in right.columns if name in left.columns and name != key
    ]
    return left.join(right.drop(*overlapping_columns), key)


def full_join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, lookup_key: str
) -> DataFrame:
    """Full outer join to a lookup table, keeping both key columns.

    Spark cannot broadcast a full outer join and would shuffle ``df`` on a skewed, low-cardinality
    key. For a small lookup, a broadcast left join unioned with the unmatched lookup rows gives the
    same result.
    """
    condition = column(key) == column(lookup_key)
    if estimate_size_bytes(lookup) > SMALL_LOOKUP_BYTES:
        return df.join(lookup, condition, "full")
    matched_keys = (
        df.join(F.broadcast(lookup), condition, "left_semi")
        .select(quote_identifier(key))
        .distinct()
    )
    unmatched_lookup = lookup.join(F.broadcast(matched_keys), condition, "left_anti")
    enriched = df.join(F.broadcast(lookup), condition, "left")
    return enriched.unionByName(unmatched_lookup, allowMissingColumns=True)


def with_row_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique row ID and materialize as Parquet, so later scans can prune columns."""
    return materialize_as_parquet(
        df.withColumn(output_col, F.monotonically_increasing_id()), "identified"
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Left join to a lookup that is too large to broadcast, salting the hot keys of ``df``.

    A key (including null) with ``s`` thousandths of the rows is spread over ``s + 1`` salts, and
    its lookup row is replicated once per salt. The salt is derived from ``row_id_col``, so it is
    deterministic across task retries. Use ``with_row_ids`` if ``df`` has no row ID column.
    """
    key_counts = df.groupBy(quote_identifier(key)).count()
    salts_per_key = F.floor(F.col("count") * HOT_KEY_DIVISOR / max(df.count(), 1)) + 1
    hot_keys = F.broadcast(
        key_counts.select(quote_identifier(key), salts_per_key.alias("_salts")).filter(
            F.col("_salts") > 1
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(column(row_id_col))
    salted_df = null_safe_join(df, hot_keys, [key], "left").withColumn(
        "_salt", F.pmod(row_hash, n_salts)
    )
    salted_lookup = null_safe_join(lookup, hot_keys, [key], "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined = salted_df.join(salted_lookup.drop("_salts"), [key, "_salt"], "left")
    lookup_columns = [name for name in lookup.columns if name != key]
    return joined.select(*map(quote_identifier, df.columns + lookup_columns))
