"""Partition a corpus into size-limited shards using extendible hashing (Fagin et al., 1979).

A shard holds the documents whose hashed ids share a bit prefix. Only oversized buckets are split,
on the next bit, so all other shards keep their documents as the corpus grows. A document's shard
is determined by its id and the shard directory alone. Implemented entirely in Spark SQL.

A bucket's id is a 1 bit followed by its hash prefix: 1 is the whole corpus, and ``n`` splits into
``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import quote_identifier
from tablecraft.llm.lookups import skew_safe_left_join, materialize_with_broadcast_hint
from tablecraft.workspace import materialize_as_parquet

HASH_BITS = 60

# Number of split levels resolved in each pass over the document sizes.
BITS_PER_PASS = 12


def plan_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per shard: ``shard_id``, ``depth`` (prefix bits), ``n_docs`` and ``n_bytes``.

    Sizes are bytes of UTF-8 text, 0 for null. Rows with the same id, including null, hash to the
    same shard. A shard exceeds ``max_bytes`` only if a single id does, in which case it holds only
    that id. Empty buckets are omitted, so an empty table has no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes = docs.select(_hash("doc_id").alias("hash"), text_bytes().alias("n_bytes"))
    pending = materialize_as_parquet(sizes, "shard-sizes")
    leaf_buckets = []
    for max_depth in range(BITS_PER_PASS, HASH_BITS + 1, BITS_PER_PASS):
        buckets = materialize_as_parquet(
            _split_buckets(pending, max_depth - BITS_PER_PASS, max_depth, max_bytes),
            "buckets",
        )
        leaf_buckets.append(buckets.filter(~F.col("splits")).drop("splits"))
        oversized = buckets.filter("splits").select("shard_id")
        if oversized.isEmpty():
            break
        in_bucket = _bucket("hash", F.lit(max_depth)) == F.col("shard_id")
        pending = pending.join(
            materialize_with_broadcast_hint(oversized, "oversized"),
            in_bucket,
            "left_semi",
        )
    return reduce(DataFrame.union, leaf_buckets)


def build_shard_directory(shards: DataFrame) -> tuple[DataFrame, int]:
    """Index shards by a fixed-length hash prefix, returning the directory and its global depth.

    A shallower shard fills every ``slot`` that starts with its prefix. The directory is capped at a
    few slots per shard so that one huge document cannot inflate it; deeper shards share a slot.
    """
    n_shards, max_depth = shards.agg(F.count("*"), F.max("depth")).first()
    depth = min(max_depth or 0, n_shards.bit_length() + 1)
    free_bits = f"greatest({depth} - depth, 0)"
    first_slot = F.expr(
        f"shiftleft(shiftright(shard_id, greatest(depth - {depth}, 0)), {free_bits})"
    )
    slot = F.explode(
        F.sequence(first_slot, first_slot + F.expr(f"shiftleft(1L, {free_bits}) - 1"))
    )
    entries = shards.select(
        slot.alias("slot"), F.struct("shard_id", "depth").alias("to")
    )
    return (
        materialize_as_parquet(
            entries.groupBy("slot").agg(F.collect_list("to").alias("to")), "directory"
        ),
        depth,
    )


def assign_shards(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Add a ``shard_id`` to every row, replacing any existing column of that name.

    It is null for a document that hashes to a bucket that was empty when the shards were planned.
    """
    slots, depth = build_shard_directory(shards)
    rows = docs.select(
        F.struct(*map(quote_identifier, docs.drop("shard_id").columns)).alias("row"),
        _hash("doc_id").alias("hash"),
    ).withColumn("slot", _bucket("hash", F.lit(depth)))
    matches = F.filter(
        "to", lambda shard: _bucket("hash", shard.depth) == shard.shard_id
    )
    joined = skew_safe_left_join(rows, slots, "slot", "hash", F.size("to"))
    return joined.withColumn("shard_id", F.get(matches, 0).shard_id).select(
        "row.*", "shard_id"
    )


def write_shards(docs: DataFrame, output_dir: str, max_bytes: int) -> DataFrame:
    """Write each shard as one Parquet file under ``<output_dir>/shards``, and read them back.

    The shard plan is written to ``<output_dir>/plan``. Fails if either path already exists.
    """
    shards = plan_shards(docs, max_bytes)
    shards.write.parquet(f"{output_dir}/plan")
    assigned = assign_shards(docs, shards)
    assigned.repartition("shard_id").write.partitionBy("shard_id").parquet(
        f"{output_dir}/shards"
    )
    return docs.sparkSession.read.schema(assigned.schema).parquet(
        f"{output_dir}/shards"
    )


def text_bytes() -> Column:
    """Return the byte length of a document's text (0 for null), used to size shards."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def _bucket(hash_col: str, depth: Column) -> Column:
    return F.call_function(
        "shiftright", F.col(hash_col) + 2**HASH_BITS, HASH_BITS - depth
    )


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split the buckets at ``min_depth`` as far as needed, but not beyond ``max_depth``.

    Rows are aggregated once at ``max_depth``, and the totals are rolled up to each shallower depth.
    """

    def build_aggregates(
        n_docs: Column, min_hash_col: str, max_hash_col: str
    ) -> list[Column]:
        return [
            n_docs.alias("n_docs"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min(min_hash_col).alias("lowest"),
            F.max(max_hash_col).alias("highest"),
        ]

    deepest = sizes.groupBy(_bucket("hash", F.lit(max_depth))).agg(
        *build_aggregates(F.count("*"), "hash", "hash")
    )
    levels = deepest.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    buckets = levels.groupBy(
        _bucket("lowest", F.col("depth")).alias("shard_id"), "depth"
    ).agg(*build_aggregates(F.sum("n_docs"), "lowest", "highest"))
    should_split = (F.col("n_bytes") > max_bytes) & (F.col("lowest") < F.col("highest"))
    buckets = buckets.withColumn("splits", should_split).drop("lowest", "highest")
    parents = buckets.filter("splits").select(F.col("shard_id").alias("parent"))
    children = buckets.join(
        parents, F.shiftright("shard_id", 1) == F.col("parent"), "left"
    )
    is_reachable = (F.col("depth") == min_depth) | F.col("parent").isNotNull()
    return children.filter(
        is_reachable & (~F.col("splits") | (F.col("depth") == max_depth))
    ).drop("parent")
