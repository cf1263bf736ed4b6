"""Order store keyed by customer and order ID, with a secondary index on category and date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.execution import run_concurrently
from tablecraft.operators.keys import deduplicate_by_key
from tablecraft.operators.ordering import add_row_numbers, add_row_numbers_by_group
from tablecraft.sources.batches import BatchTable
from tablecraft.sources.files import read_csv_by_name
from tablecraft.sources.keyed import PartitionedKeyedTable, KeyedTable
from tablecraft.sources.tables import load_table
from tablecraft.workspace import new_staging_path

KEYS = ("customer_id", "order_id")
ORDER_COLUMNS = (*KEYS, "order_date", "total_amount", "product_category", "quantity")
ORDER_SCHEMA = """
    customer_id string, order_id string, order_date date, total_amount decimal(12, 2),
    product_category string, quantity int
"""
VERSION_COLUMN = "write_id"
WRITE_SCHEMA = f"{ORDER_SCHEMA}, {VERSION_COLUMN} bigint"
DATE_ORDER = ("order_date", *KEYS)

# Each stored order also records the batch that wrote it, the action and its previous category.
STORED_SCHEMA = f"{WRITE_SCHEMA}, batch_no int, action string, previous_category string"

# An index entry with ``listed`` false is a tombstone for the order's older entry in that category.
INDEX_ENTRY_SCHEMA = f"{WRITE_SCHEMA}, batch_no int, listed boolean"
INDEX_ENTRY_KEYS = ("product_category", *KEYS)


class OrderStore:
    """Stores the current version of each order under ``folder``. A missing store reads as empty.

    A load commits only the changed orders, followed by their category index entries. If it fails
    between the two commits, the next load backfills the missing entries before adding its own.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._orders = KeyedTable(
            spark, f"{folder}/orders", STORED_SCHEMA, KEYS, ["batch_no"]
        )
        self._rejected = BatchTable(spark, f"{folder}/rejected", WRITE_SCHEMA)
        self._index = PartitionedKeyedTable(
            spark,
            f"{folder}/by_category",
            INDEX_ENTRY_SCHEMA,
            INDEX_ENTRY_KEYS,
            ["batch_no"],
            DATE_ORDER,
        )

    def put(self, writes: DataFrame) -> None:
        """Upsert writes, keeping the highest ``write_id`` per key regardless of arrival order.

        Writes with a null or empty key column go to the rejected table.
        """
        is_newer = F.struct(VERSION_COLUMN) > F.struct(
            F.col("stored")[VERSION_COLUMN].alias(VERSION_COLUMN)
        )
        self._load(writes, replaces=is_newer)

    def merge(self, writes: DataFrame) -> DataFrame:
        """Upsert a batch unconditionally and return every current order with its ``action``.

        Unlike ``put``, this ignores the stored ``write_id``. Readers see the previous snapshot
        until the batch commits. The action is 'inserted', 'replaced' or 'kept'.
        """
        batch_no = self._load(writes, replaces=F.lit(True))
        action = F.when(F.col("batch_no") == batch_no, F.col("action")).otherwise(
            "kept"
        )
        return self._orders.read().select(*ORDER_COLUMNS, action.alias("action"))

    def compact(self) -> None:
        """Compact the store and the index so that a full scan of either needs no shuffle."""
        self._update_index()
        run_concurrently(self._spark, [self._orders.compact, self._index.compact])

    def orders(self) -> DataFrame:
        """Return the current version of every order, including its ``write_id``."""
        return self._orders.read().select(*ORDER_COLUMNS, VERSION_COLUMN)

    def rejected(self) -> DataFrame:
        """Return the rejected writes, deduplicated across repeated deliveries."""
        return self._rejected.read().distinct()

    def category_index(self) -> DataFrame:
        """Return the full index: all current orders that have a category and a date."""
        return (
            self._index.read().filter("listed").select(*ORDER_COLUMNS, VERSION_COLUMN)
        )

    def of_customer(self, customer_id: str) -> DataFrame:
        """Return one customer's orders, numbered by order ID."""
        return _add_result_position(
            self.orders().filter(F.col("customer_id") == customer_id), ["order_id"]
        )

    def in_category(self, category: str, start_date: date, end_date: date) -> DataFrame:
        """Return one category's orders in an inclusive date range, numbered by date."""
        orders = self._index.read_group(category).filter("listed")
        return _add_result_position(
            orders.filter(F.col("order_date").between(start_date, end_date)), DATE_ORDER
        )

    def _load(self, writes: DataFrame, replaces: Column) -> int:
        batch_no = self._orders.version() + 1

        def upsert_orders() -> None:
            changes = self._changes(writes, replaces)
            self._orders.upsert(changes.withColumn("batch_no", F.lit(batch_no)))
            self._update_index()

        def append_rejected() -> None:
            rejected = writes.filter(~_has_full_key())
            self._rejected.add_unless_empty(rejected, self._rejected.next_number())

        run_concurrently(self._spark, [upsert_orders, append_rejected])
        return batch_no

    def _changes(self, writes: DataFrame, replaces: Column) -> DataFrame:
        """Compute a batch's inserts and updates, reading only stored orders with matching keys."""
        valid_writes = _filter_valid_writes(writes)
        stored = self._orders.read(only=valid_writes.select(*KEYS)).select(
            *KEYS, F.struct(VERSION_COLUMN, "product_category").alias("stored")
        )
        batch = deduplicate_by_key(valid_writes, KEYS, [VERSION_COLUMN], "last").join(
            stored, list(KEYS), "left"
        )
        is_new = F.col("stored").isNull()
        return batch.filter(is_new | replaces).select(
            *valid_writes.columns,
            F.when(is_new, "inserted").otherwise("replaced").alias("action"),
            F.col("stored.product_category").alias("previous_category"),
        )

    def _update_index(self) -> None:
        for batch_no, changes in self._orders.changes_after(
            self._index.version()
        ).items():
            self._index.upsert(_build_index_entries(changes), batch_no)


def load_order_csv(
    spark: SparkSession, source: str, folder: str, multi_line: bool = False
) -> DataFrame:
    """Load CSV with a header into the store and its category index, and return the stored orders."""
    store = OrderStore(spark, folder)
    store.put(read_csv_by_name(spark, source, WRITE_SCHEMA, multi_line=multi_line))
    return store.orders()


def read_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order writes from the data directory."""
    return load_table(spark, data_dir, "order_writes")


def customer_orders(
    spark: SparkSession, data_dir: str, customer_id: str = "C001"
) -> DataFrame:
    """Load all writes and look up one customer's orders."""
    return _create_store(spark, data_dir).of_customer(customer_id)


def category_orders(
    spark: SparkSession,
    data_dir: str,
    category: str = "Electronics",
    start_date: date = date(2024, 5, 27),
    end_date: date = date(2024, 6, 29),
) -> DataFrame:
    """Load all writes and look up one category's orders in an inclusive date range."""
    return _create_store(spark, data_dir).in_category(category, start_date, end_date)


def category_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all writes and return the category index with row numbers within each category."""
    index = _create_store(spark, data_dir).category_index().drop(VERSION_COLUMN)
    return add_row_numbers_by_group(
        index, ["product_category"], DATE_ORDER, "index_position", start=1
    )


def rejected_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all writes and return those rejected for a null or empty key column."""
    return _create_store(spark, data_dir).rejected()


def _create_store(spark: SparkSession, data_dir: str) -> OrderStore:
    store = OrderStore(spark, new_staging_path(spark, "orders"))
    store.put(read_writes(spark, data_dir))
    return store


def _has_full_key() -> Column:
    return F.coalesce(
        (F.col("customer_id") != "") & (F.col("order_id") != ""), F.lit(False)
    )


def _filter_valid_writes(writes: DataFrame) -> DataFrame:
    return writes.filter(_has_full_key()).select(*ORDER_COLUMNS, VERSION_COLUMN)


def _build_index_entries(changes: DataFrame) -> DataFrame:
    """Build index entries for changed orders, with tombstones for their previous categories."""
    affected_categories = F.array_distinct(
        F.array("product_category", "previous_category")
    )
    entries = changes.withColumn("under", F.explode(affected_categories)).filter(
        F.col("under") != ""
    )
    is_active = F.expr("under <=> product_category AND order_date IS NOT NULL")
    return entries.withColumn("listed", is_active).withColumn(
        "product_category", F.col("under")
    )


def _add_result_position(orders: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return add_row_numbers(
        orders.select(*ORDER_COLUMNS), order_by, "result_position", start=1
    )
