"""Tests for the order store's index and data files across incremental loads."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tablecraft.plans.orders import WRITE_SCHEMA, OrderStore
from tablecraft.session import override_conf
from tablecraft.streaming import jobs
from tablecraft.streaming.inbox import Inbox
from tests.comparison import assert_rows

DAY, NEXT_DAY = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def writes(table):
    def build_writes(*rows):
        full_rows = [
            ("C", order_id, order_date, None, category, 1, write_id)
            for write_id, order_id, category, order_date in rows
        ]
        return table(full_rows, WRITE_SCHEMA)

    return build_writes


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "store"


@pytest.fixture
def store(spark, writes, folder):
    order_store = OrderStore(spark, str(folder))
    order_store.put(writes(*[(5, order_id, "Books", DAY) for order_id in "abcde"]))
    return order_store


def list_order_ids(store, category):
    return sorted(
        row.order_id for row in store.in_category(category, DAY, DAY).collect()
    )


@pytest.mark.parametrize("way", ["put", "merge", "stream"])
def test_order_update_removes_stale_index_entry(spark, store, writes, folder, way):
    index_keys = {
        "a": ("Toys", DAY),
        "b": (None, DAY),
        "c": ("Books", None),
        "d": ("Books", NEXT_DAY),
    }
    updates_df = writes(
        *[(6, order_id, *index_key) for order_id, index_key in index_keys.items()]
    )
    if way == "stream":
        updates_df.write.parquet(f"{folder}-inbox")
        inbox = Inbox(f"{folder}-inbox", f"{folder}-progress")
        jobs.upsert_orders(spark, inbox, str(folder)).awaitTermination()
    else:
        getattr(store, way)(updates_df)
    assert (list_order_ids(store, "Books"), list_order_ids(store, "Toys")) == (
        ["e"],
        ["a"],
    )


def test_stale_and_duplicate_writes_create_no_data_files(store, writes, folder):
    files_before = set(folder.rglob("*.parquet"))
    store.put(writes((4, "a", "Toys", DAY), (5, "b", "Books", DAY)))
    assert set(folder.rglob("*.parquet")) == files_before


def test_merge_writes_only_batch_rows_and_compaction_preserves_them(
    store, writes, folder
):
    files_before = set(folder.glob("orders/*/*.parquet"))
    store.merge(writes((1, "a", "Toys", DAY)))
    new_files = set(folder.glob("orders/*/*.parquet")) - files_before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1
    store.compact()
    store.put(writes((2, "a", "Pets", DAY)))
    expected = [("a", "Pets"), *[(order_id, "Books") for order_id in "bcde"]]
    assert_rows(store.category_index().select("order_id", "product_category"), expected)


def test_next_load_recovers_from_interrupted_index_update(spark, store, writes, folder):
    def raise_interrupted(*_):
        raise InterruptedError

    store._index.upsert = raise_interrupted
    with pytest.raises(InterruptedError):
        store.put(writes((6, "a", "Toys", DAY)))
    reopened = OrderStore(spark, str(folder))
    reopened.put(writes())
    assert (list_order_ids(reopened, "Books"), list_order_ids(reopened, "Toys")) == (
        list("bcde"),
        ["a"],
    )


def test_file_statistics_allow_data_skipping_and_hot_key_spans_files(
    spark, writes, folder
):
    keys_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS customer_id", "string(id) AS order_id"
    )
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        OrderStore(spark, str(folder)).put(
            writes().unionByName(keys_df, allowMissingColumns=True)
        )
    file_metadata = map(pq.read_metadata, folder.glob("orders/*/*.parquet"))
    customer_id_stats = [
        metadata.row_group(0).column(0).statistics for metadata in file_metadata
    ]
    assert sum(stats.min <= "1001" <= stats.max for stats in customer_id_stats) == 1
    assert sum(stats.max == "hot" for stats in customer_id_stats) > 1
