"""Merge-on-read tables with one current row per key, partitioned by key range or by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablecraft.execution import estimate_size_bytes
from tablecraft.functions.columns import column, quote_identifier
from tablecraft.literals import as_struct
from tablecraft.operators.keys import Keep, deduplicate_by_key
from tablecraft.sources.batches import Batch, BatchTable

# A compacted batch reuses the number of its last input, so the kinds must sort in this order.
CHANGES = "changes"
FOLDED = "folded"
SNAPSHOT = "snapshot"
COMPACTION_THRESHOLD_RATIO = 0.25


class KeyedTable:
    """Keeps the last (or first) row per key by ``order``, across all writes.

    An upsert writes only a change batch, and readers merge the latest snapshot with later changes.
    Once ``check_every`` change batches accumulate, they are compacted into one batch, or into a new
    snapshot if they have reached a quarter of the old snapshot's size, which bounds write
    amplification. Deduplication depends only on ``order``, so late and replayed batches are safe.

    Each file holds one sorted key range, so lookups can skip other files using their statistics.
    """

    FOLDER_KEY: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str],
        keep: Keep = "last",
        check_every: int = 16,
    ) -> None:
        self._table = BatchTable(spark, folder, schema, self.FOLDER_KEY)
        self._keys = keys
        self._order = order
        self._keep = keep
        self._check_every = check_every

    def version(self) -> int:
        """Return the latest batch number, or 0 if the table does not exist."""
        return self._table.next_number() - 1

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current row for every key, or for the keys in ``only``.

        Key filters are pushed down to the scan, and other keys are dropped before deduplication.
        """
        active = self._live()
        df = self._table.read(active)
        if only is not None:
            df = df.join(only.distinct(), list(self._keys), "left_semi")
        return df if len(active) <= 1 else self._winners(df)

    def changes_after(self, version: int) -> dict[int, DataFrame]:
        """Return the rows of each upsert after ``version``, keyed by batch number, oldest first."""
        newer_batches = [
            batch for batch in self._table.batches() if batch.number > version
        ]
        return {
            batch.number: self._table.read([batch])
            for batch in newer_batches
            if batch.kind == CHANGES
        }

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Merge a batch into the table, creating the table if it does not exist.

        An empty batch is committed only if ``version`` is given, e.g. when mirroring another table.
        """
        add_batch = self._table.add if version else self._table.add_unless_empty
        if add_batch(
            self._arranged(self._winners(df)), version or self.version() + 1, CHANGES
        ):
            self._tidy()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys.

        Readers see the previous version until the new snapshot is committed.
        """
        self._table.add(self._arranged(df), self.version() + 1, SNAPSHOT)

    def compact(self) -> None:
        """Compact the active batches into a new snapshot, which can be read without a shuffle."""
        self._sum_up(self._live(), SNAPSHOT)

    def superseded(self) -> list[str]:
        """List the batch paths superseded by later batches and eligible for retention cleanup."""
        active = set(self._live())
        return [batch.path for batch in self._table.batches() if batch not in active]

    def _live(self) -> list[Batch]:
        active: list[Batch] = []
        for batch in self._table.batches():
            retained = {CHANGES: active, FOLDED: active[:1], SNAPSHOT: []}[batch.kind]
            active = [*retained, batch]
        return active

    def _tidy(self) -> None:
        base, *changes = self._live()
        if len(changes) < self._check_every:
            return
        if self._size(changes) >= COMPACTION_THRESHOLD_RATIO * self._size([base]):
            self.compact()
        else:
            self._sum_up(changes, FOLDED)

    def _sum_up(self, batches: Sequence[Batch], kind: str) -> None:
        if len(batches) > 1:
            deduplicated_df = self._winners(self._table.read(batches))
            self._table.add(self._arranged(deduplicated_df), batches[-1].number, kind)

    def _size(self, batches: Sequence[Batch]) -> int:
        return estimate_size_bytes(self._table.read(batches))

    def _winners(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self._keys, self._order, self._keep)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return _range_partition_and_sort(df, self._keys)


class PartitionedKeyedTable(KeyedTable):
    """A keyed table partitioned by its first key, with each partition sorted by ``within``.

    Partition directories are named by a hash of the value, so any string is safe regardless of
    case, length or characters. Large groups are range-partitioned across multiple tasks and files.
    """

    FOLDER_KEY = "group_hash"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str],
        within: Sequence[str],
    ) -> None:
        fields = [*as_struct(schema).fields, StructField(self.FOLDER_KEY, LongType())]
        super().__init__(
            spark, folder, StructType(fields), [*keys, self.FOLDER_KEY], order
        )
        self._group = column(keys[0])
        self._within = within

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows of all groups, optionally limited to the keys in ``only``."""
        keys_df = None if only is None else self._hashed(only)
        return super().read(keys_df).drop(self.FOLDER_KEY)

    def read_group(self, value: object) -> DataFrame:
        """Return the current rows of one group, using partition pruning to skip the others."""
        partition_filter = F.col(self.FOLDER_KEY) == F.xxhash64(
            F.lit(value).cast("string")
        )
        return (
            super()
            .read()
            .filter(partition_filter & (self._group == value))
            .drop(self.FOLDER_KEY)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return super()._winners(self._hashed(df))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return _range_partition_and_sort(
            self._hashed(df), [self.FOLDER_KEY, *self._within]
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        if self.FOLDER_KEY in df.columns:
            return df
        return df.withColumn(self.FOLDER_KEY, F.xxhash64(self._group.cast("string")))


def _range_partition_and_sort(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*map(quote_identifier, columns)).sortWithinPartitions(
        *map(quote_identifier, columns)
    )
