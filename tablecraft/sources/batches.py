"""A Parquet table stored as a sequence of immutable batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecraft.literals import as_struct, create_literal_df
from tablecraft.sources.filesystem import FileSystem

COMMIT_MARKER = "_COMMITTED"

# A compacted batch's kind is this prefix followed by the number of the first batch it replaces.
COMPACTED_PREFIX = "since"


class Batch(NamedTuple):
    """A committed batch directory; ``kind`` is a writer-defined label."""

    number: int
    kind: str
    path: str


class BatchTable:
    """Stores each batch in a new directory, visible to readers only once it has a commit marker.

    Committed batches are immutable, so an interrupted write does not affect readers.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = as_struct(schema)
        self._partition_by = partition_by
        self._files = FileSystem(spark, folder)

    def batches(self) -> list[Batch]:
        """List the committed batches, oldest first."""
        committed = []
        for marker in self._files.matching(f"{self.folder}/*/{COMMIT_MARKER}"):
            path = marker.rpartition("/")[0]
            number, kind, _ = path.rpartition("/")[2].split("-")
            committed.append(Batch(int(number), kind, path))
        return sorted(committed)

    def next_number(self) -> int:
        """Return the next batch number, starting from 1."""
        return max((batch.number for batch in self.batches()), default=0) + 1

    def add(self, df: DataFrame, number: int, kind: str = "rows") -> Batch:
        """Conform ``df`` to the table schema, write it as a batch and commit it."""
        return self._commit(self._write(df, number, kind))

    def add_unless_empty(
        self, df: DataFrame, number: int, kind: str = "rows"
    ) -> Batch | None:
        """Like ``add``, but delete the staged batch and return None if it is empty."""
        staged_batch = self._write(df, number, kind)
        if not self.read([staged_batch]).isEmpty():
            return self._commit(staged_batch)
        self._files.remove_own_folder(staged_batch.path)
        return None

    def read(self, batches: Iterable[Batch] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            batch.path for batch in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self._partition_by:
            # Spark's partition discovery supports only one root path per read.
            return reduce(DataFrame.union, map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _write(self, df: DataFrame, number: int, kind: str) -> Batch:
        path = f"{self.folder}/{number:08d}-{kind}-{uuid.uuid4().hex}"
        df.to(self.schema).write.parquet(path, partitionBy=self._partition_by)
        return Batch(number, kind, path)

    def _commit(self, batch: Batch) -> Batch:
        self._files.touch(f"{batch.path}/{COMMIT_MARKER}")
        return batch


class AppendTable(BatchTable):
    """An append-only table whose batches can be compacted so that readers open fewer files."""

    def batches(self) -> list[Batch]:
        """List the committed batches not superseded by compaction, oldest first."""
        active: list[Batch] = []
        for batch in sorted(
            super().batches(), key=lambda b: (b.number, _batch_span(b))
        ):
            active = [
                *(b for b in active if b.number <= batch.number - _batch_span(batch)),
                batch,
            ]
        return active

    def superseded(self) -> list[str]:
        """List the batch paths superseded by compaction and eligible for retention cleanup."""
        committed = super().batches()
        active = set(self.batches())
        return [batch.path for batch in committed if batch not in active]

    def merge_newest(self, key: str, fan_in: int) -> None:
        """Compact the latest ``fan_in`` batches for as long as they are in the same tier.

        The output is range-partitioned and sorted by ``key``. Batches in a tier span the same
        number of original batches, so over ``n`` batches each row is rewritten ``log n`` times.
        """
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        while len(latest := self.batches()[-fan_in:]) == fan_in and _batch_span(
            latest[0]
        ) <= _batch_span(latest[-1]):
            compacted_df = (
                self.read(latest).repartitionByRange(key).sortWithinPartitions(key)
            )
            self.add(
                compacted_df,
                latest[-1].number,
                f"{COMPACTED_PREFIX}{_first_batch_number(latest[0])}",
            )


def _first_batch_number(batch: Batch) -> int:
    return (
        int(batch.kind.removeprefix(COMPACTED_PREFIX))
        if batch.kind.startswith(COMPACTED_PREFIX)
        else batch.number
    )


def _batch_span(batch: Batch) -> int:
    return batch.number - _first_batch_number(batch) + 1
