"""A checkpointed streaming file source over a landing directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tablecraft.sources.files import to_file_payloads


@dataclass(frozen=True)
class Inbox:
    """A file source with landing directory ``folder`` and shared checkpoint location ``progress``.

    Without a trigger ``interval``, such as "1 minute", the query processes the available files and
    stops; a restart resumes from the checkpoint. ``file_format`` is "parquet", "json" or "orc", or
    "whole_files" for one ``(file_name, payload)`` row per file.
    """

    folder: str
    progress: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the given schema."""
        if self.file_format == "whole_files":
            return to_file_payloads(
                self._reader(spark).text(self.folder, wholetext=True)
            )
        return (
            self._reader(spark)
            .schema(schema)
            .format(self.file_format)
            .load(self.folder)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this inbox's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.progress
        ).trigger(**trigger)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start an update-mode query that passes each micro-batch to ``process_batch``.

        Delivery is at-least-once, so a batch may be replayed.
        """
        writer = self.writer(stream_df).outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark skips files over a week older than the newest, such as late-arriving copies.
        reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
        if self.files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self.files_per_batch)
