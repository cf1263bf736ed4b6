"""Web archives: write pages to WARC files with a capture index, and fetch them by URL.

Each task writes its partition to its own files, so payloads are not shuffled. Identical payloads
are stored once, with duplicates written as revisit records. Only indexed records are part of the
archive, so orphaned files from failed tasks are harmless.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablecraft.execution import collect_bounded
from tablecraft.llm.capture_index import PARTS_SCHEMA, IndexReader, write_index
from tablecraft.llm.lookups import (
    materialize_with_broadcast_hint,
    deduplicate_by_id,
    with_group_aggregates,
)
from tablecraft.llm.task_files import SharedFolder
from tablecraft.llm.urls import url_key
from tablecraft.llm.warc_records import (
    CorruptRecordError,
    OriginalCapture,
    decode_record,
    encode_record,
    payload_digest,
)
from tablecraft.llm.words import slice_by_bytes
from tablecraft.sources.filesystem import FileSystem
from tablecraft.workspace import materialize_as_parquet

FETCHED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

MAX_INDEX_PARTS = 200_000
MAX_FILE_RECORDS = 200_000
BATCH_BYTES, ROW_OVERHEAD_BYTES = 2**22, 256
ORIGINAL_CACHE_SIZE = 16


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive sizing: files roll over at ``file_bytes``; index blocks hold ``block_lines`` captures.

    Payloads smaller than ``min_revisit_bytes`` are not deduplicated.
    """

    file_bytes: int = 2**30
    block_lines: int = 1000
    min_revisit_bytes: int = 0


class WebArchive:
    """A WARC archive stored in a folder shared by all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self._folder = self._files.absolute(folder)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        layout: ArchiveLayout = ArchiveLayout(),
    ) -> None:
        """Write one record per page, with ``html`` encoded as UTF-8. Fail if the archive exists.

        Among pages with identical payloads, the largest ``page_id`` gets the response record. Null
        HTML is stored as empty, long pages are not truncated, and null URLs become about:blank.
        Rows are deduplicated by id, keeping the greatest ``html``, and rows with a null id are
        dropped. Empty input produces an empty archive.
        """
        if self._files.exists(self._parts_folder()):
            raise FileExistsError(f"{self._folder} already holds an archive")
        pages = deduplicate_by_id(
            pages.select("page_id", "url", "html"), "page_id", ["html", "url"]
        )
        pages = pages.selectExpr(
            "page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        row_weight = F.coalesce(F.octet_length("original_url"), F.lit(0)) / 16 + 1
        revisits = materialize_with_broadcast_hint(
            _find_revisits(pages, layout.min_revisit_bytes), "revisits", row_weight
        )
        keyed_pages = pages.join(revisits, "page_id", "left").withColumns(
            {
                "key": _capture_key("url", "page_id"),
                "original_key": _capture_key("original_url", "original_id"),
            }
        )
        folder = self._folder
        warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _write_files(
                _iter_rows(batches), SharedFolder(folder), warc_date, layout.file_bytes
            )

        captures = materialize_as_parquet(
            keyed_pages.mapInArrow(write_partition, "line string"), "captures"
        )
        write_index(captures, folder, layout.block_lines).write.parquet(
            self._parts_folder()
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch the captures of each requested ``url``, filtered by ``page_id`` if provided.

        The result follows ``FETCHED_SCHEMA``. A revisit resolves to the payload of the response it
        ``refers_to``, and every payload is verified against its digest. Unmatched requests return
        no rows, and duplicate requests return duplicate rows.
        """
        manifest = self._spark.read.schema(PARTS_SCHEMA).parquet(self._parts_folder())
        index_parts = sorted(
            map(tuple, collect_bounded(manifest, MAX_INDEX_PARTS, "index parts"))
        )
        folder = self._folder

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reader = _ArchiveReader(SharedFolder(folder), index_parts)
            prefixes = (
                prefix for batch in batches for prefix in batch["prefix"].to_pylist()
            )
            return _to_record_batches(
                row for prefix in prefixes for row in reader.captures(prefix)
            )

        prefix = url_key("url")
        if "page_id" in requests.columns:
            prefix = F.coalesce(_capture_key("url", "page_id"), prefix)
        lookup_keys = requests.select(F.concat(prefix, F.lit(" ")).alias("prefix"))
        # Requests are tiny relative to their results, so AQE must not coalesce these partitions.
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_keys = lookup_keys.repartitionByRange(
            n_partitions, "prefix"
        ).sortWithinPartitions("prefix")
        return sorted_keys.mapInArrow(
            fetch_partition, from_arrow_schema(FETCHED_SCHEMA)
        )

    def _parts_folder(self) -> str:
        return f"{self._folder}/parts"


class _ArchiveReader:
    """Resolves index lines to WARC records.

    The line format is ``key page_id file offset length``; revisits add the original's key and id.
    """

    def __init__(self, folder: SharedFolder, index_parts: list[tuple]) -> None:
        self._folder = folder
        self._index = IndexReader(folder, index_parts)
        self._original = lru_cache(ORIGINAL_CACHE_SIZE)(
            lambda key: next(self.captures(key))
        )

    def captures(self, prefix: str) -> Iterator[tuple]:
        """Yield a ``FETCHED_SCHEMA`` row for each index line that starts with ``prefix``."""
        for line in self._index.starting_with(prefix):
            _, _, filename, offset, length, *original_ref = line.split(" ", 5)
            headers, payload = decode_record(
                self._folder.read(filename, int(offset), int(length))
            )
            refers_to = None
            if original_ref:
                *_, payload = self._original(f"{original_ref[0]} ")
                refers_to = int(headers["Refers-To-Page-ID"])
            digest = payload_digest(payload)
            if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise CorruptRecordError(
                    f"the payload of {line} does not match its digest"
                )
            id_and_url = int(headers["Page-ID"]), headers["WARC-Target-URI"]
            yield *id_and_url, headers["WARC-Type"], refers_to, digest, payload


def _capture_key(url_col: str, id_col: str) -> Column:
    """Append the page id to the URL key, so captures of one URL can span multiple index blocks."""
    return F.concat(url_key(url_col), F.lit(" "), F.col(id_col).cast("string"))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its original, shuffling digests, not payloads."""
    eligible_pages = pages.where(F.octet_length("payload") >= min_bytes)
    digests = eligible_pages.select(
        "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("content")
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    with_original = with_group_aggregates(
        materialize_as_parquet(digests, "digests"),
        "content",
        "page_id",
        original,
        min_rows=2,
    )
    return with_original.where("page_id != original.page_id").selectExpr(
        "page_id", "original.page_id AS original_id", "original.url AS original_url"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for span in slice_by_bytes(batch["payload"], BATCH_BYTES):
            yield from batch[span].to_pylist()


def _write_files(
    pages: Iterator[dict], folder: SharedFolder, warc_date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write all pages to WARC files, yielding each file's index lines once it is committed."""
    for first_page in pages:
        writer, index_entries = folder.create("records", ".warc.gz"), []
        for page in chain([first_page], pages):
            original = page["original_key"] and OriginalCapture(
                page["original_id"], page["original_url"]
            )
            record = encode_record(
                page["page_id"], page["url"], page["payload"], warc_date, original
            )
            offset, length = writer.append(record)
            index_entries.append(
                (
                    page["key"],
                    f"{offset} {length} {page['original_key'] or ''}".rstrip(),
                )
            )
            if writer.size >= file_bytes or len(index_entries) >= MAX_FILE_RECORDS:
                break
        filename = writer.finish()
        yield pa.record_batch(
            {
                "line": [
                    f"{key} {filename} {location}" for key, location in index_entries
                ]
            }
        )


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for first_row in rows:
        batch_rows, batch_bytes = [], 0
        for row in chain([first_row], rows):
            batch_rows.append(row)
            batch_bytes += len(row[-1]) + ROW_OVERHEAD_BYTES
            if batch_bytes >= BATCH_BYTES:
                break
        yield pa.record_batch(list(zip(*batch_rows)), schema=FETCHED_SCHEMA)
