"""A two-level index from reversed-host URL keys to the byte ranges of archived records.

Spark sorts the captures by key. Each task writes its key range as gzip blocks of text lines,
followed by a sparse directory with one line per block. A lookup searches the list of part files,
then the part's directory, then the block, so it reads two small byte ranges at any index size.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from tablecraft.llm.task_files import SharedFolder
from tablecraft.llm.warc_records import COMPRESSION_LEVEL, GZIP

# At both index levels, an entry stores the last line it covers and the byte range to read next.
IndexEntry = tuple[str, str, int, int]
PARTS_SCHEMA = "last_line string, file string, offset long, length long"

BLOCK_CACHE_SIZE = 64


def write_index(
    lines_df: DataFrame, folder_uri: str, lines_per_block: int
) -> DataFrame:
    """Sort the ``line`` column into part files and return one row per part.

    The files are written only when an action runs on the returned DataFrame.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_lines = (
            line for batch in batches for line in batch["line"].to_pylist()
        )
        writer, directory = None, []
        for block in batched(partition_lines, lines_per_block):
            writer = writer or SharedFolder(folder_uri).create("index", ".cdx.gz")
            offset, length = writer.append(_compress_lines(block))
            directory.append(f"{block[-1]}\t{offset}\t{length}")
        if writer:
            offset, length = writer.append(_compress_lines(directory))
            location = {
                "file": [writer.finish()],
                "offset": [offset],
                "length": [length],
            }
            yield pa.record_batch({"last_line": [block[-1]], **location})

    sorted_df = lines_df.repartitionByRange("line").sortWithinPartitions("line")
    return sorted_df.mapInArrow(write_partition, PARTS_SCHEMA)


class IndexReader:
    """Runs prefix lookups within a task. ``parts`` are sorted rows matching ``PARTS_SCHEMA``."""

    def __init__(self, folder: SharedFolder, parts: Sequence[IndexEntry]) -> None:
        self._folder, self._parts = folder, parts
        self._block = lru_cache(BLOCK_CACHE_SIZE)(self._read_lines)
        self._directory = lru_cache(BLOCK_CACHE_SIZE)(self._read_directory)

    def starting_with(self, prefix: str) -> Iterator[str]:
        """Yield lines starting with ``prefix`` in order, reading only blocks that could match."""
        for _, *part in _iter_from_lower_bound(self._parts, (prefix,)):
            for _, *block in _iter_from_lower_bound(self._directory(*part), (prefix,)):
                for line in _iter_from_lower_bound(self._block(*block), prefix):
                    if not line.startswith(prefix):
                        return
                    yield line

    def _read_lines(self, file: str, offset: int, length: int) -> list[str]:
        text = zlib.decompress(self._folder.read(file, offset, length), GZIP).decode()
        return text.split("\n")[:-1]

    def _read_directory(self, file: str, offset: int, length: int) -> list[IndexEntry]:
        entries = (line.split("\t") for line in self._read_lines(file, offset, length))
        return [
            (last_line, file, int(start), int(size))
            for last_line, start, size in entries
        ]


def _iter_from_lower_bound(entries: Sequence, lower_bound: object) -> Iterator:
    """Yield sorted entries at or above ``lower_bound``, using binary search to find the first."""
    return map(
        entries.__getitem__, range(bisect_left(entries, lower_bound), len(entries))
    )


def _compress_lines(lines: Iterable[str]) -> bytes:
    return zlib.compress(
        "".join(f"{line}\n" for line in lines).encode(), COMPRESSION_LEVEL, GZIP
    )
