"""Pack tokenized documents into fixed-length training sequences.

Each task streams its documents through a bounded number of open windows (bins). A piece goes to
the best-fitting window; if none fits and the limit is reached, the fullest window is evicted. Only
the windows still open at the end of a task are shuffled, to be merged with those of other tasks.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import batched, count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablecraft.llm.tokenizing import TOKEN_BYTES, TokenEncoder
from tablecraft.llm.words import text_batches
from tablecraft.workspace import materialize_as_parquet

PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "merge_group": pa.int32(),
    }
)

ENCODE_BATCH_BYTES = 2**22
ROWS_PER_BATCH = 2048

# A sequence id is the id of the producing task followed by a counter of this many bits.
SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A contiguous chunk of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class _Window(NamedTuple):
    room: int
    pieces: list[Piece]


class BestFitPacker:
    """Online best-fit bin packing with at most ``max_open`` open windows."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._open: list[_Window] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack pieces in order, yielding each window that fills up or is evicted."""
        by_free_space = attrgetter("room")
        for piece in pieces:
            best = bisect_left(self._open, piece.length, key=by_free_space)
            free, packed = (
                self._open.pop(best) if best < len(self._open) else (self._capacity, [])
            )
            packed.append(piece)
            insort(self._open, _Window(free - piece.length, packed), key=by_free_space)
            if self._open[0].room == 0 or len(self._open) > self._max_open:
                yield self._open.pop(0).pieces

    def leftovers(self) -> list[list[Piece]]:
        """Return the windows that are still open."""
        return [window.pieces for window in self._open]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    separator_id: int = 0,
    open_windows: int = 256,
    merge_fan_in: int = 16,
) -> DataFrame:
    """Tokenize each document, append ``separator_id`` and pack the tokens into sequences.

    A document is split only if it is longer than a sequence. Returns one row per piece: its
    ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its ``ids`` as
    little-endian uint32 values, and its ``offset`` in sequence ``sequence_id``. Sequence ids are
    not consecutive. Leftover pieces from every ``merge_fan_in`` tasks are repacked, longest first.

    Null or empty text produces only the separator. Every row is packed, even with a null or
    duplicate id. Ties between windows go to the least recently updated one. The tokenizer file is
    read on the driver and shipped with the tasks.
    """
    if min(sequence_length, open_windows, merge_fan_in) < 1:
        raise ValueError(
            "sequence_length, open_windows and merge_fan_in must be positive"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    separator = separator_id.to_bytes(TOKEN_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        partition_id = TaskContext.get().partitionId()
        packer = BestFitPacker(sequence_length, open_windows)
        pieces = _tokenize_into_pieces(
            batches, TokenEncoder(tokenizer_json), separator, sequence_length
        )
        yield from _to_record_batches(
            _assign_sequence_ids(packer.place(pieces), maker=2 * partition_id)
        )
        leftovers = (piece for window in packer.leftovers() for piece in window)
        yield from _to_record_batches(
            (*piece, None, None, partition_id // merge_fan_in) for piece in leftovers
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        sort_keys = [("length", "descending"), ("doc_id", "ascending")]
        rows = leftovers.sort_by(sort_keys).select(Piece._fields).to_pylist()
        packer = BestFitPacker(sequence_length, open_windows * merge_fan_in)
        windows = [*packer.place(Piece(**row) for row in rows), *packer.leftovers()]
        assigned = _assign_sequence_ids(
            windows, maker=2 * leftovers["merge_group"][0].as_py() + 1
        )
        return pa.Table.from_batches(_to_record_batches(assigned), PACKED_PIECE_SCHEMA)

    schema = from_arrow_schema(PACKED_PIECE_SCHEMA)
    packed = materialize_as_parquet(
        docs.select("doc_id", "text").mapInArrow(pack_partition, schema), "pieces"
    )
    is_leftover = F.col("merge_group").isNotNull()
    merged = (
        packed.where(is_leftover)
        .groupBy("merge_group")
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where(~is_leftover).union(merged).drop("merge_group")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with padded ``ids`` and piece ``lengths``.

    The lengths let a trainer mask attention across piece boundaries.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(pad_id.to_bytes(TOKEN_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, sequence_length * TOKEN_BYTES, padding).alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: TokenEncoder,
    separator: bytes,
    max_length: int,
) -> Iterator[Piece]:
    for batch in text_batches(batches, ENCODE_BATCH_BYTES):
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = encoded + separator
            n_tokens = len(ids) // TOKEN_BYTES
            for start in range(0, n_tokens, max_length):
                piece_ids = ids[
                    start * TOKEN_BYTES : (start + max_length) * TOKEN_BYTES
                ]
                yield Piece(
                    doc_id, start, len(piece_ids) // TOKEN_BYTES, n_tokens, piece_ids
                )


def _assign_sequence_ids(windows: Iterable[list[Piece]], maker: int) -> Iterator[tuple]:
    for sequence_id, window in zip(count(maker << SEQUENCE_BITS), windows):
        offset = 0
        for piece in window:
            yield (*piece, sequence_id, offset, None)
            offset += piece.length


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch_rows)), schema=PACKED_PIECE_SCHEMA)
