"""Tests for tokenization and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, models, normalizers

from tablecraft.llm import queries
from tablecraft.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tablecraft.llm.tokenizing import TokenEncoder
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"ab1é×я日 \n\t,.'!\xa0 \x85",
    "'s",
    "  ",
    "\n\n",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TokenEncoder(tokenizer.to_str())


def encode_token_ids(tokenizer, text, *suffix_ids):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def assert_contiguous_sequences(pieces, sequence_length):
    """Assert that sequences have no gaps, overlaps or overflow, and return the sequence count."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= sequence_length
    return len(end_offsets)


@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@settings(max_examples=400, deadline=None)
def test_fragment_encoding_matches_tokenizer(tokenizer, encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_encoder_handles_many_unseen_fragments_and_added_token(tokenizer):
    extended_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    extended_tokenizer.add_special_tokens(["«été»"])
    texts = [" ".join(f"é{n}" for n in range(25_000)), "a«été»b «été»", ""]
    actual = TokenEncoder(extended_tokenizer.to_str()).encode(pa.array(texts))
    assert actual == [encode_token_ids(extended_tokenizer, text) for text in texts]


def test_rejects_lossy_tokenizer(tokenizer):
    lossy_tokenizer = Tokenizer(models.BPE({"a": 0}, []))
    lossy_tokenizer.pre_tokenizer = tokenizer.pre_tokenizer
    with pytest.raises(ValueError, match="byte-level"):
        TokenEncoder(lossy_tokenizer.to_str())


def test_rejects_tokenizer_with_normalizer(tokenizer):
    normalizing_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    normalizing_tokenizer.normalizer = normalizers.Strip()
    with pytest.raises(ValueError, match="byte-level"):
        TokenEncoder(normalizing_tokenizer.to_str())


def test_packer_selects_best_fit_window_and_evicts_fullest():
    packer = BestFitPacker(capacity=10, max_open=2)
    pieces = [Piece(0, 0, length, length, b"") for length in (5, 7, 2, 6, 4, 10, 3)]
    emitted = [[piece.length for piece in window] for window in packer.place(pieces)]
    assert emitted == [[7, 2], [6, 4], [10]]
    assert [[piece.length for piece in window] for window in packer.leftovers()] == [
        [5, 3]
    ]


def test_each_token_is_packed_exactly_once(documents, tokenizer):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 60)), "aa")
        for doc_id in range(300)
    ]
    rows += make_edge_case_documents()
    docs = with_conflicting_columns(documents(rows))
    packed_df = pack_documents(
        docs, queries.get_tokenizer_path(), 128, open_windows=16, merge_fan_in=2
    )
    pieces = packed_df.collect()

    expected = Counter()
    for doc_id, text, _ in rows:
        ids = encode_token_ids(tokenizer, text, 0)
        for offset in range(0, len(ids), 512):
            expected[
                doc_id, offset // 4, len(ids) // 4, ids[offset : offset + 512]
            ] += 1
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces)
        == expected
    )
    assert sum(
        piece.length for piece in pieces
    ) > 0.97 * 128 * assert_contiguous_sequences(pieces, 128)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 128, 7).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for _, ids, lengths in sequences.values():
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [7] * (
            128 - sum(lengths)
        )


def test_merges_partial_sequences_across_partitions(spark):
    docs = spark.range(0, 8, 1, 4).selectExpr("id AS doc_id", "'short' AS text")
    assert (
        assert_contiguous_sequences(
            pack_documents(docs, queries.get_tokenizer_path()).collect(), 1024
        )
        == 1
    )


def test_task_retry_packs_documents_exactly_once(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    docs = spark.range(0, 50, 1, 2).selectExpr(
        "id AS doc_id", "repeat('ab ', 300) AS text"
    )
    pieces = pack_documents(
        docs.mapInArrow(fail_once, docs.schema), queries.get_tokenizer_path()
    )
    assert sorted(piece.doc_id for piece in pieces.collect()) == list(range(50))


def test_empty_input_returns_no_pieces(documents):
    assert pack_documents(documents([]), queries.get_tokenizer_path()).isEmpty()


def test_packed_pieces_reports_checksum_per_piece(spark, data_folder, tokenizer):
    text = generate_text(0, 1000)
    pieces = queries.packed_pieces(
        spark, data_folder("documents", [(1, text, "aa")], DOCUMENT_SCHEMA)
    )
    ids = encode_token_ids(tokenizer, text, 0)
    expected = [
        zlib.crc32(ids[offset : offset + 4096]) for offset in range(0, len(ids), 4096)
    ]
    assert [piece.ids_crc32 for piece in pieces.orderBy("start").collect()] == expected
