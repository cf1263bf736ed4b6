"""Tests for the corpus operator CLI."""

from tablecraft.cli import main
from tablecraft.llm.cli import JOBS
from tablecraft.llm.queries import get_tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA, PAGE_SCHEMA


def test_fetch_prints_archived_page(spark, data_folder, capsys):
    folder = data_folder("pages", [(1, "http://a.example/x", "<p>Hello")], PAGE_SCHEMA)
    main(["archive", f"{folder}/pages.parquet", f"{folder}/archive"], spark, JOBS)
    main(["fetch", f"{folder}/archive", "https://www.a.example/x"], spark, JOBS)
    assert "<p>Hello" in capsys.readouterr().out


def test_pack_uses_requested_sequence_length(spark, data_folder):
    folder = data_folder(
        "documents", [(1, "a b c", "aa"), (2, "d", "aa")], DOCUMENT_SCHEMA
    )
    args = [
        f"{folder}/documents.parquet",
        get_tokenizer_path(),
        f"{folder}/out",
        "--length",
        "8",
    ]
    main(["pack", *args], spark, JOBS)
    (sequence,) = spark.read.parquet(f"{folder}/out").collect()
    assert (len(sequence.ids), sequence.lengths) == (32, [4, 2])
