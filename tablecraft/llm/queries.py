"""Run each operator with default settings on a data directory's ``documents`` or ``pages``."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.execution import repartition_if_small
from tablecraft.llm.decontamination import (
    BenchmarkIndex,
    find_contamination,
    split_items,
)
from tablecraft.llm.jaccard_join import JaccardJoin
from tablecraft.llm.language_id import LanguageModel, identify_languages
from tablecraft.llm.licenses import scan_licenses
from tablecraft.llm.packing import pack_documents
from tablecraft.llm.quality import QualityFilter
from tablecraft.llm.sharding import text_bytes, write_shards
from tablecraft.llm.site_templates import extract_main_text, learn_templates
from tablecraft.llm.toxicity import ToxicityModel, score_toxicity
from tablecraft.llm.warc import WebArchive
from tablecraft.sources.tables import load_table
from tablecraft.workspace import new_staging_path

# Notice phrases whose counts and positions the licence report lists separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

TOKENIZER_NAME = "byte_bpe_50k.json"
SHARD_BYTES = 16 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is small."""
    return repartition_if_small(load_table(spark, data_dir, "documents"))


def build_benchmark_index(spark: SparkSession, data_dir: str) -> BenchmarkIndex:
    """Build an index over the ``benchmark`` table."""
    return BenchmarkIndex.build(split_items(load_table(spark, data_dir, "benchmark")))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``. Uses CRC32 so any tool can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licence statements. ``score`` measures how restrictive they are."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
        F.array_join("tags.expression", "; ").alias("expressions"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, along with its best match."""
    docs = load_table(spark, data_dir, "documents")
    matches = find_contamination(
        repartition_if_small(docs), build_benchmark_index(spark, data_dir)
    )
    best_match = F.max(
        F.struct("score", "question_overlap", "answer_overlap", "item_id")
    )
    per_doc = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    report = (
        docs.select("doc_id").join(per_doc, "doc_id", "left").fillna({"n_items": 0})
    )
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "best.*"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_documents(spark, data_dir), get_tokenizer_path())
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using templates learned from the same pages."""
    pages = repartition_if_small(load_table(spark, data_dir, "pages"))
    extracted = extract_main_text(pages, learn_templates(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "template_lines", "marked_lines"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation.

    ``predicted`` uses the default threshold; ``toxic`` uses the per-language threshold.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (
        (F.col("score") >= model.default_threshold).cast("int").alias("predicted")
    )
    scored = score_toxicity(docs, model).withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", predicted, "threshold", "toxic")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return JaccardJoin().groups(read_documents(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document, calibrated per language on the labels."""
    docs = read_documents(spark, data_dir)
    results = QualityFilter.calibrate(
        docs, load_table(spark, data_dir, "labels")
    ).judge(docs)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "broken_rules")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then fetch each through the index and return its record metadata."""
    pages = load_table(spark, data_dir, "pages")
    archive = WebArchive(spark, new_staging_path(spark, "archive"))
    archive.write(pages, captured_at=datetime.now(UTC))
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    fetched = archive.fetch(pages.select("url", "page_id"))
    return fetched.select("page_id", size, "payload_digest", "record_type", "refers_to")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards and read back each document's shard assignment."""
    docs = load_table(spark, data_dir, "documents")
    sharded = write_shards(docs, new_staging_path(spark, "sharded"), SHARD_BYTES)
    prefix = F.substr(F.bin("shard_id"), F.lit(2)).alias("hash_prefix")
    return sharded.select("doc_id", "shard_id", prefix, text_bytes().alias("n_bytes"))
