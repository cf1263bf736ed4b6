"""CLI commands that run the corpus operators, reading and writing Parquet."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tablecraft.cli import Jobs
from tablecraft.literals import create_literal_df
from tablecraft.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    split_items,
)
from tablecraft.llm.jaccard_join import JaccardJoin
from tablecraft.llm.language_id import LanguageModel, identify_languages
from tablecraft.llm.licenses import scan_licenses
from tablecraft.llm.packing import assemble_sequences, pack_documents
from tablecraft.llm.quality import QualityFilter
from tablecraft.llm.queries import SHARD_BYTES
from tablecraft.llm.sharding import write_shards
from tablecraft.llm.site_templates import extract_main_text, learn_templates
from tablecraft.llm.toxicity import ToxicityModel, drop_toxic
from tablecraft.llm.warc import WebArchive
from tablecraft.sources.files import write_parquet


def archive_pages(spark: SparkSession, pages: str, folder: str) -> None:
    """Write pages as WARC files with a capture index."""
    WebArchive(spark, folder).write(spark.read.parquet(pages), datetime.now(UTC))


def fetch(spark: SparkSession, folder: str, url: str) -> DataFrame:
    """Show the archived captures of a URL."""
    captures_df = WebArchive(spark, folder).fetch(
        create_literal_df(spark, [(url,)], "url string")
    )
    return captures_df.withColumn("payload", captures_df.payload.cast("string"))


def extract_text(spark: SparkSession, pages: str, target: str) -> None:
    """Write the main text of each page, with site template boilerplate removed."""
    pages_df = spark.read.parquet(pages)
    write_parquet(extract_main_text(pages_df, learn_templates(pages_df)), target)


def detect_languages(
    spark: SparkSession, documents: str, examples: str, target: str
) -> None:
    """Train on examples with text and lang columns, then write each document's language."""
    model = LanguageModel.fit(spark.read.parquet(examples))
    write_parquet(identify_languages(spark.read.parquet(documents), model), target)


def licenses(spark: SparkSession, documents: str, target: str) -> None:
    """Write each document's license notices and tags."""
    write_parquet(scan_licenses(spark.read.parquet(documents)), target)


def filter_by_quality(
    spark: SparkSession, documents: str, labels: str, target: str, stratum: str = "lang"
) -> DataFrame:
    """Write the documents that pass the quality rules, and show each stratum's thresholds."""
    docs = spark.read.parquet(documents)
    quality_filter = QualityFilter.calibrate(docs, spark.read.parquet(labels), stratum)
    write_parquet(quality_filter.keep(docs), target)
    return quality_filter.levels


def filter_by_toxicity(
    spark: SparkSession, documents: str, labels: str, target: str
) -> None:
    """Write the documents that are not toxic."""
    docs = spark.read.parquet(documents)
    write_parquet(
        drop_toxic(docs, ToxicityModel.fit(docs, spark.read.parquet(labels))), target
    )


def deduplicate(
    spark: SparkSession, documents: str, target: str, percent: int = 80
) -> None:
    """Write one document per near-duplicate group."""
    jaccard_join = JaccardJoin(percent=percent)
    write_parquet(
        jaccard_join.drop_near_duplicates(spark.read.parquet(documents)), target
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, target: str
) -> None:
    """Write the documents that contain no benchmark items (question/answer pairs or plain text)."""
    items = spark.read.parquet(benchmark)
    index = BenchmarkIndex.build(
        items if "question" in items.columns else split_items(items)
    )
    write_parquet(drop_contaminated(spark.read.parquet(documents), index), target)


def pack_sequences(
    spark: SparkSession, documents: str, tokenizer: str, target: str, length: int = 1024
) -> None:
    """Write padded training sequences, using a byte-level tokenizer file."""
    segments_df = pack_documents(spark.read.parquet(documents), tokenizer, length)
    write_parquet(assemble_sequences(segments_df, length), target)


def shard_documents(
    spark: SparkSession, documents: str, folder: str, max_bytes: int = SHARD_BYTES
) -> None:
    """Write documents as size-limited shards."""
    write_shards(spark.read.parquet(documents), folder, max_bytes)


JOBS: Jobs = {
    "archive": archive_pages,
    "fetch": fetch,
    "extract": extract_text,
    "languages": detect_languages,
    "licenses": licenses,
    "quality": filter_by_quality,
    "toxicity": filter_by_toxicity,
    "deduplicate": deduplicate,
    "decontaminate": decontaminate,
    "pack": pack_sequences,
    "shard": shard_documents,
}
