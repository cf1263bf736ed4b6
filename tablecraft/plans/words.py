"""Word counts over text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.text import words
from tablecraft.sources.files import read_lines, write_lines
from tablecraft.workspace import checkpoint

TEXT_FILE_GLOB = "*.txt"
MIN_COUNT = 3
LINE_TEMPLATE = "('%s', %d)"


def count_words(
    lines: DataFrame, line_col: str = "line", min_count: int = MIN_COUNT
) -> DataFrame:
    """Count tokens split on single spaces, including empty ones, and filter by ``min_count``."""
    grouped = lines.select(F.explode(words(F.col(line_col))).alias("word")).groupBy(
        "word"
    )
    return grouped.agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def run_word_count(
    spark: SparkSession, source: str, target: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Count the words in a directory's text files and write one ``('word', count)`` line per word."""
    counts = checkpoint(
        count_words(read_lines(spark, source, TEXT_FILE_GLOB), min_count=min_count)
    )
    escaped = counts.withColumn("word", F.regexp_replace("word", r"(['\\])", r"\\$1"))
    write_lines(escaped, target, LINE_TEMPLATE, ["word", "n"])
    return counts
