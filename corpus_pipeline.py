"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``. It processes the previous stage's output
and reads only the labels and the benchmark from the data directory ``sf_dir``. Filter stages
preserve all input columns, including any extra ones. Every stage returns an empty DataFrame for
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm.decontamination import drop_contaminated
from tablecraft.llm.jaccard_join import JaccardJoin
from tablecraft.llm.packing import pack_documents
from tablecraft.llm.quality import QualityFilter
from tablecraft.llm.queries import (
    build_benchmark_index,
    read_documents,
    get_tokenizer_path,
)
from tablecraft.llm.toxicity import ToxicityModel, drop_toxic
from tablecraft.sources.tables import load_table
from tablecraft.workspace import materialize_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return QualityFilter.calibrate(docs, load_table(spark, sf_dir, "labels")).keep(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold (or the default if unset)."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, load_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group. Drop rows with a null id."""
    return JaccardJoin().drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text contains a benchmark item. Rows with null text are kept."""
    return drop_contaminated(docs, build_benchmark_index(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's token ids into sequences. Null text yields only the separator token."""
    return pack_documents(docs, get_tokenizer_path())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared folder as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
