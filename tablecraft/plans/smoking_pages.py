"""Scrape smoking statistics from fetched web pages and use them to impute heart exam data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.imputation import fill_from_band_table
from tablecraft.operators.scraping import (
    extract_list_facts,
    extract_table_cells,
    extract_table_rows,
)
from tablecraft.plans import heart_exploration
from tablecraft.plans.smoking_rates import KNOWN_FLAGS
from tablecraft.sources.files import write_parquet
from tablecraft.sources.tables import load_table

KEY = "page_id"

CAPTION = "daily smokers by age"
AGE_COLUMN, RATE_COLUMN = 0, 10
FACT_PHRASES = ("adult men", "adult women")
FACT_HEADING = "By Age"

# Matches age groups such as "18-24" (with a hyphen or an en dash) and "75+".
BAND_PATTERN = r"\A([0-9]{1,3})(?:[-\x{2013}]([0-9]{1,3})|\+)\z"
MAX_AGE = 999
PERCENT_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched pages from the data directory."""
    return load_table(spark, data_dir, "smoking_pages")


def extract_rates_by_age_group(pages: DataFrame) -> DataFrame:
    """Extract the age group and rate by column index from each table with enough columns."""
    table_rows = extract_table_rows(pages, KEY, CAPTION)
    return table_rows.filter(
        (F.size("headers") > RATE_COLUMN) & (F.size("cells") > 0)
    ).select(
        KEY,
        "row_no",
        F.get("cells", AGE_COLUMN).alias("age_group"),
        F.get("headers", RATE_COLUMN).alias("rate_header"),
        F.get("cells", RATE_COLUMN).alias("rate_text"),
    )


def build_age_bands(rates: DataFrame) -> DataFrame:
    """Average the parseable percentages for each age band across all pages, as a fraction."""
    age_group = F.col("age_group")
    percent = F.col("rate_text")
    low, high = (
        F.regexp_extract(age_group, BAND_PATTERN, group_idx).try_cast("int")
        for group_idx in (1, 2)
    )
    return (
        rates.filter(age_group.rlike(BAND_PATTERN) & percent.rlike(PERCENT_PATTERN))
        .groupBy(low.alias("band_low"), high.alias("band_high"))
        .agg((F.avg(percent.try_cast("double")) / 100).alias("rate"))
    )


def fill_smoking_from_pages(exams: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each exam's smoking flag if known, otherwise the scraped rate and band for its age."""
    bands = build_age_bands(extract_rates_by_age_group(pages))
    imputed = fill_from_band_table(exams, "smoke", KNOWN_FLAGS, "age", bands, MAX_AGE)
    return imputed.select(
        heart_exploration.KEY,
        F.col("rate").alias("smoking_rate"),
        "band_low",
        "band_high",
    )


def run_scrape(pages: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``facts`` and ``rates`` tables in ``output_dir`` and return the rates."""
    facts = extract_list_facts(pages, KEY, FACT_PHRASES, FACT_HEADING)
    write_parquet(facts, f"{output_dir}/facts", replace=True)
    return write_parquet(
        extract_rates_by_age_group(pages), f"{output_dir}/rates", replace=True
    )


def statistics_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of each page's smoking table with its column header."""
    return extract_table_cells(read_pages(spark, data_dir), KEY, CAPTION)


def scraped_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's smoking rate per age group as unparsed text."""
    return extract_rates_by_age_group(read_pages(spark, data_dir))


def scraped_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's list items about men, women and age groups."""
    return extract_list_facts(
        read_pages(spark, data_dir), KEY, FACT_PHRASES, FACT_HEADING
    )


def exams_with_scraped_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the exams' unknown smoking flags using scraped rates instead of hardcoded ones."""
    exams = heart_exploration.read_exams(spark, data_dir)
    return fill_smoking_from_pages(exams, read_pages(spark, data_dir))
