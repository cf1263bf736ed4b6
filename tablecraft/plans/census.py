"""Census jobs: parse headerless CSV, check for missing values and bias, and enrich the records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tablecraft.execution import run_concurrently, repartition_if_small
from tablecraft.functions.columns import prevent_inlining, integer_columns
from tablecraft.functions.numeric import parse_truncated_integer
from tablecraft.functions.text import empty_as_null
from tablecraft.literals import as_struct, create_literal_df
from tablecraft.operators.cleaning import drop_incomplete
from tablecraft.operators.distribution import describe
from tablecraft.operators.features import with_products
from tablecraft.operators.joins import full_join_lookup
from tablecraft.operators.profile import mean_by_group, profile_missing_values
from tablecraft.operators.projection import trim_string_columns
from tablecraft.sources.files import read_lines, write_csv, write_parquet
from tablecraft.sources.tables import load_table
from tablecraft.workspace import new_staging_path, materialize_as_parquet

CENSUS_SCHEMA = """
    age int, workclass string, fnlwgt int, education string, education_num int,
    marital_status string, occupation string, relationship string, race string, sex string,
    capital_gain int, capital_loss int, hours_per_week int, native_country string, income string
"""

# Male and female population statistics by marital status.
POPULATION_SCHEMA = "marital_status_statistics string, male double, female double"
POPULATION = [
    ("Never-married", 47.35, 41.81),
    ("Married-AF-spouse", 67.54, 68.33),
    ("Widowed", 3.58, 11.61),
    ("Divorced", 10.82, 15.09),
]

INSPECTED_STATUS = "Divorced"
MIDDLE_AGE_RANGE = (30, 50)


def parse_census(lines: DataFrame, line_col: str) -> DataFrame:
    """Parse unquoted CSV lines into ``CENSUS_SCHEMA``, trimming strings and truncating numbers.

    Missing or empty fields and unparseable numbers become null without affecting other fields.
    """
    schema = as_struct(CENSUS_SCHEMA)
    fields = prevent_inlining(F.split(line_col, ",", len(schema) + 1)).alias("fields")
    tokenized = lines.filter(F.trim(line_col) != "").select(fields)
    raw_records = tokenized.select(
        *[empty_as_null(F.get("fields", index)) for index in range(len(schema))]
    )
    numeric_columns = [
        field.name for field in schema if isinstance(field.dataType, IntegerType)
    ]
    return trim_string_columns(raw_records.toDF(*schema.names)).withColumns(
        {name: parse_truncated_integer(F.col(name)) for name in numeric_columns}
    )


def read_census_folder(spark: SparkSession, source: str) -> DataFrame:
    """Read a folder of headerless census CSV files."""
    return parse_census(read_lines(spark, source), "line")


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the raw ``census_lines`` table in ``data_dir``."""
    return parse_census(
        repartition_if_small(load_table(spark, data_dir, "census_lines")), "raw_line"
    )


def average_gain_by_status(records: DataFrame) -> DataFrame:
    """Average the capital gain of the complete records per marital status."""
    return mean_by_group(drop_incomplete(records), ["marital_status"], "capital_gain")


def filter_by_status(records: DataFrame, status: str) -> DataFrame:
    """Return the complete records with the given marital status."""
    return drop_incomplete(records.filter(F.col("marital_status") == status))


def prepare_census(records: DataFrame) -> DataFrame:
    """Drop incomplete records, add polynomial features and join the population statistics.

    The full outer join preserves unmatched marital statuses from both sides.
    """
    complete = drop_incomplete(records)
    features = with_products(
        complete, integer_columns(complete), squares=True, keep_whole=True
    )
    population = create_literal_df(records.sparkSession, POPULATION, POPULATION_SCHEMA)
    return full_join_lookup(
        features, population, "marital_status", "marital_status_statistics"
    )


def run_preparation(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Prepare the census files in ``source``, overwriting existing outputs in ``folder``.

    Writes ``prepared`` and two reports as CSV with headers, and returns the prepared records.
    """
    records = materialize_as_parquet(read_census_folder(spark, source), "census")
    outputs = {
        f"{folder}/prepared": prepare_census(records),
        f"{folder}/missing_values": profile_missing_values(records),
        f"{folder}/capital_gain": average_gain_by_status(records),
    }
    writes = [
        partial(write_csv, df, path, replace=True) for path, df in outputs.items()
    ]
    return run_concurrently(spark, writes)[0]


def run_bias_check(
    records: DataFrame, folder: str, status: str = INSPECTED_STATUS
) -> DataFrame:
    """Write the ``status`` cohort for inspection and return mean capital gain by marital status."""
    write_parquet(
        filter_by_status(records, status), f"{folder}/inspected", replace=True
    )
    return average_gain_by_status(records)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, along with the total and complete record counts."""
    return profile_missing_values(read_census(spark, data_dir))


def capital_gain_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean capital gain per marital status."""
    return run_bias_check(
        read_census(spark, data_dir), new_staging_path(spark, "census-status")
    )


def divorced_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records of divorced people, the cohort that the bias check inspects."""
    return filter_by_status(read_census(spark, data_dir), INSPECTED_STATUS)


def prepared_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records with polynomial features and population statistics."""
    return prepare_census(read_census(spark, data_dir))


def middle_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the prepared numeric columns, for people aged 30 to 50."""
    return describe(
        prepared_records(spark, data_dir).filter(
            F.col("age").between(*MIDDLE_AGE_RANGE)
        )
    )
