"""Ingestion and exploratory analysis of raw heart exam data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, integer_columns
from tablecraft.operators.cleaning import drop_sentinels
from tablecraft.operators.correlation import scatter_points
from tablecraft.operators.distribution import box_stats
from tablecraft.operators.histograms import HistogramSpec, histograms
from tablecraft.operators.ordering import add_row_numbers
from tablecraft.operators.profile import profile_missing_values
from tablecraft.operators.projection import select_by_position
from tablecraft.sources.catalog import Namespace
from tablecraft.sources.files import read_csv
from tablecraft.sources.tables import load_table

KEY, LABEL = "exam_id", "target"
EXAM_TABLE = "heart_exams"

# Zero is physiologically impossible here; the source uses it as a sentinel for "not measured".
READING_COLUMNS = ("trestbps", "chol")
BOX_PLOT_COLUMNS = 15

# Cohort name -> (filter column, filter value, number of histogram bins).
COHORTS = {
    "male": ("sex", 1, 10),
    "female": ("sex", 0, 10),
    "smokers": ("smoke", 1, 20),
    "nonsmokers": ("smoke", 0, 20),
}


def read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw exams from the data directory."""
    return load_table(spark, data_dir, EXAM_TABLE)


def load_exam_csv(source: str, namespace: Namespace) -> DataFrame:
    """Append a CSV with a header to the exam table, creating it with an inferred schema if needed.

    Integer columns are widened to ``bigint`` so that larger IDs in later files still fit. Later
    loads are cast to the table's schema and fail if a value cannot be cast.
    """
    is_first_load = not namespace.has(EXAM_TABLE)
    exams = read_csv(namespace.spark, source, infer_types=is_first_load)
    if is_first_load:
        dtypes = dict.fromkeys(integer_columns(exams), "bigint")
    else:
        dtypes = dict(namespace.read(EXAM_TABLE).dtypes)
    typed_exams = exams.withColumns(
        {name: column(name).cast(dtype) for name, dtype in dtypes.items()}
    )
    return namespace.append(EXAM_TABLE, typed_exams)


def compare_cohorts(exams: DataFrame) -> DataFrame:
    """Compute each cohort's resting blood pressure mean and histogram, binned on its own range."""
    histogram_specs = {
        cohort: HistogramSpec(
            F.when(F.col(filter_col) == value, F.col("trestbps")), bins
        )
        for cohort, (filter_col, value, bins) in COHORTS.items()
    }
    return histograms(drop_sentinels(exams, READING_COLUMNS), histogram_specs).select(
        F.col("series").alias("cohort"),
        "bin",
        "bin_low",
        "bin_high",
        "n",
        F.col("series_n").alias("cohort_n"),
        F.col("series_mean").alias("cohort_mean"),
    )


def run_cohort_report(source: str, namespace: Namespace) -> DataFrame:
    """Load a CSV into the exam table and compare blood pressure by sex and by smoking status."""
    return compare_cohorts(load_exam_csv(source, namespace))


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the leading exam columns to reveal outliers and sentinels."""
    exams = read_exams(spark, data_dir).drop(KEY)
    return box_stats(select_by_position(exams, range(BOX_PLOT_COLUMNS))).drop("mean")


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per exam column to identify which ones need imputation."""
    return profile_missing_values(read_exams(spark, data_dir))


def readings_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted scatter plot points for blood pressure and cholesterol against age."""
    return scatter_points(
        drop_sentinels(read_exams(spark, data_dir), READING_COLUMNS),
        "age",
        READING_COLUMNS,
    )


def numbered_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row numbers in source order, regardless of gaps in exam IDs."""
    return add_row_numbers(read_exams(spark, data_dir).select(KEY), [KEY], "row_id")
