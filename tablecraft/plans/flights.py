"""Flight analytics: traffic, cancellations, distributions and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.execution import run_concurrently, repartition_if_small
from tablecraft.functions.numeric import finite_or_null
from tablecraft.operators.correlation import correlations
from tablecraft.operators.distribution import (
    QUARTILES,
    approximate_quartiles,
    box_stats,
    summarize,
)
from tablecraft.operators.histograms import column_histograms, histogram_2d
from tablecraft.operators.outliers import trace_outlier_passes
from tablecraft.operators.profile import (
    get_most_frequent_keys,
    rank_value_counts,
    rate_by_group,
)
from tablecraft.operators.sampling import sample_exact, sample_fraction
from tablecraft.sources.catalog import Namespace
from tablecraft.sources.files import (
    read_csv,
    read_csv_columns,
    read_mixed_csv,
    write_csv,
    write_parquet,
    write_single_csv,
)
from tablecraft.sources.tables import load_table

SEED = 42
SAMPLE_ROWS = 100_000
EXPORT_FRACTION = 0.01
BINS = 20
TOP_ROUTES = 20

WEEKDAY_COLUMNS = ("day_of_week", "cancelled")
TRIP_COLUMNS = ("air_time", "distance")
CSV_TYPES = {
    "day_of_week": "int",
    **dict.fromkeys(["cancelled", *TRIP_COLUMNS], "double"),
}
DELAY_COLUMNS = ("dep_delay", "arr_delay", "taxi_out", "taxi_in")
DURATION_COLUMNS = ("crs_elapsed_time", "actual_elapsed_time")
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")

FLIGHT_SCHEMA = """
    flight_year int, flight_month int, day_of_month int, day_of_week int, reporting_airline string,
    tail_number string, flight_number int, origin string, dest string, crs_dep_time int,
    dep_time int, dep_delay double, taxi_out double, taxi_in double, crs_arr_time int,
    arr_delay double, cancelled double, cancellation_code string, diverted double,
    crs_elapsed_time double, actual_elapsed_time double, air_time double, flights double,
    distance double, carrier_delay double, weather_delay double, nas_delay double,
    security_delay double, late_aircraft_delay double
"""


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight records from the data directory."""
    return load_table(spark, data_dir, "flight_legs")


def count_cancellations(
    flights: DataFrame, group_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Count flights and cancellations per non-null ``group_col`` value. Supports streaming."""
    non_null = flights.filter(F.col(group_col).isNotNull())
    return rate_by_group(
        non_null, [*within, group_col], F.col("cancelled") == 1
    ).withColumnsRenamed(
        {"n_rows": "n_flights", "n_matches": "n_cancelled", "percent": "cancelled_pct"}
    )


def load_flight_csv(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Overwrite the ``flights`` table in ``folder`` from CSV files whose headers may differ."""
    flights = read_mixed_csv(spark, source, FLIGHT_SCHEMA).drop("file_name")
    return Namespace(spark, folder).replace("flights", flights)


def run_weekday_report(
    spark: SparkSession, source: str, multi_line: bool = False
) -> DataFrame:
    """Report traffic and cancellations in weekday order, parsing only two columns of the CSV."""
    flights = read_csv_columns(
        spark, source, WEEKDAY_COLUMNS, CSV_TYPES, multi_line=multi_line
    )
    return count_cancellations(flights, "day_of_week").orderBy("day_of_week")


def run_sampled_exploration(
    spark: SparkSession,
    source: str,
    folder: str,
    size: int = SAMPLE_ROWS,
    multi_line: bool = False,
) -> DataFrame:
    """Take a fixed-size sample of the flight CSV and return its cancellation report by weekday.

    Writes the sample, its histograms and a 2D histogram of air time and distance to ``folder``.
    """
    columns = WEEKDAY_COLUMNS + TRIP_COLUMNS
    flights = read_csv_columns(spark, source, columns, CSV_TYPES, multi_line=multi_line)
    sample = write_parquet(
        sample_exact(flights, size, SEED), f"{folder}/sample", replace=True
    )
    chart_builders = {
        "histograms": partial(column_histograms, sample, TRIP_COLUMNS, BINS),
        "density": partial(histogram_2d, sample, *TRIP_COLUMNS, BINS),
    }

    def write_chart(name: str) -> None:
        write_parquet(chart_builders[name](), f"{folder}/{name}", replace=True)

    row_count, *_ = run_concurrently(
        spark, [sample.count, *[partial(write_chart, name) for name in chart_builders]]
    )
    report = count_cancellations(sample, "day_of_week")
    sample_size = F.lit(row_count).cast("long").alias("sample_size")
    return report.select("day_of_week", sample_size, *report.columns[1:]).orderBy(
        "day_of_week"
    )


def run_sample_export(
    spark: SparkSession,
    source: str,
    folder: str,
    share: float = EXPORT_FRACTION,
    multi_line: bool = False,
    parts_only: bool = False,
) -> DataFrame:
    """Export a random fraction of a CSV with a header as raw strings and return the written rows.

    Writes two outputs to ``folder``: headerless part files under ``parts``, which must not exist
    yet, and a single ``sample.csv``. The latter is copied from the part files, so both contain the
    same rows. It is written by one task, so set ``parts_only`` to skip it for large samples.
    """
    sample = sample_fraction(
        read_csv(spark, source, multi_line=multi_line), share, SEED
    )
    written = write_csv(sample.replace("", None), f"{folder}/parts", header=False)
    if not parts_only:
        write_single_csv(written, f"{folder}/sample.csv")
    return written


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's delay minutes by cause, counting only finite, positive values.

    Aggregates before unpivoting the causes. ``share_pct`` is null for airlines with no delay.
    """

    def aggregate_cause(cause: str) -> Column:
        minutes = finite_or_null(F.col(f"{cause}_delay"))
        return F.struct(
            F.lit(cause).alias("cause"),
            F.count("*").alias("n_flights"),
            F.count_if(minutes > 0).alias("n_affected"),
            F.sum(F.greatest(minutes, F.lit(0.0))).alias("delay_minutes"),
        )

    by_airline = read_flights(spark, data_dir).groupBy("reporting_airline")
    airline_totals = by_airline.agg(
        F.array(*map(aggregate_cause, CAUSES)).alias("causes")
    )
    total_delay = F.aggregate(
        "causes.delay_minutes", F.lit(0.0), lambda acc, x: acc + x
    )
    causes = airline_totals.select(
        "reporting_airline", F.inline("causes"), total_delay.alias("total")
    )
    share_pct = F.try_divide(100 * F.col("delay_minutes"), F.col("total"))
    return causes.withColumn("share_pct", share_pct).drop("total")


def trip_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of air time and distance."""
    return column_histograms(read_flights(spark, data_dir), TRIP_COLUMNS, BINS)


def trip_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of air time and distance, along with their correlation."""
    return histogram_2d(read_flights(spark, data_dir), *TRIP_COLUMNS, BINS)


def exact_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_ROWS
) -> DataFrame:
    """Return a fixed-size random sample of flight records with all columns."""
    return sample_exact(read_flights(spark, data_dir), size, SEED)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value counts and summary statistics for every numeric column."""
    statistics = (
        "n n_missing mean stddev min_value max_value median mode_value skewness".split()
    )
    return summarize(repartition_if_small(read_flights(spark, data_dir))).select(
        "column_name", *statistics
    )


def sketched_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every numeric column."""
    return approximate_quartiles(read_flights(spark, data_dir))


def text_value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines, aircraft, airports and cancellation codes by frequency."""
    return rank_value_counts(read_flights(spark, data_dir))


def busiest_routes(
    spark: SparkSession, data_dir: str, limit: int = TOP_ROUTES
) -> DataFrame:
    """Return the origin-destination pairs with the most flights."""
    return get_most_frequent_keys(
        read_flights(spark, data_dir), ["origin", "dest"], limit
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the delay, duration and distance columns."""
    measures = [*DELAY_COLUMNS, *DURATION_COLUMNS, *TRIP_COLUMNS]
    return correlations(
        repartition_if_small(read_flights(spark, data_dir)), combinations(measures, 2)
    )


def delays_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate and arrival delay box plot statistics per origin airport."""
    flights = read_flights(spark, data_dir).filter(F.col("origin").isNotNull())
    delay_stats = box_stats(flights, ["arr_delay"], by=["origin"])
    return delay_stats.join(count_cancellations(flights, "origin"), "origin").select(
        "origin",
        "n_flights",
        "cancelled_pct",
        "n",
        F.col("mean").alias("mean_delay"),
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        (F.col("outliers_low") + F.col("outliers_high")).alias("n_outliers"),
    )


def outlier_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers one column at a time and return statistics for each pass."""
    measures = [*DELAY_COLUMNS, *TRIP_COLUMNS]
    finite_cols = [finite_or_null(F.col(name)).alias(name) for name in measures]
    return trace_outlier_passes(
        read_flights(spark, data_dir).select(*finite_cols).dropna(), measures
    )
