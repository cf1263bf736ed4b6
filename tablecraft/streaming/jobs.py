"""Streaming jobs that incrementally update the stores and reports.

No job uses a watermark, because late data must never be dropped. Writes are idempotent, so
restarts and replayed batches are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablecraft.ml.models import load_model
from tablecraft.plans import cars, flights, orders, wine, wine_models
from tablecraft.plans.game_store import GameStore
from tablecraft.session import override_conf
from tablecraft.sources.keyed import KeyedTable
from tablecraft.sources.records import extract_records
from tablecraft.streaming.inbox import Inbox

RESPONSE_SCHEMA = "fetch_id bigint, payload string"
FILE_SCHEMA = "file_name string, payload string"

# A query keeps one state store per shuffle partition for its lifetime; a year has only 84 groups.
WEEKDAY_STATE_PARTITIONS = 2
MONTH_COLUMNS = ("flight_year", "flight_month")
FLIGHT_SCHEMA = "flight_year int, flight_month int, day_of_week int, cancelled double"
WEEKDAY_REPORT_SCHEMA = """
    flight_year int, flight_month int, day_of_week int, n_flights bigint, n_cancelled bigint,
    cancelled_pct double
"""
SAMPLE_SCHEMA = """
    sample_id bigint, fixed_acidity double, volatile_acidity double, citric_acid double,
    residual_sugar double, chlorides double, free_sulfur_dioxide double,
    total_sulfur_dioxide double, density double, ph double, sulphates double, alcohol double,
    quality int
"""


def ingest_games(spark: SparkSession, inbox: Inbox, folder: str) -> StreamingQuery:
    """Ingest finished games from incoming feed responses, storing each game once.

    The store deduplicates against its own keys, which avoids unbounded streaming state.
    """
    return inbox.for_each_batch(
        inbox.read(spark, RESPONSE_SCHEMA), GameStore(spark, folder).load
    )


def upsert_orders(spark: SparkSession, inbox: Inbox, folder: str) -> StreamingQuery:
    """Upsert into the order store, tolerating late, out-of-order and duplicate writes."""
    store = orders.OrderStore(spark, folder)
    return inbox.for_each_batch(inbox.read(spark, orders.WRITE_SCHEMA), store.put)


def track_car_models(spark: SparkSession, inbox: Inbox, folder: str) -> StreamingQuery:
    """Maintain the first record per car model; a late file that sorts earlier replaces it."""
    records_df = cars.rounded_and_ranked(
        extract_records(inbox.read(spark, FILE_SCHEMA), cars.CAR_SCHEMA)
    )
    return inbox.for_each_batch(records_df, _get_car_model_table(spark, folder).upsert)


def read_car_models(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``track_car_models``."""
    return _get_car_model_table(spark, folder).read().drop("format_rank")


def track_weekday_report(
    spark: SparkSession, inbox: Inbox, folder: str
) -> StreamingQuery:
    """Maintain flight and cancellation counts by month and weekday.

    The aggregation state is one row of counts per month and weekday; changed rows are upserted.
    """
    report_df = flights.count_cancellations(
        inbox.read(spark, FLIGHT_SCHEMA), "day_of_week", within=MONTH_COLUMNS
    )
    with override_conf(spark, "spark.sql.shuffle.partitions", WEEKDAY_STATE_PARTITIONS):
        return inbox.for_each_batch(report_df, _get_weekday_table(spark, folder).upsert)


def read_weekday_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``track_weekday_report``."""
    return _get_weekday_table(spark, folder).read()


def score_wine(
    spark: SparkSession,
    inbox: Inbox,
    folder: str,
    model_path: str,
    schema: str = SAMPLE_SCHEMA,
    settings: wine.Settings = wine.DEFAULTS,
) -> StreamingQuery:
    """Append each incoming sample's actual and predicted quality to a Parquet table exactly once."""
    samples_df = inbox.read(spark, schema)
    predictions_df = wine_models.predict_quality(
        load_model(model_path), samples_df, settings
    )
    return inbox.writer(predictions_df).format("parquet").start(folder)


def read_wine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by ``score_wine`` with its default settings."""
    return spark.read.schema("sample_id bigint, actual int, predicted double").parquet(
        folder
    )


def _get_car_model_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = f"{cars.CAR_SCHEMA}, file_name string, record_no int, format_rank bigint"
    return KeyedTable(
        spark, folder, schema, [cars.KEY], cars.SOURCE_ORDER, keep="first"
    )


def _get_weekday_table(spark: SparkSession, folder: str) -> KeyedTable:
    # Counts increase monotonically, so the row with the highest flight count is the latest.
    return KeyedTable(
        spark,
        folder,
        WEEKDAY_REPORT_SCHEMA,
        [*MONTH_COLUMNS, "day_of_week"],
        ["n_flights"],
    )
