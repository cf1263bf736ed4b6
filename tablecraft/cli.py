"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablecraft.ml.models import save_model
from tablecraft.ml.robustness import NoiseTest
from tablecraft.operators.outliers import OutlierRule
from tablecraft.plans import (
    cars,
    census,
    flights,
    game_store,
    heart_cleaning,
    heart_exploration,
    heart_models,
    orders,
    passengers,
    smoking_pages,
    wine,
    wine_models,
    words,
)
from tablecraft.session import build_session
from tablecraft.sources.catalog import Namespace
from tablecraft.sources.database import Database
from tablecraft.sources.files import read_csv
from tablecraft.sources.records import read_folder
from tablecraft.streaming import jobs
from tablecraft.streaming.inbox import Inbox

# A JDBC URL usually contains a password, so read it from the environment, not the command line.
DATABASE_URL_VARIABLE = "TABLECRAFT_JDBC_URL"


def compare_heart_cohorts(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Append exam CSV to the exam table in a folder and compare blood pressure between cohorts."""
    return heart_exploration.run_cohort_report(source, Namespace(spark, folder))


def compare_heart_classifiers(
    spark: SparkSession, source: str, folder: str
) -> DataFrame:
    """Clean exam CSV and compare three heart disease classifiers."""
    return heart_models.run_comparison(
        heart_cleaning.clean_exam_csv(spark, source), folder
    )


def compare_heart_kernel_svm(
    spark: SparkSession, source: str, folder: str
) -> DataFrame:
    """Clean exam CSV and compare per-exam predictions of a kernel SVM and two other classifiers."""
    return heart_models.compare_predictions(
        heart_cleaning.clean_exam_csv(spark, source), folder
    )


def select_heart_model(
    spark: SparkSession, source: str, folder: str, resume: bool = False
) -> DataFrame:
    """Select, refit, evaluate and save the best of six heart disease models."""
    return heart_models.run_model_selection(
        source, _resume_or_create_run(spark, folder, resume)
    )


def scrape_smoking_data(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Scrape smoking rates and facts from a Parquet table of fetched pages."""
    return smoking_pages.run_scrape(spark.read.parquet(source), folder)


def run_car_etl(
    spark: SparkSession, source: str, folder: str, database: bool = False
) -> DataFrame:
    """Load a folder of CSV, JSON and XML files and deduplicate the records by car model."""
    target_db = Database(os.environ[DATABASE_URL_VARIABLE]) if database else None
    files, lines = read_folder(spark, source)
    return cars.run_etl(files, Namespace(spark, folder), target_db, lines)


def ingest_game_feed(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Ingest new completed games from a Parquet table of feed responses into the store."""
    return game_store.run_feed_load(spark.read.parquet(source), folder)


def list_stored_games(
    spark: SparkSession, folder: str, skip: int = 0, count: int = 20
) -> DataFrame:
    """Show one page of the stored games in key order."""
    return game_store.GameStore(spark, folder).page(skip, count)


def find_stored_games(
    spark: SparkSession,
    folder: str,
    equal_to: str,
    fields: str = "date_time,away_team,home_team",
) -> DataFrame:
    """Show the stored games that match equality filters given as a JSON object."""
    return game_store.GameStore(spark, folder).find(
        json.loads(equal_to), fields.split(",")
    )


def get_player_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Show each player's totals per season in the stored games."""
    return game_store.GameStore(spark, folder).player_season_totals()


def compact_order_store(spark: SparkSession, folder: str) -> None:
    """Compact the order store and its category index. Run only while its stream is stopped."""
    orders.OrderStore(spark, folder).compact()


def get_customer_orders(spark: SparkSession, folder: str, customer: str) -> DataFrame:
    """Show one customer's stored orders."""
    return orders.OrderStore(spark, folder).of_customer(customer)


def get_category_orders(
    spark: SparkSession, folder: str, category: str, first_day: str, last_day: str
) -> DataFrame:
    """Show one category's stored orders between two ISO dates."""
    date_range = map(date.fromisoformat, (first_day, last_day))
    return orders.OrderStore(spark, folder).in_category(category, *date_range)


def run_wine_regression(
    spark: SparkSession,
    source: str,
    folder: str,
    resume: bool = False,
    key: str = wine.DEFAULTS.key,
    label: str = wine.DEFAULTS.label,
) -> DataFrame:
    """Fit, save and apply a linear model that predicts a CSV table's label column."""
    settings = wine.Settings(key, label)
    return wine_models.run_regression(
        source, _resume_or_create_run(spark, folder, resume), settings
    )


def run_wine_challenge(
    spark: SparkSession,
    source: str,
    folder: str,
    resume: bool = False,
    key: str = wine.DEFAULTS.key,
    label: str = wine.DEFAULTS.label,
    outlier_reach: float = wine.DEFAULTS.outliers.reach,
    tolerance: float = wine.DEFAULTS.challenger_tolerance,
    noise: float = wine.DEFAULTS.noise.stddev,
) -> DataFrame:
    """Evaluate two engineered feature sets against the production classifier on a CSV table."""
    settings = wine.Settings(
        key,
        label,
        outliers=OutlierRule(outlier_reach),
        challenger_tolerance=tolerance,
        noise=NoiseTest(noise),
    )
    return wine_models.run_feature_challenge(
        source, _resume_or_create_run(spark, folder, resume), settings
    )


def fit_wine_model(spark: SparkSession, source: str, model: str) -> None:
    """Fit a wine quality regression on raw CSV features and save the model for stream-wine."""
    save_model(
        wine_models.fit_regression(read_csv(spark, source, infer_types=True)), model
    )


def stream_wine(
    spark: SparkSession, source: str, folder: str, model: str, interval: str = ""
) -> None:
    """Score a stream of wine samples with a model saved by wine-fit."""
    inbox = Inbox(source, f"{folder}/_progress", interval=interval)
    jobs.score_wine(spark, inbox, folder, model).awaitTermination()


def _stream(job: Callable, default_format: str = "parquet") -> Callable[..., None]:
    def run(
        spark: SparkSession,
        source: str,
        folder: str,
        file_format: str = default_format,
        interval: str = "",
    ) -> None:
        inbox = Inbox(source, f"{folder}/_progress", file_format, interval=interval)
        job(spark, inbox, folder).awaitTermination()

    run.__doc__ = job.__doc__
    return run


def _resume_or_create_run(spark: SparkSession, folder: str, resume: bool) -> Namespace:
    """Resume the run in ``folder``, or start a new run in a subdirectory."""
    return Namespace(spark, folder) if resume else Namespace.fresh(spark, folder)


Jobs = Mapping[str, Callable[..., DataFrame | None]]

JOBS: Jobs = {
    "heart-cohorts": compare_heart_cohorts,
    "heart-clean": heart_cleaning.run_cleaning,
    "heart-compare": compare_heart_classifiers,
    "heart-kernel": compare_heart_kernel_svm,
    "heart-select": select_heart_model,
    "smoking-scrape": scrape_smoking_data,
    "flight-load": flights.load_flight_csv,
    "flight-weekdays": flights.run_weekday_report,
    "flight-explore": flights.run_sampled_exploration,
    "sample-export": flights.run_sample_export,
    "car-etl": run_car_etl,
    "census-prepare": census.run_preparation,
    "word-count": words.run_word_count,
    "game-load": ingest_game_feed,
    "game-page": list_stored_games,
    "game-find": find_stored_games,
    "player-totals": get_player_totals,
    "order-load": orders.load_order_csv,
    "order-compact": compact_order_store,
    "customer-orders": get_customer_orders,
    "category-orders": get_category_orders,
    "wine-regression": run_wine_regression,
    "wine-challenge": run_wine_challenge,
    "wine-fit": fit_wine_model,
    "passenger-survival": passengers.run_survival_model,
    "stream-games": _stream(jobs.ingest_games),
    "stream-orders": _stream(jobs.upsert_orders),
    "stream-cars": _stream(jobs.track_car_models, "whole_files"),
    "stream-flights": _stream(jobs.track_weekday_report),
    "stream-wine": stream_wine,
}


def build_parser(offered: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build the parser. Required job parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(
        prog="tablecraft", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif isinstance(default, bool):
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(option, type=type(default), default=default)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Jobs = JOBS,
) -> None:
    """Run one job and print the first rows of its result."""
    job_args = vars(build_parser(offered).parse_args(argv))
    name = job_args.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tablecraft").setLevel(logging.INFO)
    result = offered[name](spark or build_session(f"tablecraft {name}"), **job_args)
    if result is not None:
        result.show(truncate=False)
