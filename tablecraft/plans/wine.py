"""Wine sample cleaning, scaling and feature engineering, run directly or as resumable steps."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import numeric_columns, quote_identifier, text_columns
from tablecraft.functions.draws import random_bits_by_key
from tablecraft.ml.robustness import NoiseTest
from tablecraft.operators.cleaning import drop_incomplete
from tablecraft.operators.distribution import describe
from tablecraft.operators.encoding import label_encode
from tablecraft.operators.features import add_noise, with_maxima, with_products
from tablecraft.operators.joins import merge_features
from tablecraft.operators.outliers import OutlierRule, drop_outliers
from tablecraft.operators.profile import get_table_shapes
from tablecraft.operators.sampling import TEST, TRAIN, Split, split_exact
from tablecraft.operators.scaling import RangeScaler
from tablecraft.sources.catalog import Bucketed, Namespace, Table
from tablecraft.sources.files import write_parquet
from tablecraft.sources.tables import load_table
from tablecraft.workspace import new_staging_path

RAW = "wine_raw"
CLEAN = "wine_clean"
SCALER = "wine_scaler"
TRAINING, TESTING = "wine_train", "wine_test"
PRODUCTS = "wine_products"
MAXIMA = "wine_maxima"
MODEL_INPUT = "wine_model_input"


@dataclass(frozen=True)
class Settings:
    """Thresholds and key and label columns for the wine jobs. Other columns are selected by type.

    ``held_out_share`` is the fraction used for both the test and the validation set. Set
    ``multi_line`` if values in the source CSV may contain newlines.
    """

    key: str = "sample_id"
    label: str = "quality"
    outliers: OutlierRule = OutlierRule()
    held_out_share: float = 0.2
    seed: int = 42
    contest_iterations: int = 1000
    challenger_tolerance: float = 0.01
    noise: NoiseTest = NoiseTest()
    multi_line: bool = False

    def features(self, df: DataFrame) -> list[str]:
        """List the numeric columns other than the key and the label."""
        return numeric_columns(df, [self.key, self.label])


DEFAULTS = Settings()


class ScaledSplit(NamedTuple):
    """A train/test split with scaled features, and the scaler fitted on the training set."""

    split: Split
    scaler: RangeScaler

    def tables(self) -> dict[str, DataFrame]:
        """Return the training, test and scaler tables, keyed by table name."""
        return {
            TRAINING: self.split.part(TRAIN),
            TESTING: self.split.part(TEST),
            SCALER: self.scaler.to_table(self.split.rows.sparkSession),
        }


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw samples from the data directory."""
    return load_table(spark, data_dir, "wine_samples")


def clean(samples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop incomplete samples, remove outliers column by column and label-encode string columns."""
    filtered = drop_outliers(
        drop_incomplete(samples), settings.features(samples), settings.outliers
    )
    return label_encode(
        filtered, text_columns(filtered, [settings.key, settings.label])
    )


def split_and_scale(cleaned: DataFrame, settings: Settings = DEFAULTS) -> ScaledSplit:
    """Hold out an exact-size test set and min-max scale both sets using the training ranges."""
    feature_cols = settings.features(cleaned)
    split = split_exact(
        cleaned, settings.key, {TEST: settings.held_out_share}, settings.seed
    )
    scaler = RangeScaler.fit(split.part(TRAIN), feature_cols)
    output_cols = map(
        quote_identifier, [settings.key, "split", *feature_cols, settings.label]
    )
    return ScaledSplit(
        split._replace(rows=scaler.scale(split.rows).select(*output_cols)), scaler
    )


def build_feature_table(
    samples: DataFrame,
    add_features: Callable[..., DataFrame],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return only the key and the pairwise feature columns derived by ``add_features``."""
    expanded = add_features(samples, settings.features(samples))
    return expanded.drop(*[name for name in samples.columns if name != settings.key])


def store_training_tables(
    read_raw: Callable[[], DataFrame],
    namespace: Namespace,
    settings: Settings = DEFAULTS,
) -> None:
    """Write the raw, clean, training, test and scaler tables, skipping completed steps."""

    def build_split_tables() -> dict[str, Table]:
        cleaned = namespace.read(CLEAN)
        tables = split_and_scale(cleaned, settings).tables()
        return {
            **tables,
            TRAINING: Bucketed.sized_like(cleaned, tables[TRAINING], settings.key),
        }

    namespace.step("load", lambda: {RAW: read_raw()})
    namespace.step("clean", lambda: {CLEAN: clean(namespace.read(RAW), settings)})
    namespace.step("split", build_split_tables)


def build_training_features(
    namespace: Namespace,
    add_features: Callable[..., DataFrame],
    settings: Settings = DEFAULTS,
) -> Bucketed:
    """Build a feature table bucketed like the training table to avoid shuffling its wide rows."""
    features = build_feature_table(namespace.read(TRAINING), add_features, settings)
    return Bucketed.sized_like(namespace.read(CLEAN), features, settings.key)


def store_model_input(namespace: Namespace, settings: Settings = DEFAULTS) -> None:
    """Write the training rows joined with their pairwise products, then drop the products table."""

    def build_model_input() -> dict[str, DataFrame]:
        return {
            MODEL_INPUT: merge_features(
                namespace.read(TRAINING), namespace.read(PRODUCTS), settings.key
            )
        }

    namespace.step(
        "products",
        lambda: {PRODUCTS: build_training_features(namespace, with_products, settings)},
    )
    namespace.step("model_input", build_model_input, consumes=[PRODUCTS])


def run_preparation(
    read_raw: Callable[[], DataFrame],
    namespace: Namespace,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run or resume all five preparation steps and return the shape of each remaining table."""
    store_training_tables(read_raw, namespace, settings)
    store_model_input(namespace, settings)
    return get_table_shapes(
        {table: namespace.read(table) for table in namespace.tables()}
    )


def prepared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training tables, then resume preparation in a second run on the same directory."""
    read_raw = partial(read_samples, spark, data_dir)
    first_run = Namespace.fresh(spark)
    store_training_tables(read_raw, first_run)
    return run_preparation(read_raw, Namespace(spark, first_run.folder))


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the samples, write them to Parquet and return the written table."""
    cleaned = clean(read_samples(spark, data_dir))
    return write_parquet(cleaned, new_staging_path(spark, CLEAN), replace=True)


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric columns of the cleaned samples."""
    return describe(clean(read_samples(spark, data_dir)).drop(DEFAULTS.key))


def scaled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scaled training and test sets and their scaler, and return the union of the sets."""
    scaled = split_and_scale(clean_samples(spark, data_dir))
    namespace = Namespace.fresh(spark)
    namespace.step("split", scaled.tables)
    train = namespace.read(TRAINING).withColumn("split", F.lit(TRAIN))
    test = namespace.read(TESTING).withColumn("split", F.lit(TEST))
    return train.union(test).select(*scaled.split.rows.columns)


def measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a [0, 1] min-max scaler on all samples and write its parameters as a table."""
    return _fit_and_store_scaler(read_samples(spark, data_dir))


def scaled_and_restored(
    spark: SparkSession, data_dir: str, color: str = "white"
) -> DataFrame:
    """Scale all samples with a saved scaler fitted on one colour, then inverse-transform them.

    Scaled values outside [0, 1] show where other colours fall outside that colour's range.
    """
    samples = read_samples(spark, data_dir)
    scaler = RangeScaler.from_table(
        _fit_and_store_scaler(samples.filter(F.col("color") == color))
    )
    feature_cols = list(scaler.ranges)
    scaled = scaler.scale(samples).withColumn("scaled", F.array(*feature_cols))
    round_tripped = scaler.restore(scaled).withColumns(
        {"column_name": F.lit(feature_cols), "restored": F.array(*feature_cols)}
    )
    return round_tripped.select(
        DEFAULTS.key, F.inline(F.arrays_zip("column_name", "scaled", "restored"))
    )


def pairwise_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product of every pair of raw features."""
    return build_feature_table(read_samples(spark, data_dir), with_products)


def pairwise_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of every pair of raw features."""
    return build_feature_table(read_samples(spark, data_dir), with_maxima)


def noisy_samples(
    spark: SparkSession, data_dir: str, noise: NoiseTest = NoiseTest()
) -> DataFrame:
    """Add Gaussian noise to each sample's features, leaving the label unchanged."""
    samples = read_samples(spark, data_dir)
    feature_cols = DEFAULTS.features(samples)
    random_bits = random_bits_by_key(samples, DEFAULTS.key, noise.seed, "noise")
    noisy = add_noise(samples, feature_cols, random_bits, noise.stddev)
    return noisy.select(DEFAULTS.key, *feature_cols, DEFAULTS.label)


def _fit_and_store_scaler(train: DataFrame) -> DataFrame:
    spark = train.sparkSession
    scaler = RangeScaler.fit(train, DEFAULTS.features(train))
    return write_parquet(scaler.to_table(spark), new_staging_path(spark, SCALER))
