"""SparkSession builders and the configuration used to run and test the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile longer methods, so wide projections are faster when Spark splits them.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
LONGEST_COMPILED_METHOD = "8000"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    METHOD_LIMIT_SETTING: LONGEST_COMPILED_METHOD,
    # A single job can generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes wide plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and parallelism to the cluster config."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core and the UI disabled."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("tablecraft", {**local_settings, **(settings or {})})


@contextmanager
def override_conf(
    spark: SparkSession, setting: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a Spark setting. Streams started inside the block keep the override."""
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def enable_wide_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep wide projections JIT-compiled within a block, even in an externally created session."""
    return override_conf(spark, METHOD_LIMIT_SETTING, LONGEST_COMPILED_METHOD)
