"""Spark session setup, shuffle partition tuning and concurrent execution of actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

# Performance and housekeeping settings; none of them affects results.
DEFAULT_SETTINGS = {
    "spark.log.level": "WARN",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.debug.maxToStringFields": "1000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Compressed Parquet expands to several times its on-disk size in memory.
INPUT_BYTES_PER_PARTITION = 64 << 20
# Above this limit, the overhead of tiny shuffle blocks outweighs the cost of spilling.
MAX_SHUFFLE_PARTITIONS = 50_000

MAX_CONCURRENT_ACTIONS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with ``DEFAULT_SETTINGS``, overridden by ``settings``.

    Settings passed to ``spark-submit`` take precedence over the defaults.
    """
    overrides = dict(settings or {})
    # spark-submit settings are only visible from Python once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    submit_conf = dict(SparkConf().getAll())
    defaults = {
        name: value
        for name, value in DEFAULT_SETTINGS.items()
        if name not in submit_conf
    }
    return SparkSession.builder.config(map=defaults | overrides).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the initial shuffle partition count from the input size, unless already configured.

    Adaptive query execution coalesces small partitions, so overestimating is cheap. Streaming
    state is not affected.
    """
    if not any(
        spark.conf.get(name, None)
        for name in (INITIAL_PARTITIONS_SETTING, SHUFFLE_PARTITIONS_SETTING)
    ):
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            input_bytes // INPUT_BYTES_PER_PARTITION,
        )
        spark.conf.set(
            INITIAL_PARTITIONS_SETTING, min(num_partitions, MAX_SHUFFLE_PARTITIONS)
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently and return their results keyed by action name.

    An action's final tasks rarely saturate the cluster, so overlapping actions reduces total
    runtime. Worker threads inherit the job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
