"""Spark session creation, configuration and concurrent execution of independent steps."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# These never affect results. They display timestamps in UTC and let Spark split skewed join
# partitions even if that requires an extra shuffle.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    _FORCE_SKEW_JOIN_CONF: "true",
}
# Disable the Spark UI and Python call-site capture for column expressions. Track skewed block sizes
# accurately: above 2,000 shuffle partitions Spark averages them, which would hide skew from AQE.
_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}
_MAX_CONCURRENT_STEPS = 8

# Number of active contexts using each temporary setting, per session.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and spark-submit options override `apply_defaults`.

    The Spark UI is disabled unless enabled in `settings`.
    """
    startup_conf = {**_STARTUP_DEFAULTS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set `SQL_DEFAULTS` and the initial shuffle partition count, unless already configured.

    AQE coalesces small shuffle partitions but never adds any, so clusters start with far more
    than the default 200.
    """
    defaults = dict(SQL_DEFAULTS)
    cores = spark.sparkContext.defaultParallelism
    if _is_unset(spark, "spark.sql.shuffle.partitions"):
        num_partitions = (
            2 * cores if runs_on_one_machine(spark) else max(2000, 16 * cores)
        )
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_partitions
        )
    for name, value in defaults.items():
        if _is_unset(spark, name):
            spark.conf.set(name, value)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization unless already configured, without applying other defaults."""
    if _is_unset(spark, _FORCE_SKEW_JOIN_CONF):
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, SQL_DEFAULTS[_FORCE_SKEW_JOIN_CONF])


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session is in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def partition_per_core_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for streaming state and cached data, whose partitions Spark never coalesces.

    Local mode uses one shuffle partition per core, since the default 200 would mostly add overhead.
    Clusters keep their configured count.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if runs_on_one_machine(spark) else {}


def driver_side_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that lists partitions on the driver in local mode to avoid a job."""
    listing_conf = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
    return temporary_defaults(spark, listing_conf if runs_on_one_machine(spark) else {})


def shared_codegen(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that lets equivalent union branches reuse compiled code."""
    return temporary_defaults(spark, {"spark.sql.codegen.useIdInClassName": "false"})


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    This uses cluster capacity that would be idle during a job's final tasks and file commit.
    Waits for all steps to finish, then raises the first failure, if any.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
    return [future.result() for future in futures]


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` to unset config keys until the last context using each key exits."""
    with _settings_lock:
        applied_keys = [
            name
            for name in defaults
            if _setting_ref_counts[spark, name] or _is_unset(spark, name)
        ]
        for name in applied_keys:
            spark.conf.set(name, defaults[name])
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for name in applied_keys:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def _is_unset(spark: SparkSession, name: str) -> bool:
    return spark.conf.get(name, None) is None
