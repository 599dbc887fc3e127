"""SparkSession configuration and concurrent job execution."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6
_SETTINGS_LOCK = Lock()
# Reference counts of active ``default_settings`` blocks, keyed by session and setting.
_SETTING_REF_COUNTS: Counter = Counter()

# These settings affect only performance and display, never results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse more generated classes per source and batch than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # This is also the minimum input split size, and 1 MB of Parquet holds over 100,000 plays.
    "spark.sql.files.openCostInBytes": "1m",
    # Use a shuffled hash join, which avoids sorting plays, when every shuffle partition of the
    # dimension export is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# For steps that sort or aggregate a whole input split, which decompresses to about 7x its size.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already configured and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the application's SparkSession. ``master`` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("playtally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, SQL_DEFAULTS)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding user-configured values.

    Blocks may overlap across threads; a setting stays in effect until the last one using it exits.
    """
    with _SETTINGS_LOCK:
        shared_keys = [key for key in settings if _SETTING_REF_COUNTS[id(spark), key]]
        acquired_refs = [
            (id(spark), key)
            for key in (*shared_keys, *apply_default_settings(spark, settings))
        ]
        _SETTING_REF_COUNTS.update(acquired_refs)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _SETTING_REF_COUNTS.subtract(acquired_refs)
            for session_id, key in acquired_refs:
                if not _SETTING_REF_COUNTS[session_id, key]:
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for every item concurrently, so small writes do not leave the cluster idle.

    The first failure in input order is raised only after all jobs finish, so no writes continue in
    the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_all(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables with ``run_concurrently`` and return their results."""
    return run_concurrently(spark, lambda action: action(), actions)
