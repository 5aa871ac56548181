"""Helpers for session configuration, the shared checkpoint directory and concurrent Spark actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Jobs depend on these settings and apply them unless the session has set them explicitly.
REQUIRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark 4.1 can plan a union of co-partitioned inputs as partitioned but execute it as a
    # plain concatenation, so a downstream join fails with mismatched partition counts.
    "spark.sql.unionOutputPartitioning": "false",
    # JSON objects with duplicate keys are still valid.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These clean up checkpoints and reduce planning time. They can only be set at session startup.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Default size thresholds above which operators switch strategy. Each can be overridden with
# spark.feedtide.NAME; none affects results.
LIMITS = {
    # Maximum number of snapshot rows compared as a single array.
    "maxPackRows": 10_000,
    # Maximum number of rows from one group in a single window partition.
    "maxWindowRows": 1_000_000,
    # Maximum number of key rows to broadcast (a few tens of megabytes).
    "maxBroadcastRows": 500_000,
}

_settings_lock = threading.Lock()
_replaced_settings: dict[tuple[SparkSession, str], list[str]] = {}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Master and sizing come from ``spark-submit``."""
    settings = {**REQUIRED_SETTINGS, **RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Apply any required settings that the session has not set explicitly."""
    for name, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block. A streaming query started inside keeps its own copy.

    If blocks overlap across threads, the original value is restored when the last one exits.
    """
    with _settings_lock:
        for name, value in settings.items():
            _replaced_settings.setdefault((spark, name), []).append(
                spark.conf.get(name)
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                spark.conf.set(name, _replaced_settings[spark, name].pop())
                if not _replaced_settings[spark, name]:
                    del _replaced_settings[spark, name]


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the configured size limit, falling back to its default in ``LIMITS``."""
    return int(spark.conf.get(f"spark.feedtide.{name}", str(LIMITS[name])))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, accessible to all executors.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a
    temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder on shared storage"
            )
        shared_dir = tempfile.mkdtemp(prefix="feedtide-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    Returns results in input order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
