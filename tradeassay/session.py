"""Spark session setup, the shared checkpoint directory and the library's tuning settings."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tradeassay.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.tradeassay.rowsPerTask"
BATCH_BYTES_KEY = "spark.tradeassay.batchBytes"

# Configuration for sessions created by the library. None of it affects results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Jobs run without the Spark UI; use the event log to inspect them.
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid recompilation: one job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid sending the Python call site to the JVM on every Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let the session that Spark clones for each streaming query reuse the compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(app_name: str = "tradeassay") -> SparkSession:
    """Return a session; master, memory and shuffle partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 * 2**20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum total size, in bytes, of the input files in one micro-batch."""
    return int(spark.conf.get(BATCH_BYTES_KEY, str(2**38)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configuring it for ``DataFrame.checkpoint``.

    Uses ``spark.checkpoint.dir`` or the context's existing checkpoint directory. If neither is set,
    only a local-mode session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tradeassay-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tradeassay/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
