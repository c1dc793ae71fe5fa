"""Shared streaming job utilities: file sources, checkpointing and table backfills."""

import json
import math
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tradeassay.session import get_batch_bytes, get_rows_per_task, session_settings
from tradeassay.sources import storage
from tradeassay.sources.deliveries import split_at_boundaries, plan_delivery_splits

# A query captures the session config at startup, so only one may start at a time.
_START_LOCK = threading.Lock()
_BACKFILL_PLAN = "backfill.json"
_BACKFILL_DONE = "backfill.done"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and output in ``folder``.

    ``result`` reads the output written so far. A job started on an existing folder resumes from
    its checkpoint, and replaying a batch is idempotent. Jobs with little state can set their own
    number of ``state_partitions``.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]
    state_partitions: int | None = None

    def start(self, num_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``.

        ``num_partitions`` overrides the session's shuffle partitions and is fixed at the first start.
        """
        num_partitions = self.state_partitions or num_partitions
        settings = (
            {"spark.sql.shuffle.partitions": num_partitions} if num_partitions else {}
        )
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        with _START_LOCK, session_settings(self.spark, settings):
            return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()

    def catch_up(self, num_partitions: int | None = None) -> None:
        """Process all available data, then stop. The query also stops if the wait is interrupted."""
        query = self.start(num_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


JobFactory = Callable[[DataFrame, str], StreamJob]


def create_append_job(stream_df: DataFrame, folder: str, name: str) -> StreamJob:
    """Create a job that appends each row exactly once to the Parquet table ``folder/name``."""
    spark = stream_df.sparkSession
    path = f"{folder}/{name}"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, folder, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def create_update_job(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    *,
    state_partitions: int | None = None,
) -> StreamJob:
    """Create a job that passes each batch of new or updated rows to ``write_batch``, cached for reuse.

    The batch is fully materialized first. After a crash, ``write_batch`` may skip a batch that is
    already written, but the streaming state must still advance.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        materialize_and_write
    )
    return StreamJob(
        stream_df.sparkSession, writer, folder, read_result, state_partitions
    )


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, in micro-batches of bounded size."""
    options = {
        "maxBytesPerTrigger": get_batch_bytes(spark),
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(storage.require_path(spark, path))
    )


def process_new_files(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    job_factory: JobFactory,
    folder: str,
) -> DataFrame:
    """Run the job on the unprocessed files in ``inbox``, then stop and return its result."""
    backfill_started, backfill_done = (
        storage.exists(spark, f"{folder}/{x}") for x in (_BACKFILL_PLAN, _BACKFILL_DONE)
    )
    if backfill_started and not backfill_done:
        raise FileExistsError(
            f"{folder} holds an unfinished backfill; run without an inbox first."
        )
    job = job_factory(read_file_stream(spark, inbox, schema), folder)
    job.catch_up()
    return job.result()


def backfill_in_place(
    source_df: DataFrame,
    path: str,
    job_factory: JobFactory,
    folder: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream a table's files directly from ``path``, without copying, and return the job's result.

    Each batch is capped at ``1 / num_batches`` of the table size and at the configured batch limit.
    A later call resumes after the last completed batch and also picks up newly added files.
    """
    spark = source_df.sparkSession
    max_bytes = min(
        get_batch_bytes(spark), math.ceil(storage.size(spark, path) / num_batches)
    )
    storage.write_text(
        spark, f"{folder}/{_BACKFILL_PLAN}", json.dumps({"in_place": path})
    )
    stream_df = (
        spark.readStream.schema(source_df.schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )
    job = job_factory(stream_df, folder)
    job.catch_up()
    storage.write_text(spark, f"{folder}/{_BACKFILL_DONE}")
    return job.result()


def replay_table(
    source_df: DataFrame,
    arrival_column: str,
    job_factory: JobFactory,
    folder: str,
    num_deliveries: int = 3,
) -> DataFrame:
    """Replay a table's rows into ``folder/inbox`` in arrival order and return the job's result.

    The job starts and stops once per delivery, as it would under a scheduler. Split boundaries are
    saved first, and each delivery is moved into the inbox only once fully written. Calling this
    again therefore resumes an interrupted replay and has no effect on a completed one.
    """
    spark = source_df.sparkSession
    inbox = f"{folder}/inbox"
    plan_path = f"{folder}/{_BACKFILL_PLAN}"
    if not storage.exists(spark, f"{inbox}/delivery-0"):
        storage.write_text(
            spark,
            plan_path,
            json.dumps(plan_delivery_splits(source_df, arrival_column, num_deliveries)),
        )
    plan = json.loads(storage.read_text(spark, plan_path))
    num_partitions = min(
        max(
            math.ceil(plan["rows"] / get_rows_per_task(spark)),
            spark.sparkContext.defaultParallelism,
        ),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    for index, delivery_df in enumerate(
        split_at_boundaries(source_df, arrival_column, plan["cuts"])
    ):
        if not storage.exists(spark, delivery_path := f"{inbox}/delivery-{index}"):
            # Spark readers ignore directories whose names start with an underscore.
            delivery_df.write.parquet(staging_path := f"{inbox}/_{uuid.uuid4().hex}")
            storage.rename(spark, staging_path, delivery_path)
        job = job_factory(read_file_stream(spark, inbox, source_df.schema), folder)
        job.catch_up(num_partitions)
    storage.write_text(spark, f"{folder}/{_BACKFILL_DONE}")
    return job.result()
