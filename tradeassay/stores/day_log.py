"""A log of streamed rows, partitioned by date so each batch reads only the days it affects."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, floor, to_date, to_json, unix_date
from pyspark.sql.types import StructType

from tradeassay.sources import files, storage

_PERIOD_COLUMN = "period"


def to_epoch_day(time: Column | str) -> Column:
    """Convert a date or timestamp to days since the Unix epoch. Safe even for mistyped years."""
    return unix_date(to_date(time))


def expand_days(days: Iterable[int], days_before: int, days_after: int) -> set[int]:
    """Return the given days plus ``days_before`` days before and ``days_after`` days after each."""
    return {
        day + offset for day in days for offset in range(-days_before, days_after + 1)
    }


class DayLog:
    """An append-only Parquet log partitioned on ``time`` into periods of ``period_days`` days.

    A retried batch is appended again, so readers must deduplicate. Only distinct epoch days are
    collected to the driver, so the collected size is bounded by the date range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time: str,
        period_days: int = 1,
    ):
        self.spark = spark
        self.path = path
        self.time = time
        self.period_days = period_days
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame) -> set[int]:
        """Append the rows and return their epoch days. The time column must not contain nulls."""
        observation = Observation()
        epoch_day = to_epoch_day(self.time)
        (
            df.select(
                *self.schema.names,
                floor(epoch_day / self.period_days).alias(_PERIOD_COLUMN),
            )
            .observe(observation, to_json(collect_set(epoch_day)).alias("days"))
            .write.mode("append")
            .partitionBy(_PERIOD_COLUMN)
            .parquet(self.path)
        )
        return set(json.loads(observation.get["days"]))

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read only the partitions that cover the given epoch days."""
        requested_partitions = {
            f"{_PERIOD_COLUMN}={day // self.period_days}" for day in days
        }
        partition_names = sorted(
            requested_partitions.intersection(storage.list_names(self.spark, self.path))
        )
        partition_paths = [f"{self.path}/{name}" for name in partition_names]
        return files.read_parquet_dirs(self.spark, partition_paths, self.schema)
