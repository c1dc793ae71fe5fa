"""Helpers for writing a job run's tables, exports and report to its output directory."""

import json
import logging
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tradeassay.scaling.staging import Staged
from tradeassay.session import make_temp_path
from tradeassay.sources import files, storage

_log = logging.getLogger("tradeassay")


class Outputs:
    """Write named outputs to a job's output directory, overwriting any with the same name."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None):
        self.spark = spark
        self.job = job
        self.folder = str(output_dir or make_temp_path(spark, job))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads from it."""
        return files.write_parquet(rows, self.path(name), partition_by)

    def csv(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write CSV files with headers and return a DataFrame that reads from them."""
        files.write_csv(rows, self.path(name), partition_by)
        return files.read_csv(self.spark, self.path(name), rows.schema)

    def extract(self, name_parts: Sequence[object], rows: Staged) -> None:
        """Write a CSV extract named from ``name_parts``; if empty, only overwrite an old one."""
        name = quote("_".join(map(str, name_parts)), safe="")
        if rows.rows or storage.exists(self.spark, self.path(name)):
            files.write_csv(rows.frame, self.path(name))

    def report(self, **figures: object) -> None:
        """Log the run's metrics and write them to ``<job>.json``."""
        report_json = json.dumps(figures, indent=2, default=str, ensure_ascii=False)
        _log.info("%s in %s: %s", self.job, self.folder, report_json)
        storage.write_text(
            self.spark, self.path(f"{self.job}.json"), report_json + "\n"
        )


def collect_summary(summary: DataFrame) -> dict:
    """Collect a single-row summary as a dict for a report."""
    return summary.first().asDict()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts for a report. Use only on DataFrames with a bounded row count."""
    return [row.asDict() for row in df.collect()]
