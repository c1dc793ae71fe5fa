"""Nightly pipeline: merge the feed, score the merged ledger, export the star schema.

Each stage reads the previous stage's output and writes a marker once all its outputs are complete.
A rerun on the same directory resumes from the first stage without a completion marker.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tradeassay.functions.columns import flag, total
from tradeassay.operators import star
from tradeassay.operators.scoring import is_suspicious
from tradeassay.plans.dashboard import export_star
from tradeassay.plans.ledger import ledger_upsert
from tradeassay.plans.outputs import Outputs
from tradeassay.plans.scoring import SCORED_LEDGER, score_and_save_ledger
from tradeassay.sources import storage
from tradeassay.sources.files import read_csv
from tradeassay.stores.merged_ledger import MergedLedger


class NightlyRun:
    """A resumable run of the nightly pipeline. Use a separate output directory for each night."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = output_dir
        self._merged = MergedLedger(spark, f"{output_dir}/merged_ledger")

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the pending stages (merge, scoring, export) and return the executed stage names."""
        stages = {"merge": self._merge, "scoring": self._score, "export": self._export}
        if stop_after not in (None, *stages):
            raise ValueError(
                f"stop_after must be one of {', '.join(stages)}, not {stop_after!r}"
            )
        executed_stages = []
        for name, run_stage in stages.items():
            marker_path = f"{self.folder}/finished/{name}"
            if not storage.exists(self.spark, marker_path):
                run_stage()
                storage.write_text(self.spark, marker_path)
                executed_stages.append(name)
            if name == stop_after:
                break
        return executed_stages

    def control_totals(self) -> DataFrame:
        """Return row count, total value and suspicious deal count per output for reconciliation."""
        scored = self._scored()
        outputs = {"merged_ledger": self._merged.read(), SCORED_LEDGER: scored}
        for name, table in star.build_star_tables(scored).items():
            outputs[name] = read_csv(self.spark, f"{self.folder}/{name}", table.schema)
        value_columns = {"dim_vendor": "total_txn_volume_usd"}
        suspicious_counts = {
            SCORED_LEDGER: total(flag(is_suspicious())),
            "fact": total("suspicious_flag"),
            "dim_vendor": total("high_risk_txn_count"),
        }
        summaries = (
            df.agg(
                lit(name).alias("output_name"),
                count("*").alias("row_count"),
                total(value_columns.get(name, "total_value_usd")).alias(
                    "total_value_usd"
                ),
                lit(suspicious_counts.get(name))
                .cast("bigint")
                .alias("suspicious_count"),
            )
            for name, df in outputs.items()
        )
        return reduce(DataFrame.unionByName, summaries)

    def _merge(self) -> None:
        # Load and merge in a single write, so scoring avoids merge-on-read overhead on every scan.
        ledger_upsert(
            self.spark, self.data_dir, self.folder, reload=not self._merged.is_loaded
        )
        self._merged.table.compact()

    def _score(self) -> None:
        score_and_save_ledger(self._merged.read(), self.folder)

    def _export(self) -> None:
        scored = self._scored()
        export_star(self.spark, star.build_star_tables(scored), self.folder)

    def _scored(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{SCORED_LEDGER}")


def nightly_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the nightly merge, scoring and export, and return the control totals."""
    pipeline = NightlyRun(
        spark, data_dir, Outputs(spark, "nightly_run", output_dir).folder
    )
    pipeline.run()
    return pipeline.control_totals()


def nightly_run_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stop_after: str = "scoring",
) -> DataFrame:
    """Test recovery by stopping the nightly pipeline after the given stage and resuming it."""
    run_dir = Outputs(spark, "nightly_run", output_dir).folder
    NightlyRun(spark, data_dir, run_dir).run(stop_after)
    return nightly_run(spark, data_dir, run_dir)
