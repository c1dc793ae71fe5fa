"""Screening payment messages for structuring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, count_if

from tradeassay.config import Structuring
from tradeassay.operators import transfers
from tradeassay.plans.outputs import Outputs
from tradeassay.scaling.staging import materialize
from tradeassay.session import run_concurrently
from tradeassay.sources.files import read_table


def smurfing_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = Structuring.threshold,
) -> DataFrame:
    """Flag round-amount payments just below the reporting threshold, and score every entity.

    Both the screened transfers and the entity risk profiles are written as CSV.
    """
    payments = read_table(spark, data_dir, "transfers")
    settings = Structuring(threshold)
    writer = Outputs(spark, "smurfing_screen", output_dir)

    def screen_transfers() -> DataFrame:
        screened = materialize(
            transfers.screen_amounts(payments, settings),
            sized=False,
            flagged_transfers=count_if("smurfing_flag"),
        )
        writer.csv("screened_transfers", screened.frame)
        writer.report(transfers=screened.rows, **screened.figures)
        return screened.frame

    def export_profiles() -> None:
        profiles = transfers.structuring_profiles(payments, settings)
        flattened_profiles = profiles.withColumn("flags", array_join("flags", "; "))
        writer.csv("structuring_profiles", flattened_profiles)

    return run_concurrently(spark, screen_transfers, export_profiles)[0]


def rapid_succession(
    spark: SparkSession, data_dir: str, *, settings: Structuring = Structuring()
) -> DataFrame:
    """Flag transfers made within 24 hours of the same entity's previous transfer.

    Split payments tend to occur in rapid succession.
    """
    gaps = transfers.compute_transfer_gaps(
        read_table(spark, data_dir, "transfers"), settings
    )
    return gaps.drop("previous_transfer_id")


def trailing_day_count(
    spark: SparkSession, data_dir: str, *, settings: Structuring = Structuring()
) -> DataFrame:
    """Count the same entity's payments in the trailing 24-hour window of each transfer.

    This distinguishes a single repeat payment from a burst.
    """
    return transfers.compute_trailing_counts(
        read_table(spark, data_dir, "transfers"), settings
    )


def structuring_profile(
    spark: SparkSession, data_dir: str, *, settings: Structuring = Structuring()
) -> DataFrame:
    """Return a risk score, risk level and reasons for each entity's last 30 days of payments.

    The score increases for a large total, amounts just below the reporting threshold, a low share
    of payments reaching the threshold, and many small payments.
    """
    return transfers.structuring_profiles(
        read_table(spark, data_dir, "transfers"), settings
    )


def structuring_history(
    spark: SparkSession, data_dir: str, *, settings: Structuring = Structuring()
) -> DataFrame:
    """Score structuring risk as of every active day, to find episodes before the last 30 days."""
    daily_scores = transfers.daily_assessments(
        read_table(spark, data_dir, "transfers"), settings
    )
    return daily_scores.select(
        "entity_id",
        "activity_date",
        "transaction_count",
        "total_amount",
        "near_threshold_count",
        "risk_score",
        "risk_level",
        "escalated",
    )


def split_payment_chains(
    spark: SparkSession, data_dir: str, *, settings: Structuring = Structuring()
) -> DataFrame:
    """Find chains of small payments in rapid succession whose total reaches the threshold.

    Each chain would have been reportable as a single payment.
    """
    return transfers.find_payment_chains(
        read_table(spark, data_dir, "transfers"), settings
    )
