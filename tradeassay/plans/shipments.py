"""Shipment delay grading, using route tables or a fitted model, and expected loss prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tradeassay.config import ShipmentDelayConfig
from tradeassay.functions.columns import total
from tradeassay.ml.losses import with_expected_loss
from tradeassay.operators import cargo, shipments
from tradeassay.plans.outputs import Outputs, collect_rows
from tradeassay.scaling.staging import written
from tradeassay.session import run_concurrently
from tradeassay.sources.files import read_table


def shipment_delay_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ShipmentDelayConfig = ShipmentDelayConfig(),
) -> DataFrame:
    """Grade each shipment's delay for its route and Incoterm, and write the result as CSV.

    A long delay can hide rerouting to evade sanctions; a negative delay indicates forged documents.
    """
    graded_df = shipments.grade_delays(
        read_table(spark, data_dir, "shipments"), settings
    )
    assessment = graded_df.select(
        "shipment_id", "deal_at", "shipped_at", *shipments.GRADE_COLUMNS
    )
    Outputs(spark, "shipment_delay_risk", output_dir).csv(
        "delay_assessment", assessment
    )
    return assessment.drop("deal_at", "shipped_at")


def route_expected_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ShipmentDelayConfig = ShipmentDelayConfig(),
) -> DataFrame:
    """Return the expected delay and its normal range for each route and Incoterm in the data."""
    shipments_df = read_table(spark, data_dir, "shipments")
    route_incoterms = shipments_df.select(*shipments.ROUTE_KEYS, "incoterm").distinct()
    return shipments.with_expected_delay(route_incoterms, settings)


def summarize_route_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ShipmentDelayConfig = ShipmentDelayConfig(),
) -> DataFrame:
    """Summarise delays per route to identify where cargo is often rerouted or stored."""
    graded_df = shipments.grade_delays(
        read_table(spark, data_dir, "shipments"), settings
    )
    return shipments.summarise_routes(graded_df)


def find_shipment_value_gaps(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.2
) -> DataFrame:
    """Find over- and under-shipped transactions by comparing cargo value with invoice value.

    Assumes each shipment records only its own share of the transaction. If shipments repeat the
    full invoice value, use ``cargo_reconciliation``, which relies on the bills of lading instead.
    """
    ledger, shipments_df = (
        read_table(spark, data_dir, name) for name in ("ledger", "shipments")
    )
    return shipments.find_value_mismatches(ledger, shipments_df, tolerance)


def cargo_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    allowed_gap: float = 0.2,
) -> DataFrame:
    """Reconcile each invoice against the latest bills of lading and save the mismatches.

    Missing, wrong, surplus and uninvoiced cargo all move value without a matching payment. These
    are written to ``cases``, and lots without a transaction ID to ``quarantine``. The report
    includes totals per status.
    """
    writer = Outputs(spark, "cargo_reconciliation", output_dir)
    ledger, commodities = (
        read_table(spark, data_dir, name) for name in ("ledger", "commodities")
    )
    lots = written(
        cargo.get_latest_lots(read_table(spark, data_dir, "bills_of_lading"))
    )
    reconciled_df = writer.table(
        "reconciliation", cargo.reconcile(ledger, lots, commodities, allowed_gap)
    )
    status_totals = reconciled_df.groupBy("status").agg(
        count("*").alias("txn_count"), total("invoice_usd").alias("invoice_usd")
    )
    status_rows, _, _ = run_concurrently(
        spark,
        lambda: collect_rows(status_totals.orderBy("status")),
        lambda: writer.table(
            "cases", reconciled_df.filter(col("status") != cargo.MATCHED)
        ),
        lambda: writer.table("quarantine", lots.filter(col("transaction_id").isNull())),
    )
    writer.report(statuses=status_rows)
    return reconciled_df


def phantom_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with no matching ledger transaction.

    Documents with no underlying transaction can justify a payment for cargo that never moved.
    """
    ledger, shipments_df = (
        read_table(spark, data_dir, name) for name in ("ledger", "shipments")
    )
    return shipments.find_orphan_shipments(shipments_df, ledger).select(
        "shipment_id",
        "transaction_id",
        "reason",
        *shipments.ROUTE_KEYS,
        "shipped_at",
        "cargo_value_usd",
    )


def detect_delay_outliers(
    spark: SparkSession, data_dir: str, *, zscore_limit: float = 2.5
) -> DataFrame:
    """Fit the expected delay by route and Incoterm, and flag outlier shipments.

    Unlike the static route table, the model covers every route in the data.
    """
    return shipments.flag_delay_outliers(
        read_table(spark, data_dir, "shipments"), zscore_limit
    )


def predict_shipment_loss(
    spark: SparkSession, data_dir: str, *, variance_power: float = 1.5
) -> DataFrame:
    """Predict the expected loss of each shipment, settled or not, from cargo value and delay.

    Uses the Tweedie family because most losses are zero and a few are large.
    """
    predictions = with_expected_loss(
        read_table(spark, data_dir, "shipments"), variance_power
    )
    return predictions.select("shipment_id", "loss_usd", "expected_loss")
