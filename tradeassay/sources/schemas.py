"""Schema definitions for the input tables."""

from collections.abc import Mapping

# The ten columns that describe a deal, in the order they appear in delivered files.
DEAL_SCHEMA = {
    "transaction_id": "string",
    "txn_date": "date",
    "vendor_id": "string",
    "vendor_country": "string",
    "commodity": "string",
    "volume_mt": "double",
    "market_spot_price": "double",
    "unit_price_usd": "double",
    "total_value_usd": "double",
    "payment_method": "string",
}
DEAL_COLUMNS = tuple(DEAL_SCHEMA)
DEAL_DETAIL_COLUMNS = DEAL_COLUMNS[1:]
DEAL_NUMERIC_COLUMNS = tuple(
    name for name, dtype in DEAL_SCHEMA.items() if dtype == "double"
)
DEAL_CATEGORICAL_COLUMNS = ("vendor_country", "commodity", "payment_method")

# Analyst-assigned label for a deal: 1 for fraud, 0 for not fraud, null if not reviewed.
GROUND_TRUTH_COLUMN = "is_fraud_ground_truth"

TABLE_SCHEMAS = {
    "ledger": {**DEAL_SCHEMA, GROUND_TRUTH_COLUMN: "int"},
    "ledger_feed": {
        "line_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_line": "string",
    },
    "transfers": {
        "transfer_id": "string",
        "entity_id": "string",
        "made_at": "timestamp_ntz",
        "amount": "double",
        "channel": "string",
        "posted_at": "timestamp_ntz",
    },
    "shipments": {
        "shipment_id": "bigint",
        "transaction_id": "string",
        "deal_at": "timestamp_ntz",
        "shipped_at": "timestamp_ntz",
        "origin": "string",
        "destination": "string",
        "incoterm": "string",
        "cargo_value_usd": "double",
        "loss_usd": "double",
        "remarks": "string",
    },
    "bills_of_lading": {
        "bill_id": "bigint",
        "issued_at": "timestamp_ntz",
        "cargo": "array<struct<transaction_id:string,hs_code:string,value_usd:double>>",
    },
    "trade_flows": {
        "record_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "ref_period": "string",
        "reporter_code": "string",
        "reporter_desc": "string",
        "partner_code": "string",
        "partner_desc": "string",
        "flow_code": "string",
        "flow_desc": "string",
        "cmd_code": "string",
        "cmd_desc": "string",
        "primary_value": "string",
        "net_wgt": "string",
        "qty_unit_abbr": "string",
        "fob_value": "string",
        "cif_value": "string",
    },
    "flow_responses": {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    "price_bars": {
        "ticker": "string",
        "bar_date": "date",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "adj_close": "double",
        "traded_volume": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    "country_indicators": {
        "iso3": "string",
        "indicator_code": "string",
        "obs_year": "int",
        "obs_value": "double",
        "released_on": "date",
    },
    "countries": {"iso3": "string", "country_name": "string", "numeric_code": "string"},
    "commodities": {
        "commodity": "string",
        "hs_code": "string",
        "ticker": "string",
        "quote_factor": "double",
    },
}
# Declared columns that may be missing from an input table, in which case they are read as null.
OPTIONAL_COLUMNS = (GROUND_TRUTH_COLUMN, "remarks")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
