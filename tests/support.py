"""Test helpers for building small tables, running reference SQL and comparing rows."""

import datetime as dt
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tradeassay.plans import sql
from tradeassay.sources.schemas import TABLE_SCHEMAS, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLE_SCHEMAS["bills_of_lading"]["cargo"]: pa.list_(
        pa.struct(
            dict(
                transaction_id=pa.string(), hs_code=pa.string(), value_usd=pa.float64()
            )
        )
    ),
}

BASE_DATE = dt.date(2023, 3, 1)
BASE_TIMESTAMP = dt.datetime(2023, 3, 1, 12)


def make_transaction(transaction_id, **overrides):
    """Build a ledger row from typical defaults and the given column overrides."""
    return {
        "transaction_id": transaction_id,
        "txn_date": BASE_DATE,
        "vendor_id": "V1",
        "vendor_country": "Japan",
        "commodity": "Copper",
        "volume_mt": 3.0,
        "market_spot_price": 8_000.0,
        "unit_price_usd": 8_100.0,
        "total_value_usd": 24_300.0,
        "payment_method": "Wire",
        "is_fraud_ground_truth": 0,
    } | overrides


def make_feed_line(line_id, content, day=0):
    """Build a ledger feed row received ``day`` days after ``BASE_TIMESTAMP``.

    ``content`` is either raw text or a transaction dict to serialize as CSV.
    """
    if isinstance(content, dict):
        content = ",".join(str(value) for value in list(content.values())[:10])
    received_at = BASE_TIMESTAMP + dt.timedelta(days=day)
    return {
        "line_id": line_id,
        "file_name": "a.csv",
        "received_at": received_at,
        "csv_line": content,
    }


def make_transfer(transfer_id, hours=0.0, amount=100.0, entity_id="E1", **overrides):
    """Build a transfer row made and posted ``hours`` hours after ``BASE_TIMESTAMP``."""
    made_at = BASE_TIMESTAMP + dt.timedelta(hours=hours)
    return {
        "transfer_id": transfer_id,
        "entity_id": entity_id,
        "made_at": made_at,
        "amount": amount,
        "channel": "wire",
        "posted_at": made_at,
    } | overrides


def make_arrow_table(name, rows):
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, name, rows):
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def write_tables(data_dir, **tables):
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    data_dir = Path(data_dir)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    """Read an input table's rows from Parquet without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def by(df, key, column=None):
    """Collect a DataFrame into a dict mapping a unique key to its row, or to ``column`` if given."""
    records = rows(df)
    by_key = {row[key]: row[column] if column else row for row in records}
    assert len(by_key) == len(records), f"{key} is not unique"
    return by_key


def report(report_dir, job):
    """Load the metrics from a job's JSON report."""
    return json.loads((Path(report_dir) / f"{job}.json").read_text(encoding="utf-8"))


def run_reference_sql(name, data_dir):
    """Run the named SQL query in DuckDB on the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        cursor = conn.execute(sql.statement(name))
        columns = [description[0] for description in cursor.description]
        return [dict(zip(columns, values, strict=True)) for values in cursor.fetchall()]


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that both lists have the same rows in any order, comparing floats within tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value, tolerance)
        }
        assert not mismatches, f"(got, wanted) {mismatches} in {expected_row}"


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row):
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        round(value, 4) for value in row.values() if isinstance(value, float)
    ]
