"""Clean, extract and reconcile customs records of trade between countries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    exists,
    from_json,
    isnull,
    json_array_length,
    lit,
    posexplode,
    sqrt,
    trim,
    try_divide,
    when,
)

from tradeassay.functions.columns import all_not_null, with_pushdown_barrier, total
from tradeassay.functions.parsing import parse_decimal
from tradeassay.scaling.ranking import latest, get_top_n_per_group
from tradeassay.sources.schemas import to_ddl

IMPORT, EXPORT = "M", "X"

# Clean record schema: (name, data type, column in fetched tables, key in API responses).
_FIELDS = (
    ("reporter", "string", "reporter_desc", "reporterDesc"),
    ("partner", "string", "partner_desc", "partnerDesc"),
    ("trade_flow", "string", "flow_desc", "flowDesc"),
    ("hs_code", "string", "cmd_code", "cmdCode"),
    ("product", "string", "cmd_desc", "cmdDesc"),
    ("trade_year", "string", "ref_period", "period"),
    ("value_usd", "double", "primary_value", "primaryValue"),
    ("quantity_kg", "double", "net_wgt", "netWgt"),
    ("unit", "string", "qty_unit_abbr", "qtyUnitAbbr"),
    ("fob_value", "double", "fob_value", "fobvalue"),
    ("cif_value", "double", "cif_value", "cifvalue"),
)
CLEAN_RECORD_TYPES = {name: dtype for name, dtype, _, _ in _FIELDS} | {
    "unit_price": "double"
}
_VERSION_KEYS = ("record_id", "fetched_at")
_KG_PER_TONNE = 1000


def clean_records(
    raw_records: DataFrame, keep_columns: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Rename and cast the raw columns and add the unit price. Unparseable numbers become null."""
    return _select_clean_fields(
        raw_records, keep_columns, [col(column) for _, _, column, _ in _FIELDS]
    )


def get_latest_records(raw_records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and the parsed value and weight from each record's latest version."""
    projected = raw_records.select(
        *_VERSION_KEYS,
        *columns,
        parse_decimal(col("primary_value")).alias("value_usd"),
        parse_decimal(col("net_wgt")).alias("quantity_kg"),
    )
    return latest(projected, ["record_id"], ["fetched_at"])


def extract_records(
    raw_records: DataFrame, condition: Column, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return clean records whose latest version matches ``condition``, retaining ``keep_columns``.

    A revision can move a record into or out of the extract, so every version must be considered.
    For non-matching versions, only the ID and fetch timestamp are read.
    """
    latest_versions = raw_records.groupBy("record_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    matches = latest(raw_records.filter(condition), ["record_id"], ["fetched_at"])
    return clean_records(
        matches.join(latest_versions, list(_VERSION_KEYS), "left_semi"),
        ["record_id", *keep_columns],
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``records`` of each stored response, and a ``reason`` if parsing failed.

    Spark's JSON parser ignores anything after the first value. To detect trailing content, the
    payload is parsed both inside an envelope whose last field must be reached and as an array's
    only element. Trailing content can be valid in one of these contexts, but not both.
    """
    payload = col("payload")
    parsed = col("_parsed")
    record_schema = to_ddl({key: "string" for _, _, _, key in _FIELDS})
    envelope = from_json(
        concat(lit('{"answer":'), payload, lit(',"complete":true}')),
        f"answer struct<data: array<struct<{record_schema}>>>, complete boolean",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    records = parsed.answer.data
    is_single_value = json_array_length(concat(lit("["), payload, lit("]"))).eqNullSafe(
        1
    )
    reason = (
        when(payload.isNull() | (trim(payload) == ""), "empty_answer")
        .when(parsed.complete.isNull() | ~is_single_value, "broken_json")
        .when(records.isNull() | exists(records, isnull), "no_record_list")
    )
    return responses.withColumn("_parsed", with_pushdown_barrier(envelope)).select(
        *responses.columns, records.alias("records"), reason.alias("reason")
    )


def explode_response_records(parsed_responses: DataFrame) -> DataFrame:
    """Explode valid responses into clean records, numbered from 1 within each response."""
    exploded = (
        parsed_responses.filter(col("reason").isNull())
        .select("response_id", posexplode("records").alias("place", "record"))
        .withColumn("record_no", col("place") + 1)
    )
    raw_columns = [col("record")[key] for _, _, _, key in _FIELDS]
    return _select_clean_fields(exploded, ["response_id", "record_no"], raw_columns)


def get_failed_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the responses without a valid record list, each with its failure reason."""
    return parsed_responses.filter(col("reason").isNotNull()).drop("records")


def compare_declared_prices(
    raw_records: DataFrame, market_prices: DataFrame
) -> DataFrame:
    """Compare declared and market prices per tonne by country pair, flow, product and year."""
    group_keys = [
        "reporter_code",
        "partner_code",
        "flow_code",
        "cmd_code",
        "ref_period",
    ]
    price_per_tonne = _KG_PER_TONNE * F.sum("value_usd") / F.sum("quantity_kg")
    declared_prices = (
        get_latest_records(raw_records, group_keys)
        .filter(
            all_not_null(group_keys) & (col("value_usd") > 0) & (col("quantity_kg") > 0)
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("record_count"), price_per_tonne.alias("declared_price"))
    )
    return declared_prices.join(
        market_prices, ["cmd_code", "ref_period"], "left"
    ).select(
        *declared_prices.columns,
        "market_price",
        try_divide("declared_price", "market_price").alias("price_ratio"),
    )


def top_partners(raw_records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top partners by value for each reporter, flow, product and year."""
    group_keys = ["reporter_code", "flow_code", "cmd_code", "ref_period"]
    partner_totals = (
        get_latest_records(raw_records, [*group_keys, "partner_desc"])
        .filter(all_not_null([*group_keys, "partner_desc"]))
        .groupBy(*group_keys, col("partner_desc").alias("partner"))
        .agg(total("value_usd").alias("value_usd"), count("*").alias("record_count"))
    )
    order_by = [F.round("value_usd", 2).desc(), "partner"]
    ranked = get_top_n_per_group(
        partner_totals, group_keys, order_by, top_n, "partner_rank"
    )
    return ranked.select(
        *group_keys, "partner_rank", "partner", "value_usd", "record_count"
    )


def compute_mirror_gaps(raw_records: DataFrame) -> DataFrame:
    """Reconcile reported exports with the corresponding imports reported by the partner.

    Both flows are normalised to (exporter, importer) keys and aggregated together to avoid a join.
    ``count_z`` is the z-score of the difference in record counts, treating both as Poisson.
    """
    key_columns = [
        "reporter_code",
        "partner_code",
        "flow_code",
        "cmd_code",
        "ref_period",
    ]
    is_export = col("flow_code") == EXPORT
    value = col("value_usd")
    reporter = col("reporter_code")
    partner = col("partner_code")
    export_count = col("export_count")
    import_count = col("import_count")
    return (
        get_latest_records(raw_records, key_columns)
        .filter(all_not_null(key_columns) & col("flow_code").isin(EXPORT, IMPORT))
        .groupBy(
            when(is_export, reporter).otherwise(partner).alias("exporter_code"),
            when(is_export, partner).otherwise(reporter).alias("importer_code"),
            "cmd_code",
            "ref_period",
        )
        .agg(
            count_if(is_export).alias("export_count"),
            count_if(~is_export).alias("import_count"),
            total(when(is_export, value)).alias("export_value_usd"),
            total(when(~is_export, value)).alias("import_value_usd"),
        )
        .withColumn("value_gap_usd", col("export_value_usd") - col("import_value_usd"))
        .withColumn(
            "count_z", (export_count - import_count) / sqrt(export_count + import_count)
        )
    )


def _select_clean_fields(
    df: DataFrame, keep_columns: Sequence[str], raw_columns: Sequence[Column]
) -> DataFrame:
    fields = [
        (parse_decimal(column) if dtype == "double" else column).alias(name)
        for (name, dtype, _, _), column in zip(_FIELDS, raw_columns, strict=True)
    ]
    unit_price = try_divide("value_usd", "quantity_kg")
    return df.select(*keep_columns, *fields).withColumn("unit_price", unit_price)
