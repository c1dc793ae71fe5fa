"""Estimate the imports that originate in sanctioned countries, directly or through re-export hubs.

Each country propagates its taint, the sanctioned share of its supply: traced imports divided by the
greater of its imports and exports. Taint is unknown only for hubs, the unsanctioned countries that
both import and export. Their linear system is solved exactly for each product and year. All other
countries need only aggregations and joins, regardless of their number.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, when, zeroifnull

from tradeassay.config import SANCTIONED_COUNTRIES
from tradeassay.functions.columns import all_not_null
from tradeassay.operators.trade_flows import IMPORT, get_latest_records
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import Staged, checkpointed, materialize

# Five times the number of three-digit country codes. A coefficient matrix this size takes 200 MB.
MAX_HUBS = 5_000

_NETWORK_KEYS = ("cmd_code", "ref_period")
_IMPORTER, _SUPPLIER = _ENDS = ("importer_code", "partner_code")


def trace_imports(
    raw_flows: DataFrame,
    countries: DataFrame,
    sanctioned: Sequence[str] = SANCTIONED_COUNTRIES,
    max_hubs: int = MAX_HUBS,
) -> DataFrame:
    """Return total imports and their direct and traced sanctioned value by product, year and importer.

    ``max_hubs`` bounds task memory. Raise ``ValueError`` if any product and year has more hubs.
    """
    lanes = checkpointed(_aggregate_trade_lanes(raw_flows, countries, sanctioned))
    importers = checkpointed(_aggregate_importers(lanes))
    hubs = materialize(importers.filter("resold_usd > 0"))
    if (
        oversized := hubs.frame.groupBy(*_NETWORK_KEYS)
        .count()
        .filter(col("count") > max_hubs)
        .first()
    ):
        raise ValueError(
            f"Check the country codes, or raise max_hubs: {oversized.asDict()}"
        )
    rerouted = (
        attach(
            lanes,
            _solve_hub_taints(_build_taint_equations(lanes, hubs)),
            [*_NETWORK_KEYS, _SUPPLIER],
            "inner",
        )
        .groupBy(*_NETWORK_KEYS, _IMPORTER)
        .agg(F.sum(col("value_usd") * col("taint")).alias("rerouted_usd"))
    )
    traced_usd = least(col("direct_usd") + zeroifnull("rerouted_usd"), "import_usd")
    return importers.join(rerouted, [*_NETWORK_KEYS, _IMPORTER], "left").select(
        *_NETWORK_KEYS,
        _IMPORTER,
        "import_usd",
        "direct_usd",
        traced_usd.alias("traced_usd"),
    )


def _aggregate_trade_lanes(
    raw_flows: DataFrame, countries: DataFrame, sanctioned: Sequence[str]
) -> DataFrame:
    """Sum import value by product, year, importer and supplier, and flag sanctioned suppliers."""
    key_cols = [*_NETWORK_KEYS, "reporter_code", _SUPPLIER]
    sanctioned_countries = countries.filter(col("country_name").isin(list(sanctioned)))
    origins = sanctioned_countries.selectExpr(
        f"numeric_code AS {_SUPPLIER}", "true AS is_direct"
    ).distinct()
    return (
        get_latest_records(raw_flows, [*key_cols, "flow_code"])
        .filter(
            all_not_null(key_cols)
            & (col("flow_code") == IMPORT)
            & (col("value_usd") > 0)
        )
        .withColumnRenamed("reporter_code", _IMPORTER)
        .filter(col(_IMPORTER) != col(_SUPPLIER))
        .groupBy(*_NETWORK_KEYS, *_ENDS)
        .agg(F.sum("value_usd").alias("value_usd"))
        .transform(attach, origins, [_SUPPLIER])
        .fillna({"is_direct": False})
    )


def _aggregate_importers(lanes: DataFrame) -> DataFrame:
    """Sum each importer's total imports, direct sanctioned imports and, if unsanctioned, exports."""
    is_importer = col("code") == col(_IMPORTER)
    is_direct = col("is_direct")

    def sum_value_if(condition: Column) -> Column:
        return F.sum(when(condition, col("value_usd")).otherwise(0.0))

    return (
        lanes.withColumn("code", explode(array(*_ENDS)))
        .groupBy(*_NETWORK_KEYS, "code")
        .agg(
            sum_value_if(is_importer).alias("import_usd"),
            sum_value_if(is_importer & is_direct).alias("direct_usd"),
            sum_value_if(~is_importer & ~is_direct).alias("resold_usd"),
        )
        .filter("import_usd > 0")
        .withColumnRenamed("code", _IMPORTER)
    )


def _build_taint_equations(lanes: DataFrame, hubs: Staged) -> DataFrame:
    """Build the terms of each hub's equation: tainted turnover - tainted hub imports = direct_usd."""

    def filter_to_hubs(df: DataFrame, endpoint_col: str) -> DataFrame:
        hub_keys = hubs.narrowed(
            lambda hub_df: hub_df.select(
                *_NETWORK_KEYS, col(_IMPORTER).alias(endpoint_col)
            )
        )
        return attach(df, hub_keys, [*_NETWORK_KEYS, endpoint_col], "inner")

    inter_hub_lanes = lanes.transform(filter_to_hubs, _IMPORTER).transform(
        filter_to_hubs, _SUPPLIER
    )
    diagonal_terms = hubs.frame.withColumn(_SUPPLIER, col(_IMPORTER)).selectExpr(
        *_NETWORK_KEYS,
        *_ENDS,
        "greatest(import_usd, resold_usd) AS factor",
        "direct_usd",
    )
    return diagonal_terms.union(
        inter_hub_lanes.selectExpr(*_NETWORK_KEYS, *_ENDS, "-value_usd", "0D")
    )


def _solve_hub_taints(equations: DataFrame) -> DataFrame:
    """Solve for the ``taint`` of each hub reachable from a sanctioned country, keyed by supplier."""

    def solve(terms: pa.Table) -> pa.Table:
        endpoints = np.concatenate([terms[name].to_numpy() for name in _ENDS])
        hub_codes, indices = np.unique(endpoints, return_inverse=True)
        importer_idx, supplier_idx = indices.reshape(2, -1)
        matrix = np.zeros((len(hub_codes), len(hub_codes)))
        matrix[importer_idx, supplier_idx] = terms["factor"].to_numpy()
        direct_usd = np.bincount(importer_idx, terms["direct_usd"].to_numpy())

        # Hubs unreachable from a sanctioned country have no taint, even if they form a closed cycle.
        reachable = frontier = direct_usd > 0
        while frontier.any():
            frontier = matrix[:, frontier].any(axis=1) & ~reachable
            reachable = reachable | frontier
        taint = np.linalg.solve(
            matrix[np.ix_(reachable, reachable)], direct_usd[reachable]
        ).clip(0, 1)
        group_keys = {
            name: pa.repeat(terms[name][0], len(taint)) for name in _NETWORK_KEYS
        }
        return pa.table(
            group_keys
            | {_SUPPLIER: pa.array(hub_codes[reachable], pa.string()), "taint": taint}
        )

    schema = f"cmd_code string, ref_period string, {_SUPPLIER} string, taint double"
    return equations.groupBy(*_NETWORK_KEYS).applyInArrow(solve, schema)
