"""Ingestion, extracts and cross-checks for customs-reported trade flows between countries."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, when

from tradeassay.config import SANCTIONED_COUNTRIES
from tradeassay.functions.columns import any_of, total
from tradeassay.operators import origins, prices, trade_flows
from tradeassay.operators.trade_flows import EXPORT, IMPORT
from tradeassay.plans.outputs import Outputs, collect_rows
from tradeassay.scaling.skew import ensure_parallelism
from tradeassay.scaling.staging import checkpointed, materialize
from tradeassay.session import run_concurrently
from tradeassay.sources.deliveries import split_by_arrival
from tradeassay.sources.files import read_table
from tradeassay.stores.trade_records import TradeRecords

_MAX_REPORTED_PARTNERS = 5


@dataclass(frozen=True)
class FlowRequest:
    """A request for one country's imports (M) or exports (X), optionally limited to one partner.

    Countries are identified by their three-letter or numeric code.
    """

    reporter: str
    direction: str
    partner: str | None = None

    @property
    def name(self) -> str:
        """The name of the extract, e.g. ``CHN_imports``."""
        flow = {IMPORT: "imports", EXPORT: "exports"}.get(
            self.direction, self.direction
        )
        return "_".join(filter(None, (self.reporter, flow, self.partner)))


# The largest importer and the largest exporter of copper.
COPPER_REQUESTS = (FlowRequest("CHN", IMPORT), FlowRequest("CHL", EXPORT))


def build_request_filters(
    spark: SparkSession,
    data_dir: str,
    commodity: str,
    year: int,
    requests: Sequence[FlowRequest],
) -> list[Column]:
    """Build one filter on the raw records per request, using literal codes for predicate pushdown.

    A commodity or country missing from the lookup tables is assumed to be a code already.
    """
    requested_countries = [
        name for req in requests for name in (req.reporter, req.partner) if name
    ]
    commodities = read_table(spark, data_dir, "commodities").filter(
        col("commodity") == commodity
    )
    countries = read_table(spark, data_dir, "countries").filter(
        col("iso3").isin(requested_countries)
    )
    hs_code = dict(commodities.select("commodity", "hs_code").collect()).get(
        commodity, commodity
    )
    country_codes = dict(countries.select("iso3", "numeric_code").collect())

    def build_filter(request: FlowRequest) -> Column:
        condition = (
            (col("ref_period") == str(year))
            & (col("cmd_code") == hs_code)
            & (col("flow_code") == request.direction)
            & (
                col("reporter_code")
                == country_codes.get(request.reporter, request.reporter)
            )
        )
        if request.partner is None:
            return condition
        return condition & (
            col("partner_code") == country_codes.get(request.partner, request.partner)
        )

    return [build_filter(request) for request in requests]


def trade_flow_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    commodity: str = "Copper",
    year: int = 2023,
    requests: tuple[FlowRequest, ...] = COPPER_REQUESTS,
) -> DataFrame:
    """Extract and clean a year's trade in a commodity, and write each request's records as CSV.

    Extracts are named like ``Copper_2023_CHN_imports``. An empty extract is written only to
    overwrite an existing one. The report lists each one's row count, value and top five partners.
    """
    writer = Outputs(spark, "trade_flow_extract", output_dir)
    conditions = build_request_filters(spark, data_dir, commodity, year, requests)
    request_flags = {
        f"_wanted_{index}": condition for index, condition in enumerate(conditions)
    }
    flagged_df = read_table(spark, data_dir, "trade_flows").withColumns(request_flags)
    records = checkpointed(
        trade_flows.extract_records(flagged_df, any_of(conditions), list(request_flags))
    )

    def write_extract(name: str, flag_column: str) -> dict:
        extract = materialize(
            records.filter(flag_column).drop(*request_flags), value=total("value_usd")
        )
        writer.extract([commodity, year, name], extract)
        partner_totals = (
            extract.frame.filter(col("partner").isNotNull())
            .groupBy("partner")
            .agg(total("value_usd").alias("value_usd"))
            .orderBy(desc("value_usd"), "partner")
        )
        return {
            "records": extract.rows,
            "total_value_usd": extract.figures["value"],
            "top_partners": collect_rows(partner_totals.limit(_MAX_REPORTED_PARTNERS)),
        }

    write_tasks = {
        request.name: partial(write_extract, request.name, flag_column)
        for request, flag_column in zip(requests, request_flags, strict=True)
    }
    writer.report(
        **dict(zip(write_tasks, run_concurrently(spark, *write_tasks.values())))
    )
    return records.drop(*request_flags)


def flow_response_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse saved JSON responses into a typed ``trade_records`` table and quarantine failures."""
    writer = Outputs(spark, "flow_response_ingest", output_dir)
    responses = ensure_parallelism(
        read_table(spark, data_dir, "flow_responses"), "response_id"
    )
    parsed_df = trade_flows.parse_responses(responses)
    is_failed = col("reason").isNotNull()
    staged_responses = materialize(
        parsed_df.withColumn("payload", when(is_failed, col("payload"))),
        sized=False,
        answers_failed=count_if(is_failed),
    )
    records, _ = run_concurrently(
        spark,
        lambda: writer.table(
            "trade_records",
            trade_flows.explode_response_records(staged_responses.frame),
        ),
        lambda: writer.table(
            "quarantine", trade_flows.get_failed_responses(staged_responses.frame)
        ),
    )
    writer.report(answers_read=staged_responses.rows, **staged_responses.figures)
    return records


def trade_flow_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Upsert the raw records into a cleaned table, in batches ordered by fetch time.

    Customs offices revise their data; an older version never overwrites a newer one.
    """
    path = Outputs(spark, "trade_flow_upsert", output_dir).path("current_trade_records")
    table = TradeRecords(spark, path)
    for batch_df in split_by_arrival(
        read_table(spark, data_dir, "trade_flows"), "fetched_at", loads
    ):
        table.merge(batch_df)
    return table.read()


def compare_flow_prices_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unit prices that countries declare with that year's mean market price.

    A ratio far from 1 indicates systematic mispricing on a trade lane.
    """
    bars = prices.get_traded_bars(read_table(spark, data_dir, "price_bars"))
    market_prices = prices.compute_yearly_market_prices(
        bars, read_table(spark, data_dir, "commodities")
    )
    return trade_flows.compare_declared_prices(
        read_table(spark, data_dir, "trade_flows"), market_prices
    )


def top_trade_partners(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Rank each reporter's top ``count`` partners by value, per product, direction and year."""
    return trade_flows.top_partners(read_table(spark, data_dir, "trade_flows"), count)


def compute_mirror_trade_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported exports with the corresponding imports reported by the partner country.

    Both countries report each flow, so a gap points to missing records or false declarations.
    """
    return trade_flows.compute_mirror_gaps(read_table(spark, data_dir, "trade_flows"))


def compute_sanctioned_origin_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    sanctioned: tuple[str, ...] = SANCTIONED_COUNTRIES,
    max_hubs: int = origins.MAX_HUBS,
) -> DataFrame:
    """Estimate each country's import exposure to sanctioned origins, directly or through hubs.

    Metal rerouted through a third country passes direct-supplier screening. The job aborts if more
    than ``max_hubs`` countries both import and supply the same product in the same year.
    """
    flows, countries = (
        read_table(spark, data_dir, name) for name in ("trade_flows", "countries")
    )
    return origins.trace_imports(flows, countries, sanctioned, max_hubs)
