"""Raw deal features: four numeric columns and three unordered categorical columns."""

from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, concat, count_if, lit, when

from tradeassay.functions.columns import all_not_null, explode_records, map_lookup
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import Staged, materialize
from tradeassay.scaling.timelines import Timeline, apply_per_timeline
from tradeassay.sources.schemas import DEAL_CATEGORICAL_COLUMNS, DEAL_NUMERIC_COLUMNS


def has_all_features() -> Column:
    """Return a predicate that is true when all seven deal features are non-null."""
    return all_not_null([*DEAL_NUMERIC_COLUMNS, *DEAL_CATEGORICAL_COLUMNS])


def explode_category_levels() -> Column:
    """Explode each deal into three (``category``, ``level``) rows, one per categorical column."""
    return explode_records(
        {"category": name, "level": col(name)} for name in DEAL_CATEGORICAL_COLUMNS
    )


def with_level_codes(deals: DataFrame, codes: Staged) -> DataFrame:
    """Add ``<category>_code`` for each category from a (category, level, code) lookup table."""
    for name in DEAL_CATEGORICAL_COLUMNS:
        category_codes = codes.narrowed(partial(_select_category_codes, name))
        deals = attach(deals, category_codes, [name])
    return deals


def one_hot_encode(ledger: DataFrame) -> DataFrame:
    """Return each deal's numeric features and the indices and names of its one-hot indicators.

    Each category's levels are sorted by code point and the first is dropped; the rest are indexed
    consecutively across categories. Levels stay in Spark, so there is no limit on cardinality.
    """
    levels = materialize(
        ledger.select(explode_category_levels())
        .filter(col("level").isNotNull())
        .distinct(),
        **{
            name: count_if(col("category") == name) for name in DEAL_CATEGORICAL_COLUMNS
        },
    )
    widths = (max(levels.figures[name] - 1, 0) for name in DEAL_CATEGORICAL_COLUMNS)
    *offsets, indicator_count = accumulate(widths, initial=0)

    def rank_levels(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running_sums(df, ["category"], ["level"], {"rank": lit(1)})

    offset = map_lookup(
        dict(zip(DEAL_CATEGORICAL_COLUMNS, offsets)), col("category"), default=None
    )
    level_codes = materialize(
        apply_per_timeline(levels.frame, "category", rank_levels)
        .filter(col("rank") > 1)
        .select(
            "category", "level", (offset + col("rank") - 2).cast("int").alias("code")
        )
    )
    codes = {name: col(f"{name}_code") for name in DEAL_CATEGORICAL_COLUMNS}
    names = (
        when(codes[name].isNotNull(), concat(lit(f"{name}_"), name)) for name in codes
    )
    return with_level_codes(ledger, level_codes).select(
        "transaction_id",
        *DEAL_NUMERIC_COLUMNS,
        lit(indicator_count).alias("indicator_count"),
        array_compact(array(*codes.values())).alias("hot_positions"),
        array_compact(array(*names)).alias("hot_names"),
    )


def _select_category_codes(category: str, codes: DataFrame) -> DataFrame:
    filtered = codes.filter(col("category") == category)
    return filtered.select(
        col("level").alias(category), col("code").alias(f"{category}_code")
    )
