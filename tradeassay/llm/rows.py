"""Row keys, row numbering and tiled joins that tolerate null or duplicate ids and task retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tradeassay.scaling.staging import materialize, written

# Composite key that distinguishes documents with duplicate or null ids. Neither column is ever null.
ROW_KEY = ["_id", "_content"]
# ``monotonically_increasing_id`` stores the row offset within a partition in its lower 33 bits.
PARTITION_OFFSET_BITS = 33


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``ROW_KEY``, followed by the given columns."""
    return docs.select(
        xxhash64("doc_id").alias("_id"), xxhash64("text").alias("_content"), *columns
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest the input in a ``_doc`` struct to avoid column name collisions."""
    return select_with_row_key(docs, struct("*").alias("_doc"))


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Add zero-based row numbers without shuffling the rows, and return the result and row count.

    Rows are numbered in their current order within each partition, then materialised to keep the
    numbers stable. The broadcast offsets table has one row per partition.
    """
    indexed_df = sorted_df.withColumn("_place", monotonically_increasing_id())
    staged = materialize(indexed_df, sized=False, keep=written)
    with_partition_df = staged.frame.withColumn(
        "_part", shiftright("_place", PARTITION_OFFSET_BITS)
    )
    partition_offset = F.sum("count").over(Window.orderBy("_part")) - col("count")
    offsets_df = (
        with_partition_df.groupBy("_part")
        .count()
        .select("_part", partition_offset.alias("_before"))
    )
    row_number = col("_before") + col("_place") % 2**PARTITION_OFFSET_BITS
    numbered_df = with_partition_df.join(broadcast(offsets_df), "_part").withColumn(
        output_col, row_number
    )
    return numbered_df.drop("_place", "_part", "_before"), staged.rows


def assign_join_tiles(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    probe_blocks: Column,
    target_blocks: Column,
) -> DataFrame:
    """Hash both inputs into blocks by ``key`` and replicate so each probe-target pair shares one tile.

    A tile is a (``probe_block``, ``target_block``) pair; ``is_probe`` marks each row's join side.
    """

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64(key), num_blocks).cast("int")

    def explode_blocks(num_blocks: Column) -> Column:
        return explode(sequence(lit(0), num_blocks.cast("int") - 1))

    def add_tile_columns(
        df: DataFrame, is_probe: bool, probe_block: Column, target_block: Column
    ) -> DataFrame:
        tile_columns = probe_block.alias("probe_block"), target_block.alias(
            "target_block"
        )
        return df.select("*", lit(is_probe).alias("is_probe"), *tile_columns)

    tiled_probes = add_tile_columns(
        probes, True, hash_to_block(probe_blocks), explode_blocks(target_blocks)
    )
    return tiled_probes.unionByName(
        add_tile_columns(
            targets, False, explode_blocks(probe_blocks), hash_to_block(target_blocks)
        )
    )
