"""Build a globally sorted index of archived captures with an external k-way merge.

Each input partition is sorted into a run, and the runs are materialized. They are then
range-partitioned into partitions of bounded size. Each task receives its slice of every run, in run
order, and merges the slices with a loser tree. Partitioning uses the full sort key, so a frequently
captured URL is spread across as many tasks as needed to avoid skew.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from tradeassay.llm.rows import PARTITION_OFFSET_BITS, add_row_numbers
from tradeassay.llm.urls import url_key
from tradeassay.scaling.staging import materialize, written

_SORT_KEY = ("url_key", "timestamp", "tie_break")
_ADDED_COLUMNS = ("url_key", "position", "capture_number")


def index_captures(captures_df: DataFrame, range_rows: int = 20_000) -> DataFrame:
    """Add each capture's ``url_key``, its ``position`` in the index and its ``capture_number``.

    ``captures_df`` must have ``url``, ``captured_at`` (ISO string in UTC) and ``page_id``, like the
    output of ``warc.read_archives`` without payloads. Positions are contiguous from 0, ordered by
    URL key, time and page id, with nulls first. Capture numbers start at 1 for each URL key.
    Duplicate rows get consecutive numbers, empty input produces empty output, and existing columns
    with the output names are replaced. Each merge task holds about ``range_rows`` captures.
    """
    entries_df = captures_df.select(
        url_key(col("url")).alias("url_key"),
        regexp_replace(coalesce("captured_at", lit("")), r"\D", "").alias("timestamp"),
        coalesce("page_id", lit(-(2**63))).alias("tie_break"),
        struct("*").alias("capture"),
    )
    runs = materialize(
        entries_df.sortWithinPartitions(*_SORT_KEY).withColumn(
            "place", monotonically_increasing_id()
        ),
        sized=False,
        keep=written,
    )
    merged_df = (
        runs.frame.repartitionByRange(
            max(math.ceil(runs.rows / range_rows), 1), *_SORT_KEY, "place"
        )
        .sortWithinPartitions("place")
        .mapInArrow(_merge_range, runs.frame.schema)
    )
    index_df, _ = add_row_numbers(merged_df.select("url_key", "capture"), "position")
    first_positions_df = written(
        index_df.groupBy("url_key").agg(F.min("position").alias("first"))
    )
    passthrough_columns = [
        name for name in captures_df.columns if name.lower() not in _ADDED_COLUMNS
    ]
    return index_df.join(first_positions_df, "url_key").select(
        *(col("capture")[name].alias(name) for name in passthrough_columns),
        "url_key",
        "position",
        (col("position") - col("first") + 1).alias("capture_number"),
    )


def loser_tree_merge(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item.

    Leaf ``k + i`` represents run ``i``, and each internal node stores the loser of its comparison.
    When the winning run advances, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def sorts_before(i: int, j: int) -> bool:
        return heads[j] is None or (heads[i] is not None and heads[i] < heads[j])

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (k + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    table = pa.Table.from_batches(buffered_batches)
    keys = list(
        zip(*(table[name].to_numpy().tolist() for name in _SORT_KEY), range(len(table)))
    )
    _, starts = np.unique(
        table["place"].to_numpy() >> PARTITION_OFFSET_BITS, return_index=True
    )
    runs = [keys[start:end] for start, end in pairwise([*starts, len(keys)])]
    yield from table.take([key[-1] for key in loser_tree_merge(runs)]).to_batches()
