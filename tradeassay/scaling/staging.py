"""Materialize intermediate results to shared storage and collect their metrics in the same pass."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tradeassay.session import get_broadcast_bytes, make_temp_path, get_checkpoint_dir

# Overhead in bytes in a broadcast hash table: per row (excluding its fields) and per field
# (excluding its variable-length content).
_ROW_OVERHEAD, _FIELD_OVERHEAD = 64, 12
# Tasks on an executor share one broadcast, but each builds its own table in a shuffle hash join.
_TASKS_PER_EXECUTOR = 4


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with its row count, in-memory size and any requested metrics."""

    frame: DataFrame
    rows: int
    size: float
    figures: Mapping[str, Any]

    @property
    def broadcastable(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.size <= get_broadcast_bytes(self.frame.sparkSession)

    @property
    def join_hint(self) -> str:
        """The cheapest join strategy that is safe for the measured size.

        If each shuffle partition fits in memory, a shuffle hash join avoids sorting the other side.
        """
        if self.broadcastable:
            return "broadcast"
        spark = self.frame.sparkSession
        partition_bytes = self.size / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            "shuffle_hash"
            if partition_bytes <= get_broadcast_bytes(spark) / _TASKS_PER_EXECUTOR
            else "merge"
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Staged":
        """Apply a filter or projection to derive a lookup table.

        A broadcastable DataFrame keeps its metrics as upper bounds. Otherwise the subset is
        materialized and measured again, since it may now be small enough to broadcast.
        """
        subset_df = transform(self.frame)
        return (
            replace(self, frame=subset_df)
            if self.broadcastable
            else materialize(subset_df)
        )


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Like ``checkpointed``, but write Parquet to shared storage. Use this for iterative state.

    A checkpoint inherits its plan's size estimate. Joins multiply those estimates, and after about
    twenty iterations they grow so large that planning stalls. Parquet uses the actual file sizes.
    """
    path = make_temp_path(frame.sparkSession, "state")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(
    frame: DataFrame,
    *,
    sized: bool = True,
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
    **figures: Column,
) -> Staged:
    """Materialize the DataFrame with ``keep``, observing its size and ``figures`` in the same pass.

    Pass ``sized=False`` if it will not be used as a lookup table; its size is then set to infinity.
    """
    metric_exprs = {**figures, "_rows": count("*")}
    if sized:
        metric_exprs["_size"] = F.expr(
            f"coalesce(sum({_build_row_size_expr(frame.schema)}), 0)"
        )
    observation = Observation()
    aliased_exprs = (expr.alias(name) for name, expr in metric_exprs.items())
    materialized_df = keep(frame.observe(observation, *aliased_exprs))
    metrics = dict(observation.get)
    return Staged(
        materialized_df, metrics.pop("_rows"), metrics.pop("_size", math.inf), metrics
    )


def _build_row_size_expr(schema: StructType) -> str:
    terms = [f"{_ROW_OVERHEAD + _FIELD_OVERHEAD * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(f"coalesce(8L * octet_length(to_json(`{field.name}`)), 0)")
    return " + ".join(terms)
