"""Helpers for computing columns with NumPy and Arrow in size-limited batches."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeassay.functions.columns import named

# Intermediate arrays take about 30x the input size, and are fastest when they fit in the CPU cache.
_MAX_BATCH_BYTES = 2**20
# Spark defaults to 64 MB per Arrow transfer, and several copies are held outside the executor heap.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 3 * _MAX_BATCH_BYTES


@dataclass(frozen=True)
class StructColumn:
    """A struct column and its field names, for values that are computed together."""

    struct: Column
    names: Sequence[str]

    def __getitem__(self, name: str) -> Column:
        return self.struct[name]

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add the struct fields to ``df`` as columns, replacing any with the same names."""
        other_columns = [
            named(name) for name in df.columns if name.lower() not in self.names
        ]
        # Filters are not pushed down through a generator, so they cannot cause a second evaluation.
        return df.select(*other_columns, inline(array(self.struct)))


def sanitised_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def apply_arrow_udf(
    func: Callable[..., Sequence],
    return_schema: str,
    *inputs: Column,
    max_rows: int = 4096,
) -> StructColumn:
    """Apply ``func``, which takes one Arrow array per input and returns one array per output field.

    Each call receives at most ``max_rows`` rows and 1 MB. A larger row is passed intact in its own
    batch. Sets a small Arrow transfer size on the session if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_TRANSFER_SETTING, None) is None:
        conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    schema = StructType.fromDDL(return_schema)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_batch(batch, max_rows):
                results = zip(func(*chunk.flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(inputs))
    )
    return StructColumn(arrow_udf(process_batches, schema)(input_struct), schema.names)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a list array without nulls. Inverse of ``to_list_array``."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        lengths_to_offsets(list_array.value_lengths().to_numpy()),
        list_array.flatten().to_numpy(),
    )


def from_string_array(strings: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the offsets and concatenated bytes of a string or binary array without nulls."""
    binary_array = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return offsets - offsets[0], bytes(
        memoryview(data or b"")[offsets[0] : offsets[-1]]
    )


def to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and concatenated bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_batch(batch: pa.Array, max_rows: int) -> Iterator[pa.Array]:
    if len(batch) > 1 and (len(batch) > max_rows or batch.nbytes > _MAX_BATCH_BYTES):
        middle = len(batch) // 2
        yield from _split_batch(batch[:middle], max_rows)
        yield from _split_batch(batch[middle:], max_rows)
    elif len(batch):
        yield batch
