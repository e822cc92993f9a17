"""Helpers for processing Arrow batches on executors in size-bounded slices of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.llm.common.arrays import size_bounded_slices
from moodmill.sources.shipping import ship_package

SLICE_BYTES = 2**19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


class Texts(NamedTuple):
    """Texts in one contiguous byte buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy view as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be ascending."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(counts)), counts)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain columns in `schema` order."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_batches, schema)


def map_text_slices(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text: Column,
    *extra_cols: Column
) -> dict[str, Column]:
    """Apply `func` to slices of `text` and `extra_cols`; return the `schema` columns by name."""
    _prepare_session(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_slices(*columns: pa.Array) -> pa.Array:
        outputs = (
            func(*(column[row_slice] for column in columns))
            for row_slice in text_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(output, arrow_schema).to_struct_array()
                for output in outputs
            ]
        )

    result = arrow_udf(process_slices, return_type)(text, *extra_cols)
    return {name: result[name] for name in return_type.names}


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and limit Arrow batches to a few slices, unless a limit is already set.

    Several copies of each batch are held off-heap, in both the JVM and the Python worker.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * SLICE_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into slices of at most `max_bytes`; a longer text gets its own slice."""
    return size_bounded_slices(Texts.of(column).offsets, max_bytes)


def slice_batches(
    batches: Batches, text_col: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches using the `text_slices` of `text_col`."""
    for batch in batches:
        for row_slice in text_slices(batch[text_col], max_bytes):
            yield batch[row_slice]
