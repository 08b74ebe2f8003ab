"""Helpers for running Python functions over documents in Arrow batches with bounded worker memory."""

import gc
from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from lapwise.llm.columns import text_or_empty

# Average number of input bytes converted to Python objects at a time.
SLICE_BYTES = 1 << 21


class MemoCache(dict):
    """Memoize a function by argument. The cache is cleared when full; hot keys are quickly repopulated."""

    def __init__(self, function: Callable, capacity: int):
        super().__init__()
        self.function, self.capacity = function, capacity

    def __missing__(self, key: Hashable):
        if len(self) >= self.capacity:
            self.clear()
        self[key] = value = self.function(key)
        return value


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def to_valid_utf8(text: Column | str) -> Column:
    """Sanitize a text so Python can decode it: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def _release_memory() -> None:
    """Release unused Arrow memory to the OS. Reused workers would otherwise hold their peak through later jobs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_slices(
    batch: pa.RecordBatch | pa.Array,
) -> Iterator[pa.RecordBatch | pa.Array]:
    slice_rows = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
    return (
        batch.slice(start, slice_rows) for start in range(0, len(batch), slice_rows)
    )


def make_row_udf(function: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` with the values of each row."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = pa.array(
            [function(*(value.as_py() for value in row)) for row in zip(*columns)],
            return_type,
        )
        _release_memory()
        return results

    return F.arrow_udf(process_batch, from_arrow_type(return_type))


def make_batch_udf(
    function: Callable[[list], pa.Array], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls a vectorised ``function`` with one slice of values at a time."""

    def process_batch(column: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                pa.array([], return_type),
                *(function(chunk.to_pylist()) for chunk in _iter_slices(column)),
            ]
        )
        _release_memory()
        return results

    return F.arrow_udf(process_batch, from_arrow_type(return_type))


def flat_map(
    df: DataFrame,
    init_task: Callable[[], Callable[..., Iterable]],
    output_schema: pa.Schema,
) -> DataFrame:
    """Map each row to zero or more ``output_schema`` rows, each prefixed with the input row's first column.

    ``init_task`` runs once per non-empty partition. It returns a function that takes the remaining columns of a
    slice of rows as lists and returns the output rows for each input row.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = None
        for chunk in (chunk for batch in batches for chunk in _iter_slices(batch)):
            function = function or init_task()
            key, *inputs = chunk.columns
            results = list(
                map(list, function(*(column.to_pylist() for column in inputs)))
            )
            source_indices = np.repeat(
                np.arange(len(results)), [len(outputs) for outputs in results]
            )
            fields = pa.array(
                [output for outputs in results for output in outputs],
                pa.struct(output_schema),
            ).flatten()
            yield pa.record_batch(
                [key.take(source_indices), *fields],
                names=[chunk.schema.names[0], *output_schema.names],
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map_batches(batches)
        gc.collect()
        _release_memory()

    return df.mapInArrow(
        process_partition, StructType([df.schema[0], *from_arrow_schema(output_schema)])
    )
