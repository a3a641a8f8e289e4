"""Helpers for applying Python functions to columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from fleetgauge.llm.corpus import PassthroughColumns

SLICE_BYTES = 4 << 20
_BYTES_AT_ONCE = 1 << 20
_MAX_BATCH_ELEMENTS = 1 << 17


def iter_bounded_slices(
    batches: Iterable[pa.Array], max_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Slice string or list arrays between values. A slice exceeds ``max_size`` bytes or elements by at most a value."""
    for values in batches:
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = length_fn(values).fill_null(0).to_numpy()
        _, offsets, counts = np.unique(
            np.cumsum(lengths) // max_size, return_index=True, return_counts=True
        )
        yield from map(values.slice, offsets, counts)


def make_elementwise_udf(
    func_factory: Callable[[], Callable], result_type: str
) -> Callable[[Column], Column]:
    """Build a UDF that calls ``func_factory`` once per task and applies the result to each string or list."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for values in iter_bounded_slices(batches):
            yield pa.array([func(value) for value in values.to_pylist()], arrow_type)

    return apply


def with_computed_fields(
    df: DataFrame, source: Column, func_factory: Callable[[], Callable], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``source`` as in ``make_elementwise_udf``.

    The columns come from a generator expression, so a downstream filter does not make Spark evaluate the UDF twice.
    """
    result = make_elementwise_udf(func_factory, schema)(source)
    return df.select(
        *PassthroughColumns(df, StructType.fromDDL(schema).names).plain,
        F.inline_outer(F.array(result))
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def map_rows(df: DataFrame, func: Callable, schema: str, size_field: str) -> DataFrame:
    """Stream each partition's rows through ``func``, materializing only a small batch as Python objects at a time.

    Larger rows give smaller batches. An output row's size is measured by ``size_field``, normally its longest field.
    """
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            step = max(1, len(batch) * _BYTES_AT_ONCE // max(1, batch.nbytes))
            for start in range(0, len(batch), step):
                columns = map(_to_python_values, batch.slice(start, step).columns)
                yield from (dict(zip(column_names, values)) for values in zip(*columns))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in func(iter_rows(batches)):
            buffer.append(result)
            buffer_size += len(result[size_field])
            if buffer_size >= _MAX_BATCH_ELEMENTS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(apply, schema)


def _to_python_values(column: pa.Array) -> list:
    """Convert a column to a list. Numeric and boolean lists become NumPy arrays to avoid a Python object per token."""
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return np.split(
            column.flatten().to_numpy(zero_copy_only=False),
            np.cumsum(column.value_lengths())[:-1],
        )
    return column.to_pylist()
