"""Helpers for running NumPy code over text columns in cache-sized batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from storepulse.session import ship_package

Model = TypeVar("Model")

SLICE_BYTES = 1 << 18
# Per-row overhead, which caps the number of rows in a slice when texts are very short.
ROW_BYTES = 64


def slice_by_capacity(sizes: np.ndarray, capacity: int) -> Iterator[slice]:
    """Yield contiguous slices whose ``sizes`` sum to at most ``capacity``. An oversized element gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + capacity,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array | Sequence[str],
) -> Iterator[tuple[slice, list[str]]]:
    """Yield consecutive (slice, texts) batches. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    if not isinstance(texts, pa.Array):
        lengths = np.fromiter(map(len, texts), int, len(texts))
        yield from (
            (row_slice, texts[row_slice])
            for row_slice in slice_by_capacity(lengths + ROW_BYTES, SLICE_BYTES)
        )
        return
    encoded = texts.cast(pa.large_binary())
    sizes = pc.binary_length(encoded).fill_null(0).to_numpy() + ROW_BYTES
    for row_slice in slice_by_capacity(sizes, SLICE_BYTES):
        yield row_slice, [
            text.decode(errors="replace") if text else ""
            for text in encoded[row_slice].to_pylist()
        ]


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast:
    """Broadcast a model of bounded size and ship the code it needs to the executors."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def apply_text_model(
    model: Broadcast, batch_fn: Callable[[Model, list[str]], pa.Array], result_type: str
) -> Column:
    """Apply ``batch_fn`` with a broadcast model to the ``text`` column, producing one result per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            batch_fn(model.value, batch).cast(arrow_type)
            for _, batch in iter_text_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the expensive UDF as nondeterministic so the optimizer does not duplicate it in filters and projections.
    return arrow_udf(apply, spark_type).asNondeterministic()(col("text").cast("string"))


def build_struct_array(fields: Mapping[str, object]) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_struct_list_array(
    parent_indices: np.ndarray, num_lists: int, fields: Mapping[str, object]
) -> pa.ListArray:
    """Build ``num_lists`` lists of structs. ``parent_indices`` maps each struct to its list and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        build_struct_array(fields),
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row i contains the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into one flat NumPy array, skipping nulls."""
    return np.frombuffer(b"".join(blobs.drop_null().to_pylist()), dtype)
