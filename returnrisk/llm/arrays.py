"""Working on Arrow batches inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

Kernel = Callable[[pa.Array], Sequence]


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into ranges whose sizes exceed ``limit`` by less than their last item."""
    before = np.cumsum(sizes) - sizes
    return pairwise(
        [*np.flatnonzero(run_start_mask(before // limit)).tolist(), len(sizes)]
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with about ``SLICE_BYTES`` in the last column of each batch."""
    for batch in batches:
        values = batch.columns[-1]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, end in split_ranges_by_size(
            measure(values).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def map_column(
    rows: DataFrame,
    carried: Sequence[Column | str],
    value: Column,
    make_kernel: Callable[[], Kernel],
    added: str,
) -> DataFrame:
    """The ``carried`` columns, followed by the ``added`` ones that a kernel derives from ``value``.

    Each task makes one kernel. It gets a slice of the values at a time, and returns one array or
    list for each added column.
    """
    chosen = rows.select(*carried, value)
    new_fields = StructType.fromDDL(added)
    schema = StructType([*chosen.schema.fields[:-1], *new_fields.fields])
    names = schema.names
    types = to_arrow_schema(new_fields).types

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in slice_batches(batches):
            kernel = kernel or make_kernel()
            derived = map(pa.array, kernel(batch.columns[-1]), types)
            yield pa.record_batch([*batch.columns[:-1], *derived], names=names)

    return chosen.toDF(*[f"c{n}" for n in range(len(carried) + 1)]).mapInArrow(
        run, schema
    )


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """The UTF-8 bytes of each text; null becomes empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the offsets at which the texts begin and end."""
    values = as_bytes(texts)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the next eight bytes as one number with the first byte lowest."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def valid_window_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    """For sequences laid end to end: whether a window from each position stays in its sequence."""
    fitting = np.maximum(sizes - width + 1, 0)
    counts = np.column_stack([fitting, sizes - fitting]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), counts)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where items of the given sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
