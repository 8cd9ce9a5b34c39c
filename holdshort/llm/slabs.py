"""Arrow utilities for operators that process text as bytes.

Tasks process rows in slabs (batches of a few megabytes), so memory use scales with the longest text rather than the
partition size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLAB_BYTES = 2 << 20

# Maps a slab to one result per row, returned as a single array or an iterator of consecutive arrays.
Converter = Callable[[pa.Array], pa.Array | Iterator[pa.Array]]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, replacing invalid sequences with U+FFFD and treating null as empty."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes. This is faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def decode_strings(values: pa.Array) -> list[str]:
    """Decode a binary array into a list of strings."""
    return list(map(bytes.decode, to_bytes_list(values)))


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's contiguous bytes and the ``len(values) + 1`` offsets that delimit its values."""
    _, offsets_buffer, data_buffer = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    if data.nbytes >= 2**31:
        raise OverflowError("a binary array holds less than 2 GiB")
    byte_offsets = np.multiply(offsets, data.itemsize, dtype=np.int32, casting="unsafe")
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def concat_by_offsets(values: pa.Array, row_offsets: np.ndarray) -> pa.Array:
    """Concatenate the rows of ``values`` between each pair of consecutive row offsets into one binary value."""
    data, value_offsets = flatten_binary(values)
    return split_at_offsets(data, value_offsets[row_offsets])


def iter_slab_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose ``offsets`` span at most ``max_size``. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_array_slab_slices(
    values: pa.Array, slab_bytes: int = SLAB_BYTES
) -> Iterator[slice]:
    """Iterate over the row slices that split a binary array into slabs."""
    return iter_slab_slices(flatten_binary(values)[1], slab_bytes)


def limit_arrow_batches() -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a byte limit.

    Spark's default of 10,000 rows per batch uses hundreds of megabytes of off-heap executor memory.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SLAB_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS at the end of a task, since its worker stays alive alongside later workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _rebatch_into_slabs(
    batches: Iterator[pa.Array], slab_bytes: int
) -> Iterator[pa.Array]:
    """Split and concatenate Arrow batches into slabs."""
    buffer = []

    def flush() -> pa.Array:
        slab, buffer[:] = pa.concat_arrays(buffer), []
        return slab

    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_array_slab_slices(batch)
    ):
        if (
            buffer
            and sum(buffered.nbytes for buffered in buffer) + chunk.nbytes > slab_bytes
        ):
            yield flush()
        buffer.append(chunk)
    if buffer:
        yield flush()


def map_slabs(
    values: Column,
    make_converter: Callable[[], Converter],
    result_type: str,
    slab_bytes: int = SLAB_BYTES,
) -> Column:
    """Apply a converter to each slab of a non-null binary column. Each task calls ``make_converter`` once."""

    def iter_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = None
        for slab in _rebatch_into_slabs(batches, slab_bytes):
            convert = convert or make_converter()
            result = convert(slab)
            yield from [result] if isinstance(result, pa.Array) else result

    def convert_slabs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from iter_results(batches)
        release_memory()

    limit_arrow_batches()
    return F.arrow_udf(convert_slabs, result_type)(values)
