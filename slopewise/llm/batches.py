"""Helpers for resizing a task's Arrow batches and for zero-copy conversion between Arrow and NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def rebatch_by_text_size(
    batches: Batches, max_bytes: int = 2 << 20, max_rows: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_rows` rows and `max_bytes` of ``text``. An oversized text gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
                - 1
                - start
            )
            n_rows = min(max(int(rows_within_limit), 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows
            # Otherwise Arrow's pool retains the memory freed by this batch on top of NumPy's next allocations.
            pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Batches, column: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by `column`, splitting at the first group boundary after every `min_rows` rows."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows, last_key = 0, None
    for batch in filter(len, batches):
        keys, start = batch[column].to_numpy(), 0
        for boundary in run_starts(keys)[int(keys[0] == last_key) :].tolist():
            if buffered_rows + boundary - start >= min_rows:
                yield pa.concat_batches([*buffer, batch.slice(start, boundary - start)])
                buffer, buffered_rows, start = [], 0, boundary
        buffer.append(batch.slice(start))
        buffered_rows = buffered_rows + batch.num_rows - start
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each slice of `values` between consecutive offsets into one element of an Arrow binary array."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    array: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array without nulls into flat values and offsets. Inverse of `pack_binary`."""
    array = array.cast(pa.binary())
    _, offset_buffer, data = array.buffers()
    byte_offsets = np.frombuffer(
        offset_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, so every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
