"""Helpers for processing Arrow batches of text in size-bounded slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Per-word and per-byte arrays are tens of times larger than the source text, so keep slices small.
SLICE_BYTES = 2 * 2**20

# Fixed overhead added per row, so that slices of short texts are also bounded.
_ROW_BYTES = 256

# Including the per-row overhead, a batch of documents of this size splits into two slices.
BATCH_BYTES = 7 * SLICE_BYTES // 4
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default allows 64 MiB batches, and the JVM and the Python worker each hold several
    off-heap copies. The setting is not restored afterwards because plans are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def slice_bounds(
    sizes: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield the start and length of row slices that each exceed ``limit`` by at most one row."""
    padded_sizes = sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    slice_ids = (np.cumsum(padded_sizes) - padded_sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, stop in pairwise([*starts.tolist(), len(padded_sizes)]):
        yield start, stop - start


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the byte size of a string or binary column."""
    for batch in batches:
        for start, length in slice_bounds(pc.binary_length(batch[column]), limit):
            yield batch.slice(start, length)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a NumPy array as an Arrow binary array, split at the given element offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    values: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's flattened elements and offsets; the inverse of ``to_binary_array``."""
    values = values.cast(pa.binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    elements = np.frombuffer(data[bounds[0] : bounds[-1]] if data else b"", dtype)
    return elements, (bounds - bounds[0]).astype(np.int64) // itemsize


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
