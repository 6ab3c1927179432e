"""Helpers for running NumPy code in Spark tasks: code distribution, batch sizing and file I/O."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import resources
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.sources.location import Location
from parcelpace.sources.scratch import new_scratch_path

# Text bytes or token IDs per slice. Intermediate arrays use tens of times as much memory.
SLICE_SIZE = 2**21
SLICE_ROWS = 2048
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the Python workers, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_files(
                resources.files("parcelpace"), "parcelpace"
            ):
                archive.writestr(name, source)
        zip_location = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
        zip_location.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_location.uri())
        _shipped_app_ids.add(sc.applicationId)


def array_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to bounded slices of a string or list column."""
    ship_library(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(batch):
                yield func(batch[row_slice])

    # Mark as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the workers and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def bounded_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of strings or lists whose combined length is at most ``size``.

    A value longer than ``size`` gets its own slice.
    """
    offsets = compute_offsets(values)
    start = 0
    while start < len(values):
        stop_by_size = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop_by_size, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def compute_offsets(values: pa.Array) -> np.ndarray:
    """Return the zero-based start offset of each string or list, plus the final end offset."""
    raw_offsets = _get_value_offsets(values)
    return raw_offsets.astype(np.int64) - raw_offsets[0]


def get_value_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    raw_offsets = _get_value_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[
        raw_offsets[0] : raw_offsets[-1]
    ]


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``values`` at ``offsets``, given in elements, not bytes."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, so task retries never expose a partial file."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        yield file
    file_system.move(temp_path, path)


def read_range(uri: str, offset: int = 0, size: int | None = None) -> bytes:
    """Read a byte range of a file from a task. Defaults to the whole file."""
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        return file.read_at(file.size() - offset if size is None else size, offset)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def _get_value_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    offset_dtype = np.int64 if str(values.type).startswith("large_") else np.int32
    raw_offsets = np.frombuffer(
        values.buffers()[1], offset_dtype, values.offset + len(values) + 1
    )
    return raw_offsets[values.offset :]


def _iter_module_files(folder: Any, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
