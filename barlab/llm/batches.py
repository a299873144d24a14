"""Helpers for running NumPy code over Arrow batches without installing this package on executors."""

import ctypes
import pickle
import sys
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

cloudpickle.register_pickle_by_value(sys.modules[__package__])

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    Intermediate arrays use about 30 times the size of the input text, so this bounds worker memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def apply_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that takes one array per column and returns an Arrow array or list."""
    limit_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        _release_freed_memory()
        return (
            result.cast(arrow_type)
            if isinstance(result, pa.Array)
            else pa.array(result, arrow_type)
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the call in downstream filters.
    return arrow_udf(apply, spark_type).asNondeterministic()(*columns)


def _release_freed_memory() -> None:
    """Return freed memory to the OS so reused workers do not accumulate peak allocations across jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(ctypes.pythonapi, "malloc_trim"):
        ctypes.pythonapi.malloc_trim(0)


class DeferredCall:
    """A function call inside a broadcast value, evaluated when each worker unpickles the value."""

    def __init__(self, func: Callable, *args: Any):
        self.call = func, args

    def __reduce__(self):
        return self.call


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with its code. Each worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(
        DeferredCall(pickle.loads, cloudpickle.dumps(value))
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of ``lists`` and the list offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
