"""Run vectorized functions over texts on the executors, in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.documents import sanitised_text
from casework.operators.workers import ship_library

# Small enough that a slice's arrays fit in the CPU cache. A longer text gets its own slice.
SLICE_BYTES = 2**20

# Maximum Arrow batch size sent from an executor to a Python worker. Both hold a batch off-heap.
BATCH_BYTES = 8 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the session's Python workers and cap Arrow batches at `BATCH_BYTES`."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    ship_library(spark)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item gets its own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        cutoff = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, side="right"
        )
        stop = max(int(cutoff), start + 1)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice an array of non-null texts by byte length, using `slice_by_size`."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return an Arrow UDF column that applies `func` to full document texts, slice by slice."""
    prepare_workers(spark)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slice_texts(texts, slice_bytes)
            yield pa.concat_arrays(
                [pa.array(func(texts[text_slice])) for text_slice in slices]
            )
        _release_memory()

    return F.arrow_udf(apply_in_slices, return_type)(sanitised_text())


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with this library shipped to the workers, then release unused memory."""

    def transform_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        _release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(transform_and_release, schema)


def _release_memory() -> None:
    """Release unused Arrow pool memory, which a reused worker would otherwise hold while idle."""
    pa.default_memory_pool().release_unused()
