"""Shared helpers for embedding operators: vector validation, conversion to matrices, and exact summation."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deedflow.functions.sql import aliased_columns
from deedflow.llm.tasks import chunk_slices

# True if no element is null, NaN or infinite. A null element makes array_contains null, and Spark sorts NaN highest.
IS_FINITE = """coalesce(size(embedding) = 0 OR (
    NOT array_contains(embedding, float('inf'))
    AND array_max(embedding) < float('inf') AND array_min(embedding) > float('-inf')), false)"""

BIG_INTEGER_TYPE = pa.decimal128(38, 0)

_ENTRIES_PER_CHUNK = 1 << 17
# Partial sums are split into two limbs in this base, so that totals can exceed Spark's 38-digit decimal precision.
_LIMB_BASE = 2**96


def as_matrix(vectors: pa.Array, width: int, padding: float = 0) -> np.ndarray:
    """Convert null-free numeric lists to matrix rows, right-padding shorter lists with ``padding``."""
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.full((len(vectors), width), padding, values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def iter_vector_chunks(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose vectors fit in the CPU cache."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in chunk_slices(batch[column], _ENTRIES_PER_CHUNK)
        )


def exact_sum(
    vectors: DataFrame, chunk_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Apply ``chunk_fn`` to each chunk of a single-column DataFrame and sum the resulting arrays as Python integers.

    Each task emits one partial sum and Spark adds them element-wise, so only the total is collected to the driver.
    """
    (column,) = vectors.columns

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            chunk_fn(chunk[column]).astype(object)
            for chunk in iter_vector_chunks(batches, column)
        )
        if isinstance(totals, np.ndarray):
            high, low = (
                pa.array(limbs, BIG_INTEGER_TYPE)
                for limbs in (totals // _LIMB_BASE, totals % _LIMB_BASE)
            )
            yield pa.record_batch(
                {"place": np.arange(len(totals)), "high": high, "low": low}
            )

    partial_sums = vectors.mapInArrow(
        sum_partition, "place long, high decimal(38,0), low decimal(38,0)"
    )
    totals_df = partial_sums.groupBy("place").agg(
        *aliased_columns(high="sum(high)", low="sum(low)")
    )
    return np.array(
        [
            int(high) * _LIMB_BASE + int(low)
            for _, high, low in sorted(totals_df.collect())
        ],
        object,
    )
