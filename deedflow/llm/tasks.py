"""Helpers for running numpy code over texts inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedflow.llm.corpus import TEXT
from deedflow.scaling.workers import ship_package

CHUNK_SIZE = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


def map_column(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the last column (strings or arrays) and replace it with the columns in ``schema``."""
    prepare_workers(df.sparkSession)
    output_schema = StructType(
        [*df.schema.fields[:-1], *StructType.fromDDL(schema).fields]
    )
    names = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch.columns[-1]):
                *passthrough_columns, input_column = batch[chunk].columns
                yield pa.record_batch(
                    [*passthrough_columns, *func(input_column)], names=names
                )
        release_memory()

    return df.mapInArrow(map_batches, output_schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF returning one number per row. Only the text leaves the JVM."""
    prepare_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        results = np.concatenate([func(texts[chunk]) for chunk in chunk_slices(texts)])
        release_memory()
        return pa.array(results)

    # Mark the UDF nondeterministic so that Spark neither evaluates it twice nor pushes it below a repartition.
    return F.arrow_udf(apply, return_type).asNondeterministic()(F.expr(TEXT))


def chunk_slices(column: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return row slices of about ``chunk_size`` bytes or list elements each, plus at most one long row."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    row_sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // chunk_size
    offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(column)]
    return (slice(start, end) for start, end in pairwise(offsets))


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch rows sorted by numeric ``keys`` so that no group is split, yielding each batch and its group offsets."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.logical_or.reduce(
            [np.diff(rows[name].to_numpy()) != 0 for name in keys]
        )
        offsets = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
        pending = rows[offsets[-1] :]
    if pending is not None:
        yield pending, [0, len(pending)]


def release_memory() -> None:
    """Return unused Arrow pool memory to the OS, since an idle process would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless the session already sets it."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    ship_package(spark)
