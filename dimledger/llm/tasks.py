"""Run vectorised transforms on the executors over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimledger.llm.arrays import run_starts
from dimledger.session import distribute_library

# Maps each column name to a list, NumPy array or Arrow array.
Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use roughly 20 times as much memory as the input text.
BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Transform each partition's batches into any number of batches with the given ``schema``."""
    spark = df.sparkSession
    _prepare_workers(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if batch.num_rows):
            arrays = [
                _as_arrow(columns[field.name], field.type) for field in arrow_schema
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform`` to batches of about ``batch_bytes`` of ``text``. No text is split."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from map(transform, iter_text_slices(batch, batch_bytes))

    return map_batches(df, process_partition, schema)


def filter_texts(
    df: DataFrame, text_col: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose ``text_col`` satisfies ``predicate``. The column must not be null.

    Only the text is sent to the Python worker, about ``BATCH_BYTES`` at a time. Rows are filtered
    within their task, so there is no shuffle regardless of how many are dropped.
    """
    _prepare_workers(df.sparkSession)

    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        batches = iter_text_slices(pa.record_batch({"text": texts}))
        mask = np.concatenate(
            [np.empty(0, bool), *(predicate(batch["text"]) for batch in batches)]
        )
        pa.default_memory_pool().release_unused()
        return pa.array(mask)

    return df.where(arrow_udf(evaluate_predicate, "boolean")(text_col))


def map_groups(
    df: DataFrame,
    key: str,
    payload_col: str,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to batches of complete groups, grouped and sorted by the integer ``key``.

    Small groups are batched into one call, up to about ``BATCH_BYTES`` of ``payload_col``. The
    caller must bound the size of each group.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, key):
            starts = run_starts(batch[key].to_numpy())
            yield from map(
                transform, _slice_by_bytes(batch, payload_col, starts, BATCH_BYTES)
            )

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def iter_text_slices(
    data: pa.RecordBatch | pa.Table, batch_bytes: int = BATCH_BYTES
) -> Iterator:
    """Iterate over slices of ``data`` with about ``batch_bytes`` in the ``text`` column."""
    return _slice_by_bytes(data, "text", np.arange(data.num_rows), batch_bytes)


def coalesce_batches(batches: Batches, target_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate ``batches`` into larger batches of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the workers and cap the Arrow batch size if no limit is set.

    The executor and Python worker hold several off-heap copies of each Arrow batch.
    """
    distribute_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * BATCH_BYTES)


def _slice_by_bytes(
    data: pa.RecordBatch | pa.Table,
    payload_col: str,
    split_points: np.ndarray,
    batch_bytes: int,
) -> Iterator:
    lengths = np.asarray(pc.binary_length(data[payload_col]), dtype=np.int64)
    byte_offsets = np.cumsum(lengths) - lengths
    starts = split_points[run_starts(byte_offsets[split_points] // batch_bytes)]
    return (
        data.slice(start, end - start)
        for start, end in pairwise([*starts, data.num_rows])
    )


def _align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if last_group_start := run_starts(batch[key].to_numpy())[-1]:
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _as_arrow(values: Any, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
