"""Shared steps of the operators that run Python over a table's rows.

Such an operator reads named columns only, so any other column of its input may clash with the
names of its result without harm.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wareflow import session

# Rows and bytes handed to Python at once; keep a batch of very long texts within a worker's memory.
BATCH_ROWS, BATCH_BYTES = "500", "16m"

# Groups in which the tasks' count arrays are added up before the last sum.
SUM_GROUPS = 12

_State = TypeVar("_State")
_kept: dict = {}


def keep_in_worker(key: Hashable, build: Callable[[], _State]) -> _State:
    """What ``build`` gives, kept by this worker for its next batches and tasks under ``key``.

    A worker outlives the jobs it serves. It keeps one such object at a time, so that the tables and
    caches of an earlier job don't stay in memory beside those of the present one.
    """
    if key not in _kept:
        _kept.clear()
        gc.collect()
        _kept[key] = build()
    return _kept[key]


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and the batch sizes for long texts."""
    session.configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def map_rows(df: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply ``function`` to the values of each row; its tuples are the rows of the result."""

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return map(function, *(column.to_pylist() for column in batch.columns))

    return map_batches(df, rows, schema)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch; the tuples it yields are the rows of the result."""
    fields = arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*function(batch)))
            if columns:
                arrays = [pa.array(values, field.type) for values, field in zip(columns, fields)]
                yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return df.mapInArrow(run, schema)


def summed_arrays(df: DataFrame, count: Callable[[np.ndarray, list], None], size: int) -> np.ndarray:
    """Counts over the single column of ``df``: each task lets ``count`` add a batch's values to an
    array of ``size`` zeros. Returns the sum of the tasks' arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int32)
        for batch in batches:
            count(counts, batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    return sum_of_arrays(df.mapInArrow(run, "counts binary"), size)


def sum_of_arrays(arrays: DataFrame, size: int) -> np.ndarray:
    """The sum of the packed 32-bit arrays of ``size`` counts in the single column of ``arrays``. They are
    added up in groups, and only their sum reaches the driver."""

    def grouped(task: int, rows: Iterator) -> Iterator[tuple[int, np.ndarray]]:
        return ((task % SUM_GROUPS, np.frombuffer(row[0], np.int32).astype(np.int64)) for row in rows)

    sums = arrays.rdd.mapPartitionsWithIndex(grouped).reduceByKey(np.add, SUM_GROUPS)
    total = sums.map(lambda group: (0, group[1])).reduceByKey(np.add, 1).values().collect()
    return total[0] if total else np.zeros(size, np.int64)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow form of a schema string."""
    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def type_of(df: DataFrame, column: str) -> str:
    """The column's type as written in a schema string."""
    return df.schema[column].dataType.simpleString()
