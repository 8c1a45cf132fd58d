"""Shared DataFrame helpers for batched NumPy text processing, column passthrough and materialisation."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import TypeVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from areastat.functions.expressions import quoted
from areastat.sources import files
from areastat.workspace import make_scratch_path

Shared = TypeVar("Shared")

# Approximate bytes of text processed per slice, which bounds the size of intermediate arrays.
SLICE_BYTES = 1 << 20

# Skew tolerance: random variation alone can add this many rows, even to a very small partition.
_CHANCE_EXCESS = 32
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def columns_except(frame: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names that are not in ``excluded``, compared case-insensitively."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in frame.columns if name.lower() not in excluded_lower]


def nest_rows(
    frame: DataFrame, without: Iterable[str] = (), **helper_cols: Column
) -> DataFrame:
    """Nest each row in a ``row`` struct and add helper columns alongside it, avoiding name collisions."""
    row = F.struct(*map(quoted, columns_except(frame, without)))
    return frame.select(
        row.alias("row"), *(column.alias(name) for name, column in helper_cols.items())
    )


def unnest_rows(frame: DataFrame, *output_cols: str) -> DataFrame:
    """Reverse :func:`nest_rows`, keeping the helper columns named in ``output_cols``."""
    original_cols = columns_except(frame.select("row.*"), output_cols)
    return frame.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *output_cols
    )


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns with the same names.

    A generator is used so that a downstream filter on one of the fields does not re-evaluate the struct.
    """
    fields = F.inline(F.array(struct))
    return frame.select(
        *map(quoted, columns_except(frame, frame.select(fields).columns)), fields
    )


def with_python_columns(
    frame: DataFrame,
    compute: Callable[..., Mapping[str, ArrayLike]],
    schema: str,
    text: Column | str = "text",
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by an Arrow UDF one slice of rows at a time.

    ``compute`` receives the texts as a list of bytes (empty for nulls) and an Arrow array for each of
    ``extra_cols``. It must return one value per row for every output column. Other columns stay in the JVM.
    """
    set_default_arrow_batch_size(frame.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _slice_batch(batch, slice_bytes):
                texts, *extra_arrays = batch_slice.flatten()
                values = compute(texts.to_pylist(), *extra_arrays)
                yield pa.StructArray.from_arrays(
                    [pa.array(values[f.name], f.type) for f in fields], fields=fields
                )

    text_bytes = F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )
    return with_struct_fields(
        frame,
        F.arrow_udf(process_batches, output_schema)(F.struct(text_bytes, *extra_cols)),
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices unless already configured. Larger batches would only use more memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 4 * SLICE_BYTES)


def _slice_batch(batch: pa.StructArray, slice_bytes: int) -> Iterator[pa.StructArray]:
    slice_ids = np.cumsum(pc.binary_length(batch.field(0)).to_numpy()) // slice_bytes
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        batch[start:stop]
        for start, stop in pairwise([*slice_starts.tolist(), len(batch)])
    )


def broadcast(spark: SparkSession, value: Shared) -> Broadcast[Shared]:
    """Broadcast a model together with its code, so that executors do not need this library installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def to_list_array(
    offsets: np.ndarray, values: np.ndarray | Mapping[str, ArrayLike]
) -> pa.ListArray:
    """Split flat values at ``offsets`` into one list per row. A mapping of named values produces lists of structs."""
    items = (
        pa.StructArray.from_arrays(list(values.values()), list(values))
        if isinstance(values, Mapping)
        else values
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def materialise(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, the Parquet table supports column pruning and gives the planner accurate size statistics.
    Upstream shuffle files are released after the write. The table is deleted by :func:`drop_materialised` or on exit.
    """
    spark = frame.sparkSession
    scratch_path = make_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(scratch_path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    file_system, location = files.located(spark, scratch_path)
    file_system.deleteOnExit(location)
    table = spark.read.schema(frame.schema).parquet(scratch_path)
    _materialised_paths[table] = scratch_path
    return table


def assign_row_ids(frame: DataFrame, label: str, **helper_cols: Column) -> DataFrame:
    """Nest the rows and add a unique id column, ``number``. The result is materialised to keep the ids stable."""
    return materialise(
        nest_rows(frame, **helper_cols, number=F.monotonically_increasing_id()), label
    )


def is_crowded(partition_sizes: DataFrame, expected_rows: int) -> bool:
    """Return whether any hash partition's ``count`` is far enough above ``expected_rows`` to indicate key skew."""
    return not partition_sizes.where(
        F.col("count") > 2 * expected_rows + _CHANCE_EXCESS
    ).isEmpty()


def drop_materialised(*tables: DataFrame) -> None:
    """Delete tables created by :func:`materialise`. Call only after all dependent results have been materialised."""
    for table in tables:
        file_system, location = files.located(
            table.sparkSession, _materialised_paths.pop(table)
        )
        file_system.delete(location, True)
