"""Helpers for processing text in size-bounded slices on Python workers."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

# Spark sizes its batches by row count. Intermediate arrays are several times larger than a slice,
# and at this size they still fit in the CPU cache.
_SLICE_BYTES = 1 << 20

Tool = TypeVar("Tool")
ComputeFn = Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Tool], source: str | bytes
) -> Callable[[], Tool]:
    """Return a getter that lazily evaluates `factory(source)` once per Python worker.

    A worker caches its copy of a broadcast variable across tasks and drops it after the job.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(broadcast.value["source"])
        return broadcast.value["tool"]

    return get_or_create


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about 1 MB of `text` each."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_slices(batch["text"]))


def add_computed_columns(
    df: DataFrame, input_col: Column, schema: str, compute: ComputeFn
) -> DataFrame:
    """Add the columns in `schema`, computed from `input_col`, to every row.

    `compute` receives one slice of `input_col` at a time. Other columns never leave the JVM.
    """

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            outputs = [
                pa.record_batch(compute(values[rows])) for rows in iter_slices(values)
            ]
            yield pa.concat_arrays([output.to_struct_array() for output in outputs])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    result_col = unique_column_name(df, "computed")
    result_df = df.withColumn(result_col, compute_udf.asNondeterministic()(input_col))
    names = result_df.schema[result_col].dataType.names
    return result_df.withColumns({name: col(result_col)[name] for name in names}).drop(
        result_col
    )


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of a string or list array, each with about 1M bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    _, starts = np.unique(
        np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(values)])
