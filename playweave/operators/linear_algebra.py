"""Aggregates over tables of vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, posexplode, sort_array, struct

from playweave.functions import vectors
from playweave.session import get_shuffle_partitions


def directions(df: DataFrame, rank: int) -> DataFrame:
    """Normalize `features` to unit length, dropping zero vectors, which have no direction."""
    normalized = expr(
        f"array({', '.join(f'features[{i}] / _length' for i in range(rank))})"
    )
    with_norms = df.withColumn("_length", vectors.length("features", rank))
    return (
        with_norms.filter("_length > 0")
        .withColumn("features", normalized)
        .drop("_length")
    )


def gram_matrix(df: DataFrame, rank: int) -> np.ndarray:
    """Sum the outer products of all `features`, collecting one partial sum per partition."""

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (vectors.to_matrix(batch["features"], rank) for batch in batches)
        gram = sum((matrix.T @ matrix for matrix in matrices), np.zeros((rank, rank)))
        yield pa.record_batch({"gram": [gram.ravel()]})

    features = df.select("features").coalesce(get_shuffle_partitions(df.sparkSession))
    partial_sums = features.mapInArrow(
        compute_partial_sum, "gram ARRAY<DOUBLE>"
    ).collect()
    return np.reshape([row.gram for row in partial_sums], (-1, rank, rank)).sum(axis=0)


class GramAccumulator:
    """Accumulates a Gram matrix in the tasks that produce the vectors, avoiding a second scan.

    Those tasks must run in the final stage of one action, where Spark counts a retried task only
    once. Partial sums are added in partition order, so task completion order has no effect.
    """

    def __init__(self, spark: SparkSession, rank: int):
        self._rank = rank
        self._sums = spark.sparkContext.accumulator({}, _TaskSumsAccumulatorParam())

    def add(self, matrix: np.ndarray) -> None:
        """Add the Gram matrix of these row vectors. Call inside a task."""
        self._sums.add({TaskContext.get().partitionId(): matrix.T @ matrix})

    def take(self) -> np.ndarray:
        """Return the total and reset the accumulator. Call on the driver after the action."""
        sums, self._sums.value = self._sums.value, {}
        return sum(
            (sums[task] for task in sorted(sums)), np.zeros((self._rank, self._rank))
        )


class _TaskSumsAccumulatorParam(AccumulatorParam):
    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, sums: dict, updates: dict) -> dict:
        sums.update(
            {task: sums.get(task, 0) + partial for task, partial in updates.items()}
        )
        return sums


def sum_vectors(df: DataFrame, key: str, column: str) -> DataFrame:
    """Sum an array column element-wise per key, with partial aggregation before the shuffle."""
    elements = df.select(key, posexplode(column).alias("place", "value"))
    sums = elements.groupBy(key, "place").agg(F.sum("value").alias("value"))
    ordered_values = sort_array(collect_list(struct("place", "value")))["value"]
    return sums.groupBy(key).agg(ordered_values.alias(column))
