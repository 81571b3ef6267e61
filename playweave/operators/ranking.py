"""Row numbering and running totals that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, xxhash64

from playweave.functions.numbers import coalesce_zero
from playweave.workspace import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: list[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a zero-based `position`.

    For small `n`, Spark applies the group limit in each task before the shuffle, so a skewed group
    is never sent to one task in full. Larger `n` falls back to `with_positions`.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        top_rows = df.withColumn("position", row_number).filter(col("position") <= n)
        return top_rows.withColumn("position", col("position") - 1)
    top_rows = with_positions(df, group_cols, order_by).filter(col("position") < n)
    return top_rows.withColumn("position", col("position").cast("int"))


def hash_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return a deterministic uniform sample of `n` rows, based only on their unique `key`."""
    return df.orderBy(xxhash64(key), key).limit(n)


def with_positions(
    df: DataFrame, group_cols: list[str], order_by: SortOrder
) -> DataFrame:
    """Add a zero-based row number within each group as a bigint `position` column."""
    numbered = with_running_totals(df, group_cols, order_by, position=lit(1))
    return numbered.withColumn("position", col("position") - 1)


def with_running_totals(
    df: DataFrame, group_cols: list[str], order_by: SortOrder, **value_cols: Column
) -> DataFrame:
    """Add a per-group running total of each named expression, including the current row.

    Rows are range-partitioned, so a skewed group (or the whole table if `group_cols` is empty) is
    spread across tasks. Each partition computes local running totals and adds the group's offset
    from preceding partitions. Group keys must not be null, and `order_by` should leave no ties.
    """
    keys = group_cols or ["_table"]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {"_table": lit(0), "_range": spark_partition_id(), **value_cols}
        )
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *keys,
            "_range",
            *(
                F.sum(name).over(offset_window).alias(f"_in_{name}")
                for name in value_cols
            ),
        )
        .dropna()
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Only a partition's first group can start in an earlier partition, so `offsets` has at most
    # one row per partition and is safe to broadcast.
    return (
        partitioned.join(broadcast(offsets), [*keys, "_range"], "left")
        .withColumns(
            {
                name: F.sum(name).over(running_window) + coalesce_zero(f"_in_{name}")
                for name in value_cols
            }
        )
        .select(*(name for name in df.columns if name not in value_cols), *value_cols)
    )
