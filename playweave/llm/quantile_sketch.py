"""Mergeable quantile sketches of non-negative numbers, stored as rows of bucket counts.

Buckets widen geometrically, as in DDSketch (Masson, Rim and Lee, 2019), so a group of any size
needs at most about 1,300 rows for values below 2**31. Sketches merge by adding counts, so results
are independent of partitioning and stored sketches can be updated incrementally.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expm1, log1p, when

# A quantile q is overestimated by at most 2% of (q + _UNIT), and never underestimated.
_UNIT = 0.01
_LOG_GROWTH = math.log(1.02)


def sketch(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Build a sketch of the `value` column for each group, as rows of `bucket` and `n`."""
    bucket = ceil(log1p(col("value") / _UNIT) / _LOG_GROWTH).alias("bucket")
    return df.groupBy(*group_cols, bucket).agg(count("*").alias("n"))


def merge(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge sketches into one per group by summing bucket counts."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: list[str], **probabilities: float
) -> DataFrame:
    """Return each group's value count `n` and one quantile column per named probability."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = merge(sketches, group_cols).withColumns(
        {
            "reached": F.sum("n").over(group_window.orderBy("bucket")),
            "total": F.sum("n").over(group_window),
        }
    )
    upper_bound = _UNIT * expm1(col("bucket") * _LOG_GROWTH)
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        *(
            F.min(
                when(col("reached") >= probability * col("total"), upper_bound)
            ).alias(name)
            for name, probability in probabilities.items()
        ),
    )
