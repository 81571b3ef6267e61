"""Parquet tables with exactly-once appends and upserts from micro-batches."""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from playweave.functions.numbers import floor_div
from playweave.operators.joins import lookup_join
from playweave.sources.versions import VersionedFolder

_PERIODS_PER_BUCKET = 4096
_MAX_PERIOD_BUCKETS = 64
_MAX_IN_LIST_IDS = 4096


@dataclass(frozen=True)
class StreamTable:
    """A table with one version per micro-batch. Writes upsert if `key` is set, or else append.

    Each batch writes only its changes, and reads take the latest row per key (merge-on-read).
    Compaction is tiered: every `fan_in`-th batch merges the preceding batches into its own, every
    `fan_in`-th compaction merges the preceding compactions, and so on. Write amplification and the
    number of directories to read therefore grow only logarithmically.
    """

    spark: SparkSession
    root: str
    schema: str
    key: tuple[str, ...] = ()
    sort_by: str | None = None
    fan_in: int = 16

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "StreamTable":
        """Open an existing table for reading."""
        manifest = VersionedFolder(spark, root).manifest()
        return cls(spark, root, manifest["schema"], tuple(manifest["key"]))

    @property
    def versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.root)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot just prior to batch id `before`.

        `matching` filters rows with a semi join on its columns, which must be part of the key.
        `where` is pushed down to the Parquet scan, so once it is true for a key's row it must stay
        true for all later versions of that row.
        """
        parts = self._parts(self.versions.count() if before is None else before)
        rows = self._rows(parts)
        if where is not None:
            rows = rows.filter(where)
        if matching is not None:
            rows = lookup_join(rows, matching.distinct(), matching.columns, "left_semi")
        if len(parts) > 1:
            rows = self._newest(rows)
        return rows.filter("NOT _removed").drop("_batch", "_removed")

    def write(
        self,
        rows: DataFrame,
        batch_id: int,
        removed: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Commit a batch's rows and `metadata`, and delete the `removed` keys.

        Replaying the last committed batch is a no-op.
        """
        n_committed = self.versions.count()
        if n_committed == batch_id + 1:
            return
        if n_committed != batch_id:
            raise RuntimeError(
                f"{self.root} has {n_committed} batches, its stream is at {batch_id}"
            )
        changes = rows.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones = removed.withColumn("_removed", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_batch", lit(batch_id))

        compaction_span = 1
        while (batch_id + 1) % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        parts = self._parts(batch_id)
        retained_parts = [part for part in parts if part <= batch_id - compaction_span]
        changes = self._rows(parts[len(retained_parts) :]).unionByName(changes)
        if compaction_span > 1:
            changes = (
                self._newest(changes)
                if retained_parts
                else self._newest(changes).filter("NOT _removed")
            )
        if self.sort_by:
            changes = changes.sortWithinPartitions(self.sort_by)
        self.versions.publish(
            {"rows": changes},
            parts=[*retained_parts, batch_id],
            schema=self.schema,
            key=self.key,
            **metadata,
        )

    def _parts(self, n_batches: int) -> list[int]:
        return self.versions.manifest(n_batches - 1)["parts"] if n_batches else []

    def _rows(self, parts: list[int]) -> DataFrame:
        schema = f"{self.schema}, _removed BOOLEAN, _batch BIGINT"
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.versions.path(part)}/rows" for part in parts]
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        return rows.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def build_id_filter(ids: DataFrame) -> Column:
    """Build an IN predicate to skip Parquet pages in a table sorted by the column of `ids`.

    It matches every row with those ids, or all rows if there are too many ids for an IN list.
    """
    id_literals = [str(key) for (key,) in ids.distinct().take(_MAX_IN_LIST_IDS + 1)]
    if len(id_literals) > _MAX_IN_LIST_IDS:
        return lit(True)
    return expr(f"{ids.columns[0]} IN ({', '.join(id_literals) or 'NULL'})")


def build_period_filter(
    periods: DataFrame, start_col: str, end_col: str, margin: int
) -> Column:
    """Build a predicate for rows whose period range may be within `margin` of any of `periods`.

    A row's range runs from `start_col` to `end_col`. The predicate lets a batch skip most of a long
    history using Parquet statistics. Distant periods, such as those from incorrect clocks, get
    separate ranges; if there are too many ranges, all rows match.
    """
    period = col(periods.columns[0])
    bucket_bounds = periods.groupBy(floor_div(period, _PERIODS_PER_BUCKET)).agg(
        F.min(period), F.max(period)
    )
    range_filters = [
        (col(end_col) >= low - margin) & (col(start_col) <= high + margin)
        for _, low, high in bucket_bounds.take(_MAX_PERIOD_BUCKETS + 1)
    ]
    return reduce(or_, range_filters, lit(len(range_filters) > _MAX_PERIOD_BUCKETS))
