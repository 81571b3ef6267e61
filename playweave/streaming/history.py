"""Hash-bucketed play history, so a micro-batch reads only the partitions containing its ids."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playweave.functions.numbers import hash_salt
from playweave.operators.joins import lookup_join
from playweave.sources.versions import VersionedFolder

ROWS_PER_BUCKET = 250_000

# Each bucket is a partition directory, and the driver holds the directory listing in memory.
_MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class BucketedHistory:
    """Rows partitioned on disk by `bucket`, a hash of the `key` column."""

    rows: DataFrame
    key: str
    n_buckets: int

    @classmethod
    def store(
        cls,
        root: str,
        rows: DataFrame,
        key: str,
        estimate_rows: Callable[[], int],
        signature: str,
    ) -> "BucketedHistory":
        """Write `rows` in buckets, or reuse the stored version if its `signature` matches.

        `estimate_rows` returns the approximate row count, which sets the number of buckets.
        """
        versions = VersionedFolder(rows.sparkSession, root)
        if not versions.count() or versions.manifest()["signature"] != signature:
            n_buckets = min(estimate_rows() // ROWS_PER_BUCKET + 1, _MAX_BUCKETS)
            bucketed = rows.withColumn("bucket", hash_salt(n_buckets, key))
            # Rebalancing writes few files per bucket but still splits skewed buckets across tasks.
            tables = {"rows": bucketed.hint("rebalance", "bucket")}
            versions.publish(tables, "bucket", signature=signature, n_buckets=n_buckets)
        reader = rows.sparkSession.read.schema(rows.withColumn("bucket", lit(0)).schema)
        stored = reader.parquet(f"{versions.path(versions.latest())}/rows")
        return cls(stored, key, versions.manifest()["n_buckets"])

    def of(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `batch`, scanning only those keys' buckets."""
        keys = batch.select(self.key).distinct()
        buckets = keys.select(hash_salt(self.n_buckets, self.key)).distinct().collect()
        bucket_list = ", ".join(str(bucket) for (bucket,) in buckets) or "NULL"
        candidates = self.rows.filter(f"bucket IN ({bucket_list})").drop("bucket")
        return lookup_join(candidates, keys, self.key, "left_semi")
