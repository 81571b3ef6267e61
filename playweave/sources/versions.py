"""Versioned directories for updating stored tables atomically."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playweave.sources import files


@dataclass(frozen=True)
class VersionedFolder:
    """Single-writer store for versions of one or more Parquet tables, numbered from 0.

    The manifest is written last and commits the version, so an interrupted job leaves the previous
    version current. Published versions are immutable.
    """

    spark: SparkSession
    root: str

    def path(self, version: int) -> str:
        """Return the directory for a version."""
        return f"{self.root}/v{version:06d}"

    def has(self, version: int) -> bool:
        """Return whether a version has been published."""
        return files.exists(self.spark, self._manifest_path(version))

    def count(self) -> int:
        """Count published versions using binary search, since version numbers are contiguous."""
        low, high = 0, 1
        while self.has(high - 1):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.has(middle - 1) else (low, middle)
        return low

    def latest(self) -> int:
        """Return the latest version number."""
        if not (count := self.count()):
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return count - 1

    def manifest(self, version: int | None = None) -> dict[str, Any]:
        """Return a version's metadata, defaulting to the latest version."""
        return files.read_json(
            self.spark, self._manifest_path(self._published(version))
        )

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a table at the given version, defaulting to the latest."""
        return self.spark.read.parquet(f"{self.path(self._published(version))}/{table}")

    def publish(
        self,
        tables: dict[str, DataFrame],
        partition_by: str | None = None,
        **metadata: Any,
    ) -> int:
        """Commit the next version, overwriting any uncommitted attempt, and return its number."""
        version = self.count()
        for name, df in tables.items():
            df.write.parquet(f"{self.path(version)}/{name}", "overwrite", partition_by)
        files.create_json(self.spark, self._manifest_path(version), metadata)
        return version

    def _published(self, version: int | None) -> int:
        if version is None:
            return self.latest()
        if not self.has(version):
            raise FileNotFoundError(
                f"Version {version} has not been published in {self.root}"
            )
        return version

    def _manifest_path(self, version: int) -> str:
        return f"{self.path(version)}/_manifest.json"
