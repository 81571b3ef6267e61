"""Save and load factor models."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from playweave.operators.factor_model import FactorModel
from playweave.sources.versions import VersionedFolder


@dataclass(frozen=True)
class ModelStore:
    """Versioned model store with at most one current version.

    The manifest that commits a version also records which version is current, so a model is saved
    and promoted atomically.
    """

    spark: SparkSession
    root: str

    @property
    def versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.root)

    def save(self, model: FactorModel, promote: bool = True, **metadata: Any) -> int:
        """Save the model, its settings and `metadata` as a new version and return its number."""
        version = self.versions.count()
        return self.versions.publish(
            {"users": model.users, "artists": model.artists},
            rank=model.rank,
            settings=model.settings,
            current=version if promote else self.current_version(),
            **metadata,
        )

    def current_version(self) -> int | None:
        """Return the current version number, or None if no version has been promoted."""
        return self.versions.manifest()["current"] if self.versions.count() else None

    def load(self, version: int | None = None) -> FactorModel:
        """Load a model version, defaulting to the current one, or the latest if none is current."""
        version = self.current_version() if version is None else version
        manifest = self.versions.manifest(version)
        users, artists = (
            self.versions.read(side, version) for side in ("users", "artists")
        )
        return FactorModel(manifest["rank"], users, artists, manifest["settings"])

    def load_or_import(self, model: FactorModel) -> FactorModel:
        """Load the current model, importing `model` first if there is no current version."""
        if self.current_version() is None:
            self.save(model, origin="imported")
        return self.load()
