"""Shared job inputs: the raw and cleaned tables of a data directory."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playweave.operators.activity import distinct_pairs
from playweave.operators.catalog import (
    apply_aliases,
    catalog_ids,
    get_latest_aliases,
    get_latest_names,
)
from playweave.operators.evaluation import Holdout
from playweave.operators.factor_model import FactorModel
from playweave.operators.splits import TRAIN, assign_splits, select_split
from playweave.session import run_concurrently
from playweave.sources.dumps import Layout, find_dump, load_dump
from playweave.sources.models import ModelStore
from playweave.sources.tables import files_fingerprint, find_table, read_table
from playweave.workspace import materialize

DumpPaths = Mapping[str, str] | None

# The rank of a model in the data directory, a `ModelStore` path, or a model instance.
ModelChoice = int | str | FactorModel

SERVING_RANK = 10

_MAX_PARALLEL_MODELS = 3


@dataclass(frozen=True)
class ListeningData:
    """Lazy access to the tables, dumps and models in a data directory.

    `dump_paths` overrides the file or directory of a dump by name, such as 'play_lines'.
    """

    spark: SparkSession
    data_dir: str
    dump_paths: DumpPaths = None

    def dump_path(self, layout: Layout) -> str:
        """Resolve a dump's path, preferring an override in `dump_paths`."""
        override_path = (self.dump_paths or {}).get(layout.name)
        return override_path or find_dump(self.spark, self.data_dir, layout)

    def dump(self, layout: Layout, output_dir: str, strict: bool = False) -> DataFrame:
        """Load a dump. Invalid lines go to `quarantine`, or fail the job if `strict` is set."""
        quarantine_dir = None if strict else f"{output_dir}/quarantine"
        return load_dump(self.spark, self.dump_path(layout), layout, quarantine_dir)

    def table(self, name: str) -> DataFrame:
        """Read a table without cleaning it."""
        return read_table(self.spark, self.data_dir, name)

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes when any of the named tables changes."""
        paths = [find_table(self.spark, self.data_dir, name) for name in names]
        return files_fingerprint(self.spark, paths)

    def aliases(self) -> DataFrame:
        """Return the latest alias for each misspelled artist's id."""
        return get_latest_aliases(self.table("artist_aliases"))

    def names(self) -> DataFrame:
        """Return the latest name for each artist id in the catalog."""
        return get_latest_names(self.table("artists"))

    def catalog(self) -> DataFrame:
        """Return the distinct artist ids in the catalog."""
        return catalog_ids(self.table("artists"))

    def submitted_plays(self, name: str = "plays") -> DataFrame:
        """Return play rows without nulls, keeping artist ids as submitted."""
        return self.table(name).filter(
            "user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL"
        )

    def plays(self, name: str = "plays") -> DataFrame:
        """Return `submitted_plays` with aliases resolved by one hop. Duplicate pairs are kept."""
        return apply_aliases(self.submitted_plays(name), self.aliases())

    def later_plays(self) -> DataFrame:
        """Return the later period's plays, cleaned the same way as `plays`."""
        return self.plays("later_plays")

    def links(self) -> DataFrame:
        """Return the distinct user-artist pairs of `plays`, materialized for repeated reads."""
        return materialize(distinct_pairs(self.plays()))

    def splits(self) -> DataFrame:
        """Assign the default `split` to `plays` and materialize the result."""
        return materialize(assign_splits(self.plays()))

    def later_holdout(self, reused: bool = False) -> Holdout:
        """Build a holdout from the later period, using all earlier plays as history."""
        return Holdout.of(self.later_plays(), self.plays(), self.catalog(), reused)

    def vectors(self, side: str, rank: int = SERVING_RANK) -> DataFrame:
        """Return a stored model's 'user' or 'artist' vectors, without applying aliases."""
        return (
            self.table(f"{side}_factors")
            .filter(col("model_rank") == rank)
            .drop("model_rank")
        )

    def model(self, model_ref: ModelChoice = SERVING_RANK) -> FactorModel:
        """Resolve a rank, `ModelStore` path or model instance to a `FactorModel`."""
        if isinstance(model_ref, int):
            return FactorModel(
                model_ref,
                self.vectors("user", model_ref),
                self.vectors("artist", model_ref),
            )
        return (
            ModelStore(self.spark, model_ref).load()
            if isinstance(model_ref, str)
            else model_ref
        )

    def model_ranks(self, table: str = "user_factors") -> set[int]:
        """Return the distinct model ranks in a factor table."""
        return {
            rank
            for (rank,) in self.table(table).select("model_rank").distinct().collect()
        }

    def for_each_model(
        self, ranks: Iterable[int], metric_fn: Callable[[FactorModel], DataFrame]
    ) -> DataFrame:
        """Apply `metric_fn` to each stored model and union the results, prepending `model_rank`."""

        def evaluate_rank(rank: int) -> DataFrame:
            return metric_fn(self.model(rank)).select(
                lit(rank).alias("model_rank"), "*"
            )

        results = run_concurrently(
            self.spark, evaluate_rank, sorted(ranks), _MAX_PARALLEL_MODELS
        )
        return reduce(
            DataFrame.union, results or [evaluate_rank(SERVING_RANK).limit(0)]
        )


def split_holdout(
    splits: DataFrame, split: str, catalog: DataFrame, reused: bool = False
) -> Holdout:
    """Build a holdout from one split, using only the training split as history."""
    return Holdout.of(
        select_split(splits, split), select_split(splits, TRAIN), catalog, reused
    )
