"""Resumable end-to-end pipeline from text dumps to recommendations with artist names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playweave.operators import reports
from playweave.operators.activity import top_users
from playweave.operators.catalog import (
    apply_aliases,
    get_latest_aliases,
    get_latest_names,
)
from playweave.operators.evaluation import Holdout, evaluate
from playweave.operators.least_squares import AlsSettings
from playweave.operators.recommending import format_recommendations, recommend
from playweave.operators.splits import TEST, SplitMethod, assign_splits
from playweave.operators.tuning import DEFAULT_RANKS, Trial, best_trial, trial_table
from playweave.plans.inputs import DumpPaths, ListeningData, split_holdout
from playweave.plans.training.selection import resumable_trials, tuning_sets
from playweave.sources.dumps import LAYOUTS
from playweave.sources.journal import Journal
from playweave.sources.models import ModelStore
from playweave.sources.schemas import TABLE_SCHEMAS
from playweave.sources.tables import (
    files_fingerprint,
    table_path,
    write_report,
    write_table,
)
from playweave.workspace import job_dir

_RECOMMENDATION_COLUMNS = ["user_id", "position", "artist_id", "artist_name", "score"]


def dump_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dump_paths: DumpPaths = None,
    split_method: SplitMethod = "hash",
    ranks: Sequence[int] = DEFAULT_RANKS,
    n: int = 5,
) -> DataFrame:
    """Load the three dumps, report, split, tune, test, and recommend to every training user.

    Each stage writes its results to `output_dir` and is recorded in a journal. A rerun with the
    same input files and arguments skips completed stages.
    """
    data = ListeningData(spark, data_dir, dump_paths)
    run = _PipelineRun(spark, job_dir(spark, output_dir, "dump_to_recommendations"))
    fingerprint = files_fingerprint(
        spark, [data.dump_path(layout) for layout in LAYOUTS]
    )
    signature = f"{fingerprint} split={split_method} ranks={sorted(ranks)} n={n}"
    journal = Journal(spark, f"{run.output_dir}/journal", signature)
    journal.run("load", lambda: run.load(data))
    journal.run("top_listeners", run.report_top_listeners)
    journal.run("split", lambda: run.split(split_method))
    grid = [AlsSettings(rank) for rank in ranks]
    trials = resumable_trials(spark, journal, run.output_dir, grid, run.tuning_sets)
    test_result = journal.run("test", lambda: run.test_best(trials))
    journal.run("recommend", lambda: run.recommend(n))
    return run.read("recommendations").withColumns(
        {
            "best_rank": lit(test_result["best_rank"]),
            "test_score": lit(test_result["test_score"]).cast("double"),
        }
    )


@dataclass(frozen=True)
class _PipelineRun:
    """Pipeline stages, each of which reads only the persisted output of earlier stages."""

    spark: SparkSession
    output_dir: str

    def load(self, data: ListeningData) -> None:
        """Parse the dumps, quarantine malformed lines and canonicalize the plays' artist IDs."""
        plays, artists, aliases = (
            data.dump(layout, self.output_dir) for layout in LAYOUTS
        )
        self.write("names", get_latest_names(artists))
        aliases = self.write("aliases", get_latest_aliases(aliases))
        self.write("canonical_plays", apply_aliases(plays.drop("line_no"), aliases))

    def report_top_listeners(self) -> None:
        """Write a report of the top three listeners with their total and mean play counts."""
        report = reports.user_report(top_users(self.read("canonical_plays")))
        write_report(report, f"{self.output_dir}/top_listeners.txt", "position")

    def split(self, method: SplitMethod) -> None:
        """Write the train, validation and test splits, and report their sizes and first rows."""
        assigned = assign_splits(self.read("canonical_plays"), method=method)
        splits = self.write("splits", assigned, partition_by="split")
        self.write("split_report", reports.split_report(splits))

    def tuning_sets(self) -> tuple[DataFrame, Holdout]:
        return tuning_sets(self.splits(), self.read("names"))

    def test_best(self, trials: list[Trial]) -> dict[str, float | None]:
        """Report validation scores, then evaluate the best model on the test split and save it."""
        report = reports.score_report(trial_table(self.spark, trials), "als_rank")
        write_report(report, f"{self.output_dir}/rank_scores.txt", "als_rank")
        best = best_trial(trials)
        scores = evaluate(
            best.model, split_holdout(self.splits(), TEST, self.read("names"))
        )
        scores = self.write(
            "test_score", scores.withColumn("als_rank", lit(best.settings.rank))
        )
        test_score = scores.first().score
        self.best_model.save(
            best.model, validation_score=best.score, test_score=test_score
        )
        return {"best_rank": best.settings.rank, "test_score": test_score}

    def recommend(self, n: int) -> None:
        """Write each training user's top `n` artists from the saved model, with artist names."""
        recs = recommend(self.best_model.load(), n)
        formatted = format_recommendations(
            recs, self.read("names"), self.read("aliases")
        )
        self.write("recommendations", formatted.select(_RECOMMENDATION_COLUMNS))

    @property
    def best_model(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.output_dir}/best_model")

    def splits(self) -> DataFrame:
        reader = self.spark.read.schema(f"{TABLE_SCHEMAS['plays']}, split STRING")
        return reader.parquet(table_path(self.output_dir, "splits"))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.output_dir, name))

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        return write_table(df, table_path(self.output_dir, name), partition_by)
