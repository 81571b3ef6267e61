"""Play counts by period, for querying the prior history and first-time plays of any period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, explode, lit, struct

from playweave.operators.evaluation import Holdout
from playweave.operators.joins import PAIR_KEYS
from playweave.workspace import materialize

_MIN_PERIOD = -(2**31)


@dataclass(frozen=True)
class Timeline:
    """`pairs` has one row per user and artist, with its `first_period` and per-period `counts`.

    Plays are aggregated once, so splitting them at any period only requires a filter.
    """

    pairs: DataFrame

    @classmethod
    def of(cls, undated: DataFrame, dated: DataFrame) -> "Timeline":
        """Build from `dated` plays with an integer `period`, placing `undated` plays first."""
        counts = (
            dated.unionByName(undated.withColumn("period", lit(_MIN_PERIOD)))
            .groupBy(*PAIR_KEYS, "period")
            .agg(F.sum("play_count").alias("play_count"))
        )
        pairs = counts.groupBy(PAIR_KEYS).agg(
            F.min("period").alias("first_period"),
            collect_list(struct("period", "play_count")).alias("counts"),
        )
        return cls(materialize(pairs))

    def periods(self) -> list[int]:
        """Return the periods that have plays, in ascending order."""
        rows = self.pairs.select(explode("counts.period")).distinct().collect()
        return sorted(period for (period,) in rows if period != _MIN_PERIOD)

    def before(self, period: int) -> DataFrame:
        """Return the total `play_count` for each user-artist pair before `period`."""
        prior_counts = F.filter("counts", lambda entry: entry["period"] < period)[
            "play_count"
        ]
        total = aggregate(
            prior_counts, lit(0).cast("long"), lambda acc, count: acc + count
        )
        prior_pairs = self.pairs.filter(col("first_period") < period)
        return prior_pairs.select(*PAIR_KEYS, total.alias("play_count"))

    def discoveries(self, period: int, catalog: DataFrame) -> Holdout:
        """Build a holdout of the pairs first played in `period`, with earlier pairs as history."""
        new_pairs = self.pairs.filter(col("first_period") == period).select(PAIR_KEYS)
        users = materialize(new_pairs.groupBy("user_id").agg(F.count("*").alias("x")))
        return Holdout(
            users, new_pairs, self.before(period).select(PAIR_KEYS), new_pairs, catalog
        )
