import math
from collections import Counter

import pytest

from playweave.operators.splits import assign_splits
from playweave.plans.listening.splitting import (
    random_split_plays,
    split_plays,
    split_report,
)
from tests.support import query, rows, settings


def test_output_is_partitioned_by_split_and_overwritten_on_rerun(
    spark, awkward_dir, out
):
    initial_rows = rows(split_plays(spark, awkward_dir, out))
    test_split = spark.read.parquet(f"{out}/splits.parquet/split=test")
    assert rows(test_split) == [row[:3] for row in initial_rows if row[3] == "test"]
    assert rows(split_plays(spark, awkward_dir, out, seed=14)) != initial_rows
    all_train = rows(split_plays(spark, awkward_dir, out, weights=(1, 0, 0)))
    assert all_train == [(*row[:3], "train") for row in initial_rows]


def test_split_weights_are_normalized(spark):
    plays = spark.range(3000).selectExpr("id AS user_id", "id AS artist_id")
    assert rows(assign_splits(plays, (0.1, 0.2, 0.7))) == rows(
        assign_splits(plays, (10, 20, 70))
    )
    with pytest.raises(ValueError):
        assign_splits(plays, (1, -1, 1))


def test_random_split_preserves_rows_and_is_deterministic_across_join_strategies(
    spark, sample_dir
):
    split_rows = rows(random_split_plays(spark, sample_dir))
    assert [row[:3] for row in split_rows] == query(
        sample_dir, "SELECT * FROM canonical_plays"
    )
    sizes = Counter(row[3] for row in split_rows)
    n = len(split_rows)
    for split, fraction in {"train": 0.4, "validation": 0.4, "test": 0.2}.items():
        assert abs(sizes[split] - n * fraction) < 5 * math.sqrt(
            n * fraction * (1 - fraction)
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(random_split_plays(spark, sample_dir)) == split_rows


def test_empty_splits_are_reported(spark, empty_dir):
    assert set(split_report(spark, empty_dir).collect()) == {
        (split, 0, "[]") for split in ("train", "validation", "test")
    }
