import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from playweave.functions.numbers import floor_div
from playweave.operators.joins import (
    lookup_join,
    salted_lookup_join,
    salted_many_to_many_join,
)
from playweave.operators.ranking import (
    top_n_per_group,
    with_positions,
    with_running_totals,
)
from tests.support import get_executed_plan, rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_floor_div_rounds_toward_negative_infinity(spark):
    cases = [(11, 3), (-1, 2), (-4, 2), (0, 5), (2**63 - 1, 7), (-(2**63), 3)]
    df = spark.createDataFrame(cases, "a BIGINT, b BIGINT")
    for a, b, quotient in df.select("a", "b", floor_div(col("a"), col("b"))).collect():
        assert quotient == a // b


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_totals_accumulate_across_range_partitions(spark, group):
    rng = random.Random(1)
    data = [(rng.choice([5, 5, 5, 1, 9]), i, rng.randint(-3, 9)) for i in range(600)]
    df = spark.createDataFrame(data, "key INT, step INT, amount BIGINT")
    with settings(spark, {**NO_COALESCING, "spark.sql.shuffle.partitions": "11"}):
        totals = with_running_totals(df, group, ["step"], total=col("amount"))
        actual = dict(totals.select("step", "total").collect())
    for key in (1, 5, 9):
        group_rows = [row for row in data if not group or row[0] == key]
        assert [actual[row[1]] for row in group_rows] == list(
            accumulate(row[2] for row in group_rows)
        )


def test_with_positions_distributes_large_group_across_partitions(spark):
    df = spark.range(4000).withColumn("key", lit(1))
    with settings(spark, {**NO_COALESCING, "spark.sql.shuffle.partitions": "16"}):
        ranked = with_positions(df, ["key"], [desc("id")])
        assert ranked.filter("position != 3999 - id").isEmpty()
        assert largest_partition_share(ranked.filter("position >= 0")) < 0.3


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group(spark, n):
    df = spark.range(2002).withColumn("key", col("id") >= 2000)
    top_n = top_n_per_group(df, ["key"], [desc("id")], n)
    expected = [(1999 - i, False, i) for i in range(n)] + [
        (2001, True, 0),
        (2000, True, 1),
    ]
    assert rows(top_n) == sorted(expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert ", 3, Partial" in get_executed_plan(top_n_per_group(df, ["key"], ["id"], 3))


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(spark, key_type):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).cast(key_type)
    facts = spark.range(30_000, numPartitions=8).withColumn("key", key)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, {**NO_BROADCAST, **small_partition_conf}):
        joined = lookup_join(facts, facts.groupBy("key").count(), "key", "left")
        plan = get_executed_plan(
            joined.groupBy("key").agg(F.sum(col("id") * col("count")))
        )
    assert "SortMergeJoin(skew=true)" in plan


def test_lookup_join_leaves_null_keys_unmatched(spark):
    facts = spark.createDataFrame([(None,), (0,), (-1,)], "key BIGINT")
    lookup = spark.createDataFrame([(0, "zero")], "key BIGINT, name STRING")
    assert dict(lookup_join(facts, lookup, "key", "left").collect()) == {
        None: None,
        0: "zero",
        -1: None,
    }


def test_salted_lookup_join_distributes_hot_key_across_shuffle_partitions(spark):
    facts = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    with settings(
        spark, {**NO_BROADCAST, **NO_COALESCING, "spark.sql.shuffle.partitions": "48"}
    ):
        joined = salted_lookup_join(facts, lookup, "key", facts)
        assert rows(joined) == rows(
            facts.join(lookup, "key", "left").select(joined.columns)
        )
        key_partitions = joined.select("key", spark_partition_id(), "value").collect()
    assert (
        len({partition_id for key, partition_id, _ in key_partitions if key == 0}) > 24
    )


def test_salted_many_to_many_join_matches_inner_join_and_distributes_hot_key(spark):
    left = spark.range(120).selectExpr("if(id < 100, 0, id) AS key", "id AS a")
    right = spark.range(110).selectExpr("if(id < 90, 0, id) AS key", "id AS b")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = salted_many_to_many_join(left, right, "key", part_size=10)
        assert rows(joined) == rows(left.join(right, "key"))
        assert largest_partition_share(joined) < 0.25
