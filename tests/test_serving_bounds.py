"""Test that serving does not broadcast data that grows with the number of users."""

from datetime import datetime, timezone

from pyspark.sql import DataFrameWriter

from playweave.plans.serving.recommendations import recommend_with_fallback
from tests.support import get_executed_plan, rows


def test_recommend_with_fallback_does_not_broadcast_users(
    spark, make_data, monkeypatch
):
    requested_at = datetime(2024, 3, 4, tzinfo=timezone.utc)
    data_dir = make_data(
        rec_requests=[
            (request_id, user, requested_at)
            for request_id, user in enumerate([1, 1, 2, None])
        ],
        plays=[(1, 10, 1), (2, 20, 1), (3, 10, 1)],
        user_factors=[(1, 10, [1.0] * 10), (3, 10, [1.0] * 10)],
        artist_factors=[(10, 10, [3.0] * 10), (20, 10, [2.0] * 10)],
    )
    plans, write_parquet = [], DataFrameWriter.parquet

    def spy_write_parquet(writer, path):
        plans.append(get_executed_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    recommendations = recommend_with_fallback(spark, data_dir)
    plan_lines = "\n".join([*plans, get_executed_plan(recommendations)]).splitlines()
    user_joins = [line for line in plan_lines if "Join" in line and "user_id" in line]
    assert user_joins and not [line for line in user_joins if "Broadcast" in line]
    assert rows(recommendations) == [
        (1, 0, 20, 20.0, "model"),
        (2, 0, 10, 2.0, "popular"),
    ]
