"""Test model selection, serving and replacement after a newer dump."""

import pytest
from playweave.operators.recommending import recommend
from playweave.plans.inputs import ListeningData
from playweave.plans.serving.current_model import serve_chosen_model
from playweave.sources.models import ModelStore
from tests.support import add_line_numbers, rows

MERGED_TABLES = ("plays", "artists", "artist_aliases")

# User 1 later plays artist 12, which only the rank 2 model predicts.
TABLES = dict(
    plays=[(1, 10, 4), (2, 11, 1)],
    later_plays=[(1, 12, 1)],
    artists=add_line_numbers([(10, "Ten"), (11, "Eleven"), (12, "Twelve")]),
    user_factors=[(1, 1, [1.0]), (2, 1, [1.0]), (1, 2, [1.0, 0.0])],
    artist_factors=[
        (11, 1, [2.0]),
        (12, 1, [1.0]),
        (11, 2, [1.0, 0.0]),
        (12, 2, [3.0, 0.0]),
    ],
    rec_requests=[(1, 1, 0), (2, 1, 0), (3, 2, 0), (4, None, 0)],
    play_lines=add_line_numbers(["1 10 9", "3 99 2", "not a play"]),
    artist_lines=add_line_numbers(["12\tA Dozen"]),
    alias_lines=add_line_numbers(["99\t11"]),
)


def test_serving_uses_promoted_model_and_records_version(spark, make_data, out):
    data_dir = make_data(**TABLES)
    store = ModelStore(spark, f"{out}/model")

    def serve(**options):
        serve_chosen_model(spark, data_dir, out, n=1, **options)
        recommendations_df = spark.read.parquet(f"{out}/recommendations.parquet")
        return rows(
            recommendations_df.select(
                "user_id", "line", "model_rank", "model_score", "model_version"
            )
        )

    assert serve() == [(1, "Artist 0: Twelve", 2, 1.0, 0)]
    store.save(ListeningData(spark, data_dir).model(1), validation_score=0.5)
    expected_after_promotion = [
        (user, "Artist 0: Eleven", 1, 0.5, 1) for user in (1, 2)
    ]
    assert serve() == serve(model_dir=store.root) == expected_after_promotion
    assert serve(choose_again=True) == [(1, "Artist 0: Twelve", 2, 1.0, 2)]
    with pytest.raises(FileNotFoundError):
        serve(model_dir=f"{out}/elsewhere")
