"""Incremental ALS model updates from the submissions feed."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playweave.operators.activity import SIDES, select_side, union_sides
from playweave.operators.factor_model import FactorModel
from playweave.operators.joins import PAIR_KEYS
from playweave.operators.least_squares import AlsSettings, SideSolver, feedback_cells
from playweave.operators.linear_algebra import gram_matrix
from playweave.plans.inputs import SERVING_RANK, ListeningData, ModelChoice
from playweave.streaming.counters import COUNTER_SCHEMA, count_plays
from playweave.streaming.runner import StreamJob
from playweave.streaming.tables import StreamTable, build_id_filter
from playweave.workspace import materialize

_VECTOR_SCHEMA = "side STRING, id BIGINT, version BIGINT, features ARRAY<DOUBLE>"


def stream_update_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelChoice = SERVING_RANK,
    **pace: int,
) -> DataFrame:
    """Update a model incrementally as plays arrive, publishing a `live_model` version per batch.

    Each batch recomputes the vectors of its users, then its artists, from all their plays so far;
    new ids get their first vector. A user-artist pair's submissions count as one extra play row.
    `version` records when a vector last changed, where 0 is the initial model.

    Only the first batch reads and copies the full model. Later batches read the plays for their
    own ids and the opposite-side vectors of those plays, and adjust the Gram matrices by the delta.
    """
    job = StreamJob(spark, "stream_update_model", data_dir, output_dir, **pace)
    data = ListeningData(spark, data_dir)
    model = data.model(model)
    base_vectors = model.vectors().selectExpr(
        "side", "id", "0L AS version", "CAST(features AS ARRAY<DOUBLE>)"
    )
    model_table = job.table("live_model", _VECTOR_SCHEMA, ("side", "id"), sort_by="id")
    history = {key: job.history(feedback_cells(data.plays()), key) for key in PAIR_KEYS}
    counters = {
        key: job.table(
            f"counters_by_{key}", COUNTER_SCHEMA, tuple(PAIR_KEYS), sort_by=key
        )
        for key in PAIR_KEYS
    }

    def compute_gram(vectors: DataFrame) -> np.ndarray:
        return gram_matrix(vectors, model.rank)

    def read_previous_vectors(batch_id: int, side: str, rows: DataFrame) -> DataFrame:
        ids = rows.select(col(SIDES[side]).alias("id"))
        if batch_id == 0:
            return select_side(
                base_vectors.join(ids.distinct(), "id", "left_semi"), side
            )
        return select_side(
            model_table.read(batch_id, matching=ids, where=build_id_filter(ids)), side
        )

    def update_vectors(updates: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            grams = {
                side: compute_gram(select_side(base_vectors, side)).tolist()
                for side in SIDES
            }
        else:
            grams = model_table.versions.manifest(batch_id - 1)["grams"]
        solved = {}
        for side, fixed_side in (("user", "artist"), ("artist", "user")):
            key = SIDES[side]
            affected_ids = updates.select(SIDES[side])
            counters[key].write(updates, batch_id)
            stream_cells = feedback_cells(
                counters[key].read(
                    matching=affected_ids, where=build_id_filter(affected_ids)
                )
            )
            cells = materialize(history[key].of(affected_ids).unionByName(stream_cells))
            fixed_vectors = read_previous_vectors(batch_id, fixed_side, cells)
            if fixed_side in solved:
                fixed_vectors = fixed_vectors.join(
                    solved[fixed_side], SIDES[fixed_side], "left_anti"
                )
                fixed_vectors = fixed_vectors.unionByName(
                    solved[fixed_side], allowMissingColumns=True
                )
            solver = SideSolver(cells, key)
            settings = AlsSettings(model.rank)
            solved[side] = solver.solve(
                fixed_vectors, settings, np.array(grams[fixed_side])
            )
            gram_delta = compute_gram(solved[side]) - compute_gram(
                read_previous_vectors(batch_id, side, affected_ids)
            )
            grams[side] = (grams[side] + gram_delta).tolist()

        vectors = union_sides(*solved.values()).withColumn("version", lit(batch_id + 1))
        if batch_id == 0:
            vectors = base_vectors.join(
                vectors, ["side", "id"], "left_anti"
            ).unionByName(vectors)
        model_table.write(vectors, batch_id, rank=model.rank, grams=grams)

    job.run(count_plays(job), update_vectors)
    return model_table.read() if model_table.versions.count() else base_vectors


def load_live_model(
    spark: SparkSession, output_dir: str, version: int | None = None
) -> FactorModel:
    """Load a model published by `stream_update_model`, defaulting to the latest version.

    Versions start at 1. The result can be passed as the `model` of any serving job.
    """
    table = StreamTable.open(spark, f"{output_dir}/live_model")
    vectors = table.read(version).drop("version")
    rank = table.versions.manifest()["rank"]
    return FactorModel(
        rank, select_side(vectors, "user"), select_side(vectors, "artist")
    )
