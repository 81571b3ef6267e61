"""Score pairs at scale by joining vectors once per block of pairs instead of once per pair."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playweave.functions.vectors import flatten_lists
from playweave.operators.factor_model import FactorModel
from playweave.operators.joins import PAIR_KEYS, lookup_join
from playweave.operators.pair_blocks import PairBlocks

_PAIRS_PER_BATCH = 8192


def score_blocks(model: FactorModel, blocks: PairBlocks, *columns: str) -> DataFrame:
    """Return each pair's `columns`, `score` and sum of squared vector norms (`squared_lengths`).

    Scores are bit-identical to those of `score_pairs`. Pairs with a missing vector are dropped.
    """
    rank = model.rank
    users, artists = (
        lookup_join(blocks.members(key), factors, key).select(
            "block", lit(side).alias("side"), col(key).alias("id"), "features"
        )
        for side, (key, factors) in enumerate(
            zip(PAIR_KEYS, (model.users, model.artists))
        )
    )

    def score_block(pairs: pa.Table, factors: pa.Table) -> pa.Table:
        vectors = flatten_lists(factors["features"])[0].reshape(len(factors), rank)
        squared_norms = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        side_rows = [
            np.flatnonzero(factors["side"].to_numpy() == side)
            for side in range(len(PAIR_KEYS))
        ]
        side_ids = [pd.Index(factors["id"].to_numpy()[rows]) for rows in side_rows]
        results = []
        for batch in pairs.to_batches(_PAIRS_PER_BATCH):
            positions = [
                ids.get_indexer(batch[key].to_numpy())
                for ids, key in zip(side_ids, PAIR_KEYS)
            ]
            has_vectors = np.minimum(*positions) >= 0
            x, y = (rows[pos[has_vectors]] for rows, pos in zip(side_rows, positions))
            products = vectors.take(x, axis=0).astype(np.float64) * vectors.take(
                y, axis=0
            )
            results.append(
                batch.filter(has_vectors)
                .select(columns)
                .append_column("score", pa.array(sum(products.T)))
                .append_column(
                    "squared_lengths", pa.array(squared_norms[x] + squared_norms[y])
                )
            )
        return pa.Table.from_batches(results)

    schema = f"{blocks.rows.select(*columns).schema.toDDL()}, score DOUBLE, squared_lengths DOUBLE"
    return blocks.apply(score_block, users.union(artists), schema)
