"""Candidate generation for the similarity join: plans which incidence matrix rows to multiply.

Rows are grouped into blocks of likely matches, and blocks are split into tiles of bounded size. A
plan lists each row's `doc_id` and `tile` with every `partner` tile it must be compared against.

Matching rows share at least one prefix column. Their overlap cannot exceed the entries either has
left from the first shared column onward, which bounds the size of any match at that column. Pruning
by these bounds loses no matches and avoids generating candidate pairs from boilerplate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    size,
    xxhash64,
)

from playweave.functions.numbers import explode_salts, hash_salt, num_salt_buckets
from playweave.llm.incidence import LEVEL_SHIFT, JoinSettings
from playweave.operators.joins import lookup_join
from playweave.workspace import materialize

# Integer weights keep sums deterministic across task retries.
TILE_WEIGHT = 1 << 20

# Minimum weight for a known connected component to get its own block.
_MIN_GROUP_WEIGHT = TILE_WEIGHT // 10


def find_shared_prefixes(
    incidence_rows: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the shared prefix entries that could yield a match within the size bounds.

    Each entry has its row's `doc_id`, `size` and `weight`, the maximum size of a match (`reach`),
    and its `column`. `crowd` is the total weight of that column's rows. `pivot` and `standing` are
    the id and score of the row among them most likely to be the original document.
    """
    n_shared = size("columns")
    min_percent = settings.min_percent
    tile_fraction = greatest(
        n_shared / settings.tile_entries, lit(1 / settings.tile_rows)
    )
    # Likely originals have few unique columns and no rare ones. Break ties by hash.
    pivot_score = (
        shiftleft(floor(1000 * n_shared / col("size")), 52)
        + shiftleft(shiftright(col("columns")[0], LEVEL_SHIFT), 40)
        + hash_salt(1 << 40, "doc_id")
    )
    prefixes = incidence_rows.select(
        "doc_id",
        "size",
        n_shared.alias("n_shared"),
        pivot_score.alias("own_standing"),
        ceil(TILE_WEIGHT * tile_fraction).alias("weight"),
        posexplode(F.slice("columns", 1, col("n_prefix").cast("int"))).alias(
            "place", "column"
        ),
    ).withColumn(
        "reach",
        expr(f"(n_shared - place) * {100 + min_percent}L div {min_percent} - size"),
    )
    column_stats = prefixes.groupBy("column").agg(
        *_size_bound_aggregates(),
        F.sum("weight").alias("crowd"),
        F.max("own_standing").alias("standing"),
        max_by("doc_id", "own_standing").alias("pivot"),
    )
    return materialize(
        _filter_by_size_bounds(
            lookup_join(prefixes, column_stats.filter("n > 1"), "column")
        ).select(
            "doc_id", "size", "weight", "reach", "column", "crowd", "pivot", "standing"
        )
    )


def plan_pivot_comparisons(hot_prefixes: DataFrame) -> DataFrame:
    """Plan comparisons of each row with its columns' pivots and one tile of rows per pivot.

    This connects most of a large near-duplicate cluster at a cost linear in its size.
    """
    members = materialize(
        hot_prefixes.selectExpr("doc_id", "weight", "pivot AS bloc").distinct()
    )
    with_pivots = _assign_tiles(members).selectExpr(
        "explode(array(doc_id, bloc)) AS doc_id", "tile", "tile AS partner"
    )
    return with_pivots.distinct()


def plan_tile_products(
    prefixes: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """Plan tile products so that each candidate pair is compared exactly once.

    If `components` gives the `component` of some nodes, pairs within a large component are skipped.
    """
    members = prefixes.groupBy("doc_id", "weight").agg(F.max("standing").alias("bloc"))
    if components is not None:
        labelled = materialize(
            members.join(components.toDF("doc_id", "group"), "doc_id", "left")
        )
        component_weights = (
            labelled.dropna()
            .groupBy("group")
            .agg(F.sum("weight").alias("group_weight"))
        )
        # Negative block ids mark connected components. Materialized unique ids cannot collide.
        large_components = component_weights.filter(
            col("group_weight") >= _MIN_GROUP_WEIGHT
        )
        component_blocks = materialize(
            large_components.withColumn("number", -1 - monotonically_increasing_id())
        )
        members = lookup_join(labelled, component_blocks, "group", "left").selectExpr(
            "doc_id", "weight", "coalesce(number, bloc) AS bloc"
        )
    tiles = _assign_tiles(materialize(members))
    tiled_prefixes = materialize(
        prefixes.select("doc_id", "size", "reach", "column").join(tiles, "doc_id")
    )

    block_stats = tiled_prefixes.groupBy(
        "column", col("bloc").alias("other"), "n_tiles"
    ).agg(*_size_bound_aggregates())
    return (
        _filter_by_size_bounds(
            lookup_join(tiled_prefixes.drop("n_tiles"), block_stats, "column")
        )
        .filter("other != bloc OR (bloc >= 0 AND n > 1)")
        .select("doc_id", "tile", "other", "n_tiles")
        .distinct()
        .withColumn("part", explode_salts(col("n_tiles")))
        .select("doc_id", "tile", xxhash64("other", "part").alias("partner"))
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    tile_counts = members.groupBy("bloc").agg(
        num_salt_buckets(F.sum("weight"), TILE_WEIGHT).alias("n_tiles")
    )
    tile = xxhash64("bloc", hash_salt(col("n_tiles"), "doc_id")).alias("tile")
    return lookup_join(members, tile_counts, "bloc").select(
        "doc_id", "bloc", "n_tiles", tile
    )


def _size_bound_aggregates() -> list[Column]:
    return [
        *map(expr, ("min(size) AS smallest", "max(reach) AS widest", "count(*) AS n"))
    ]


def _filter_by_size_bounds(entries: DataFrame) -> DataFrame:
    return entries.filter("smallest <= reach AND size <= widest")
