"""Exact Jaccard self-join of documents on word shingles, as a blocked sparse matrix product.

Pairwise overlaps are the product of the incidence matrix and its transpose. `incidence` builds the
matrix, and `tiling` partitions its rows into tiles and prunes pairs using size bounds. Each
remaining tile product is reduced within its task to a spanning forest of its links (matching
pairs), so the full set of pairs in a near-duplicate group is never written out.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from playweave.llm.corpus import select_representative_rows, text_hash
from playweave.llm.incidence import JoinSettings, build_incidence_matrix
from playweave.llm.ragged import Ragged
from playweave.llm.tiling import (
    TILE_WEIGHT,
    plan_pivot_comparisons,
    plan_tile_products,
    find_shared_prefixes,
)
from playweave.operators.graphs import connected_components
from playweave.operators.joins import lookup_join
from playweave.session import get_shuffle_partitions
from playweave.workspace import materialize, release

_FOREST_SCHEMA = "one BIGINT, other BIGINT, n_links BIGINT"

# Columns are multiplied in dense chunks of this many cells.
_MAX_CELLS_PER_CHUNK = 1 << 21


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `text_hash` for every input row.

    ASCII letters are lowercased, and a text shorter than a shingle counts as one shingle. Documents
    are linked if their similarity is at or above the threshold, and `component_id` is the smallest
    id in the connected component. Null texts and texts without words match nothing. Rows with a
    null id also match nothing and get a null component. Rows that share an id each get an output
    row, but are compared as one document using the union of their shingle sets.

    Large near-duplicate groups are first connected through their pivots. Pairs within such a group
    are then skipped, since they cannot change the components. Setting `count_links` compares those
    pairs too and adds `n_links`: the number of directly linked documents, including duplicates.
    """
    matrix = build_incidence_matrix(documents, settings)
    prefixes = find_shared_prefixes(matrix.rows, settings)

    def compute_forest(plan: DataFrame) -> DataFrame:
        return materialize(
            _multiply(
                matrix.rows, plan, settings, _build_spanning_forest, _FOREST_SCHEMA
            )
        )

    hot_prefixes = prefixes.where(col("crowd") > TILE_WEIGHT)
    if count_links or hot_prefixes.isEmpty():
        forest = compute_forest(plan_tile_products(prefixes))
    else:
        forest = compute_forest(plan_pivot_comparisons(hot_prefixes))
        forest = forest.union(
            compute_forest(plan_tile_products(prefixes, connected_components(forest)))
        )
    release(matrix.rows, prefixes)

    components = connected_components(forest).withColumnRenamed(
        "node", "representative"
    )
    columns = [
        expr("coalesce(component, representative, doc_id) AS component_id"),
        "text_hash",
    ]
    if count_links:
        link_counts = forest.groupBy("one").sum("n_links").toDF("representative", "n")
        components = components.join(link_counts, "representative")
        columns.append(expr("coalesce(n_copies - 1, 0) + coalesce(n, 0) AS n_links"))
    members = lookup_join(matrix.members, components, "representative", "left")
    return lookup_join(matrix.sets, members, "doc_id", "left").select(
        "doc_id", "n_shingles", *columns
    )


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs of distinct shingle sets, and the set membership table.

    Matching follows `find_near_duplicate_groups`. Each pair has `doc_id`, a greater `other_id` and
    their `similarity`, where each id represents all documents with the same set. The membership
    table has `doc_id`, `representative` and `n_copies`.
    """
    matrix = build_incidence_matrix(documents, settings)
    schema = "doc_id BIGINT, other_id BIGINT, similarity DOUBLE"
    plan = plan_tile_products(find_shared_prefixes(matrix.rows, settings))
    return _multiply(matrix.rows, plan, settings, _pairs, schema), matrix.members


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id are kept. Rows with the same id and text are deduplicated.
    """
    representatives = find_near_duplicate_groups(documents, settings).where(
        "doc_id <=> component_id"
    )
    return select_representative_rows(
        documents, representatives.select("doc_id", "text_hash"), text_hash()
    )


def _multiply(
    rows: DataFrame,
    plan: DataFrame,
    settings: JoinSettings,
    summarize: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Multiply each pair of tiles in `plan` and apply `summarize` to the resulting matches."""

    def multiply_tiles(cell: pa.Table) -> pa.Table:
        sizes = cell["size"].to_numpy()
        columns = Ragged.of_lists(cell["columns"])
        left, right = (
            np.flatnonzero(pc.equal(cell["tile"], cell[side]))
            for side in ("low", "high")
        )
        overlaps = _count_overlaps(columns, left, right)
        union_sizes = sizes[left, None] + sizes[right] - overlaps
        is_match = 100 * overlaps >= settings.min_percent * union_sizes
        if cell["low"][0] == cell["high"][0]:
            is_match = np.triu(is_match, 1)
        i, j = np.nonzero(is_match)
        return summarize(cell, left[i], right[j], overlaps[i, j] / union_sizes[i, j])

    tile_rows = lookup_join(plan, rows.drop("n_prefix").hint("merge"), "doc_id")
    return (
        tile_rows.withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(multiply_tiles, schema)
    )


def _count_overlaps(rows: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the columns shared by each `left` and `right` row. Only valid for distinct rows."""
    codes, _ = pd.factorize(rows.values)
    is_shared = np.bincount(codes) > 1
    entries = np.flatnonzero(is_shared[codes])
    entries = entries[codes[entries].argsort()]
    row_indices = rows.owners[entries]
    column_indices = (np.cumsum(is_shared) - 1)[codes[entries]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_shared.sum())
    chunk_width = max(1, _MAX_CELLS_PER_CHUNK // len(rows))
    for start in range(0, n_columns, chunk_width):
        chunk_slice = slice(*column_indices.searchsorted([start, start + chunk_width]))
        chunk = np.zeros((len(rows), min(chunk_width, n_columns - start)), np.float32)
        chunk[row_indices[chunk_slice], column_indices[chunk_slice] - start] = 1
        overlaps += (chunk[left] @ chunk[right].T).astype(np.int64)
    return overlaps


def _build_spanning_forest(
    cell: pa.Table, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked row's id (`one`), root id (`other`) and link count within a tile pair."""
    doc_ids = cell["doc_id"].to_numpy()
    n_copies = cell["n_copies"].to_numpy()
    n_links = np.zeros(len(cell), np.int64)
    np.add.at(n_links, one, n_copies[other])
    np.add.at(n_links, other, n_copies[one])

    roots = np.arange(len(cell))
    while len(one):
        first_is_smaller = doc_ids[one] < doc_ids[other]
        roots[np.where(first_is_smaller, other, one)] = np.where(
            first_is_smaller, one, other
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
        one, other = roots[one], roots[other]
        one, other = one[one != other], other[one != other]
    forest = pa.table({"one": doc_ids, "other": doc_ids[roots], "n_links": n_links})
    return forest.filter(n_links > 0)


def _pairs(
    cell: pa.Table, one: np.ndarray, other: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    min_ids, max_ids = np.sort(
        cell["doc_id"].to_numpy()[np.stack([one, other])], axis=0
    )
    return pa.table({"doc_id": min_ids, "other_id": max_ids, "similarity": similarity})
