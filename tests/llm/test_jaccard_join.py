from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playweave.llm import incidence, jaccard_join
from playweave.llm.incidence import JoinSettings, build_incidence_matrix
from playweave.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from playweave.llm.ragged import Ragged
from playweave.llm.words import shingle_sets
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    lower_ascii,
    mixed_texts,
    make_prose,
    deterministic_settings,
    split_on_whitespace,
)

SMALL_BLOCK_SETTINGS = {"block_entries": 4000, "tile_rows": 7, "hot_documents": 1}


def extract_shingles(text, width=5):
    words = split_on_whitespace(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, settings):
    shingles = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            shingles[doc_id] |= extract_shingles(
                lower_ascii(text), settings.shingle_words
            )
    return {
        (a, b): len(shingles[a] & shingles[b])
        / (len(shingles[a]) + len(shingles[b] - shingles[a]))
        for a, b in combinations(sorted(shingles), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= settings.min_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    }


def brute_force_clusters(rows, settings=JoinSettings()):
    edges = brute_force_similar_pairs(rows, settings)
    component = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in edges:
        low, high = sorted((component[a], component[b]))
        component = {
            key: low if label == high else label for key, label in component.items()
        }
    degrees = Counter(node for edge in edges for node in edge)
    sizes = [
        len(extract_shingles(lower_ascii(text), settings.shingle_words))
        for _, text in rows
    ]
    return Counter(
        (key, n, component[key], degrees[key]) for (key, _), n in zip(rows, sizes)
    )


def make_near_duplicates(seed, n):
    """Generate `n` rows of new texts and edits of earlier ones. Many share a long suffix."""
    rng = Random(seed)
    boilerplate = make_prose("passage", 70)
    texts = []
    for i in range(n):
        if not texts or rng.random() < 0.15:
            texts.append(
                f"{make_prose(i, rng.randint(1, 90))} {boilerplate * (rng.random() < 0.5)}"
            )
            continue
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 3)] = [f"edit{rng.randrange(3)}"]
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(-500, 500), n), texts))


@deterministic_settings
@given(st.lists(mixed_texts, max_size=6), st.integers(1, 5))
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts, width):
    hashed = [
        set(row)
        for row in shingle_sets(Ragged.of_texts(pa.array(texts, "string")), width)
    ]
    exact = [extract_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


@pytest.mark.parametrize(
    ("rows", "settings"),
    [
        (
            EDGE_CASE_ROWS + [(102, make_prose(1, 60).upper()), (103, "again " * 9)],
            JoinSettings(),
        ),
        (make_near_duplicates(1, 300), JoinSettings(**SMALL_BLOCK_SETTINGS)),
    ],
    ids=["odd", "tiny blocks"],
)
def test_groups_and_link_counts_match_brute_force(make_documents, rows, settings):
    actual = find_near_duplicate_groups(
        make_documents(rows), settings, count_links=True
    )
    assert Counter(actual.drop("text_hash").collect()) == brute_force_clusters(
        rows, settings
    )


@pytest.mark.parametrize(
    ("rows", "settings"),
    [
        ([], JoinSettings()),
        (make_near_duplicates(1, 300), JoinSettings(**SMALL_BLOCK_SETTINGS)),
        (make_near_duplicates(2, 150), JoinSettings(2, 50, **SMALL_BLOCK_SETTINGS)),
    ],
    ids=["empty", "tiny blocks", "word pairs"],
)
def test_groups_match_brute_force_with_preclustering(make_documents, rows, settings):
    actual = find_near_duplicate_groups(make_documents(rows), settings).drop(
        "text_hash"
    )
    expected = [row[:3] for row in brute_force_clusters(rows, settings)]
    assert sorted(actual.collect()) == sorted(expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    make_documents, monkeypatch
):
    plan_sizes = []
    original_multiply = jaccard_join._multiply

    def multiply_spy(rows, plan, *args):
        plan_sizes.append(plan.count())
        return original_multiply(rows, plan, *args)

    monkeypatch.setattr(jaccard_join, "_multiply", multiply_spy)
    words = make_prose(1, 120).split()
    rows = [
        (i, " ".join([*words[: i % 120], f"edit{i}", *words[i % 120 :]]))
        for i in range(3000)
    ]
    actual = find_near_duplicate_groups(
        make_documents(rows), JoinSettings(tile_rows=50)
    ).collect()
    assert {row.component_id for row in actual} == {0}
    assert sum(plan_sizes) < 2 * len(rows)


def test_hot_id_rows_are_deduplicated_before_building_matrix(
    make_documents, monkeypatch
):
    row_counts = []
    original_fold = incidence._fold_hot_ids

    def fold_spy(*args):
        deduped_dfs = original_fold(*args)
        row_counts.extend(df.count() for df in deduped_dfs)
        return deduped_dfs

    monkeypatch.setattr(incidence, "_fold_hot_ids", fold_spy)
    text = make_prose(1, 100)
    settings = JoinSettings(block_entries=4000)
    rows = [(7, text)] * 500 + [
        (7, f"{text} too"),
        (3, f"{text} more"),
        (None, text),
        (9, None),
    ]
    actual = find_near_duplicate_groups(
        make_documents(rows), settings, count_links=True
    )
    assert Counter(actual.drop("text_hash").collect()) == brute_force_clusters(
        rows, settings
    )
    assert row_counts == [5, 5]


def test_pairs_and_membership_cover_all_matches_at_or_above_threshold(make_documents):
    words = make_prose(5, 104).split()
    rows = make_near_duplicates(3, 80) + [
        (1000 + n, " ".join(words[:n])) for n in (83, 84, 104)
    ]
    pairs, members = (df.collect() for df in find_similar_pairs(make_documents(rows)))
    representatives = {row.representative for row in members}
    expected = brute_force_similar_pairs(rows, JoinSettings())
    assert expected[1084, 1104] == 0.8 and (1083, 1104) not in expected
    assert sorted(pairs) == [
        (*ids, score) for ids, score in expected.items() if set(ids) <= representatives
    ]
    assert all(
        expected.get((rep_id, doc_id), doc_id == rep_id) == 1
        for doc_id, rep_id, _ in members
    )


def test_shared_boilerplate_alone_produces_no_candidate_rows(make_documents):
    rows = [(i, f"{make_prose(i, 40)} {make_prose('passage', 70)}") for i in range(200)]
    assert build_incidence_matrix(make_documents(rows), JoinSettings()).rows.isEmpty()


def test_dedup_keeps_full_row_with_smallest_id_per_group(make_documents):
    text = make_prose(1, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, ""),
        (5, ""),
        (None, text),
    ]
    documents = make_documents(rows)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert Counter(deduped_df.collect()) == Counter(
        {r for r in documents.collect() if r.doc_id != 3}
    )
