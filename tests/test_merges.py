import pytest

from playweave.plans.loading import merges
from playweave.sources import files
from playweave.sources.versions import VersionedFolder
from tests.support import Stopped, add_line_numbers, rows, stop_before_publishing

COUNT_COLUMNS = ["user_id", "artist_id", "play_count"]


def stored(spark, root, table, columns):
    return rows(VersionedFolder(spark, root).read(table).select(columns))


def interrupt_merge(monkeypatch, job, *args):
    with stop_before_publishing(monkeypatch, lambda path, _: "v000001" in path):
        with pytest.raises(Stopped):
            job(*args)


def test_versions_are_sequential_and_immutable(spark, out):
    folder = VersionedFolder(spark, out)
    with pytest.raises(FileNotFoundError):
        folder.manifest()
    assert [folder.publish({}, number=version) for version in range(11)] == list(
        range(11)
    )
    assert (folder.manifest(), folder.manifest(4)) == ({"number": 10}, {"number": 4})
    with pytest.raises(FileExistsError):
        files.create_json(spark, f"{folder.path(4)}/_manifest.json", {})


def test_play_dump_upsert_is_atomic(spark, make_data, out, monkeypatch):
    # The last line is deliberately malformed so that it is rejected.
    dump = add_line_numbers(["1 10 3", "2 10 1", "?"])
    data_dir = make_data(plays=[(1, 10, 4), (1, 11, 2)], play_lines=dump)
    interrupt_merge(monkeypatch, merges.upsert_play_dump, spark, data_dir, out)
    assert stored(spark, f"{out}/play_table", "plays", COUNT_COLUMNS) == [
        (1, 10, 4),
        (1, 11, 2),
    ]
    for expected_kinds in ({"updated", "kept", "inserted"}, {"unchanged", "kept"}):
        merged_df = merges.upsert_play_dump(spark, data_dir, out)
        assert {row.change_kind for row in merged_df.collect()} == expected_kinds
        actual = stored(spark, f"{out}/play_table", "plays", COUNT_COLUMNS)
        assert actual == [(1, 10, 3), (1, 11, 2), (2, 10, 1)]
    assert rows(spark.read.parquet(f"{out}/quarantine/play_lines")) == [
        (3, "?", "short")
    ]


def test_catalog_upserts_are_cumulative(spark, make_data, out):
    artists = add_line_numbers([(10, "Ten"), (11, None)])
    for lines in (["11\tEleven"], ["12\tTwelve", "10\t"], ["12\tTwelve", "10\t"]):
        data_dir = make_data(artists=artists, artist_lines=add_line_numbers(lines))
        merges.upsert_artist_catalog(spark, data_dir, out)
    names = stored(spark, f"{out}/catalog", "artists", ["artist_id", "artist_name"])
    assert names == [(10, ""), (11, "Eleven"), (12, "Twelve")]


def test_applying_new_aliases_matches_full_reload(spark, make_data, out, monkeypatch):
    data_dir = make_data(
        plays=[(1, 11, 1), (1, 12, 2), (1, 13, 3), (1, 10, 4)],
        artist_aliases=add_line_numbers([(11, 10), (12, 10), (13, 10)]),
        alias_lines=add_line_numbers(["11\t20", "12\t12", "10\t30"]),
    )
    interrupt_merge(monkeypatch, merges.apply_new_aliases, spark, data_dir, out)
    expected_aliases = [(10, 30), (11, 20), (12, 12), (13, 10)]
    for _ in range(2):
        remapped_df = merges.apply_new_aliases(spark, data_dir, out)
        assert rows(remapped_df) == [
            (10, 10, 30, 1, 4),
            (11, 10, 20, 1, 1),
            (12, 10, 12, 1, 2),
        ]
        root = f"{out}/aliased_plays"
        assert stored(spark, root, "aliases", ["bad_id", "good_id"]) == expected_aliases
        assert (
            stored(spark, root, "canonical_plays", ["raw_artist_id", "artist_id"])
            == expected_aliases
        )


def test_accumulate_play_counts_is_idempotent_per_period(
    spark, make_data, out, monkeypatch
):
    def make_period_data(count):
        return make_data(plays=[(1, 10, 100)], later_plays=[(1, 10, count)])

    interrupt_merge(
        monkeypatch, merges.accumulate_play_counts, spark, make_period_data(1), out
    )
    for count, period, total in [
        (1, None, 101),
        (20, None, 121),
        (1, None, 121),
        (1, "may", 122),
    ]:
        merges.accumulate_play_counts(spark, make_period_data(count), out, period)
        assert stored(spark, f"{out}/play_counts", "counters", COUNT_COLUMNS) == [
            (1, 10, total)
        ]
