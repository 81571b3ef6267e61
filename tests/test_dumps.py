"""Test parsing, ingestion and export of text dumps. All malformed lines are synthetic."""

import gzip

import pytest

from playweave.plans.listening.users import top_listeners_report
from playweave.plans.loading import ingest
from playweave.plans.loading.export import reduce_to_top_listeners
from playweave.sources.dumps import (
    ALIAS_LAYOUT,
    ARTIST_LAYOUT,
    PLAY_LAYOUT,
    RejectedLineError,
    parse_lines,
    read_lines,
)
from tests.support import add_line_numbers, rows, settings, read_text_lines

PARSE_CASES = {
    ARTIST_LAYOUT: {
        "1\tBlue Harbour": (1, "Blue Harbour"),
        '2\t"Quoted"': (2, '"Quoted"'),
        "3\tLeft\tRight": (3, "Left"),
        "4\t": (4, ""),
        "5\t Søren Ünal": (5, " Søren Ünal"),
        "6": "short",
        "": "blank",
    },
    ALIAS_LAYOUT: {
        "11\t10": (11, 10),
        " +7 \t007": (7, 7),
        "\t10": "bad_number",
        "11 10": "short",
    },
    PLAY_LAYOUT: {
        "\t1  10\t3 ": (1, 10, 3),
        "1 10 -3 extra": (1, 10, -3),
        "1 10 1.5": "bad_number",
        "1 10 9223372036854775808": "bad_number",
        " \t": "blank",
    },
}


@pytest.fixture
def text_dir(tmp_path):
    (tmp_path / "play_lines.txt").write_text(
        "1 11 4\nuser artist count\n1 12 3\r\n2 13 -1\n"
    )
    (tmp_path / "alias_lines.txt").write_text("11\t99\n11\t10\n13\t11\n")
    (tmp_path / "artist_lines.txt").write_text("10\tTen\n\n11\tEleven")
    return tmp_path


@pytest.mark.parametrize("layout", PARSE_CASES, ids=lambda layout: layout.name)
def test_parse_lines_returns_typed_fields_or_rejection_reason(spark, layout):
    lines_df = spark.createDataFrame(
        [(line,) for line in PARSE_CASES[layout]], "line STRING"
    )
    actual = {
        row.line: (
            tuple(row[name] for name in layout.fields)
            if row.is_accepted
            else row.verdict
        )
        for row in parse_lines(lines_df, layout).collect()
    }
    assert actual == PARSE_CASES[layout]


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(900)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[100:200]).encode())
    )
    (tmp_path / "c.txt").write_text("\n".join(lines[200:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert rows(read_lines(spark, str(tmp_path))) == add_line_numbers(lines)


def test_ingest_applies_latest_alias_and_quarantines_malformed_lines(
    spark, text_dir, out
):
    plays_df = ingest.ingest_canonical_plays(spark, str(text_dir), out)
    assert rows(plays_df) == [(1, 1, 11, 10, 4), (3, 1, 12, 12, 3), (4, 2, 13, 11, -1)]
    quarantined_df = spark.read.parquet(f"{out}/quarantine/play_lines")
    assert rows(quarantined_df) == [(2, "user artist count", "bad_number")]


def test_strict_mode_raises_on_first_rejected_line(spark, text_dir, out):
    with pytest.raises(
        RejectedLineError, match=r"line 2 \(bad_number\): 'user artist count'"
    ):
        ingest.ingest_canonical_plays(spark, str(text_dir), out, strict=True)
    assert ingest.ingest_aliases(spark, str(text_dir), out, strict=True).count() == 3


def test_ingest_accepts_custom_dump_paths(spark, text_dir, out):
    (text_dir / "corrections.tsv").write_text("12\t77\n")
    custom_paths = {"alias_lines": str(text_dir / "corrections.tsv")}
    plays_df = ingest.ingest_canonical_plays(
        spark, str(text_dir), out, dump_paths=custom_paths
    )
    assert [row[3] for row in rows(plays_df)] == [11, 77, 13]


def test_rerun_overwrites_table_and_quarantine(spark, text_dir, out):
    ingest.ingest_artists(spark, str(text_dir), out)
    (text_dir / "artist_lines.txt").write_text("12\tTwelve\n")
    ingest.ingest_artists(spark, str(text_dir), out)
    assert rows(spark.read.parquet(f"{out}/artists.parquet")) == [(1, 12, "Twelve")]
    assert spark.read.parquet(f"{out}/quarantine/artist_lines").isEmpty()


def test_ingest_does_not_overwrite_externally_written_table(spark, make_data):
    data_dir = make_data(artists=[(1, 10, "Ten")], artist_lines=[(1, "11\tEleven")])
    with pytest.raises(FileExistsError):
        ingest.ingest_artists(spark, data_dir, output_dir=data_dir)
    assert rows(spark.read.parquet(f"{data_dir}/artists.parquet")) == [(1, 10, "Ten")]


def test_validation_writes_rejected_lines(spark, text_dir, out):
    ingest.validate_dump_files(spark, str(text_dir), out)
    assert set(spark.read.parquet(f"{out}/rejected_lines.parquet").collect()) == {
        ("play_lines", "bad_number", 2, "user artist count"),
        ("artist_lines", "blank", 2, ""),
    }


def test_ingest_output_is_usable_as_data_dir(spark, text_dir, out):
    ingest.ingest_plays(spark, str(text_dir), out)
    top_listeners_report(spark, out, out)
    assert read_text_lines(f"{out}/top_listeners.txt") == [
        "User 1 has a total play count of 7 and a mean play count of 3.",
        "User 2 has a total play count of -1 and a mean play count of -1.",
    ]


def test_export_includes_referenced_records_and_can_be_reingested(
    spark, make_data, out
):
    data_dir = make_data(
        plays=[(1, 11, 9), (1, 11, 9), (1, 12, 1), (2, 13, 5)],
        artist_aliases=add_line_numbers([(11, 99), (11, 10), (13, 10)]),
        artists=add_line_numbers([(10, 'A\t"B"\nC'), (11, None), (13, "Left out")]),
    )
    reduce_to_top_listeners(spark, data_dir, out)
    reduce_to_top_listeners(spark, data_dir, out, n_users=1)
    assert sorted(read_text_lines(f"{out}/play_lines.txt")) == [
        "1 11 9",
        "1 11 9",
        "1 12 1",
    ]
    assert read_text_lines(f"{out}/alias_lines.txt") == ["11\t10"]
    assert sorted(read_text_lines(f"{out}/artist_lines.txt")) == ['10\tA "B" C', "11\t"]
    reloaded_df = ingest.ingest_canonical_plays(spark, out, strict=True).drop("line_no")
    assert rows(reloaded_df) == [(1, 11, 10, 9), (1, 11, 10, 9), (1, 12, 12, 1)]
