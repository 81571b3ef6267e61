"""Test that streaming jobs produce the same tables regardless of batch boundaries or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from playweave.sources.versions import VersionedFolder
from playweave.streaming import charts, counters, enrichment, requests, sessions
from playweave.streaming.tables import StreamTable, build_id_filter, build_period_filter
from tests.support import query, rows, write_file

FEEDS = ("submissions", "rec_requests", "play_lines")

# Maps each job to the last table it writes in a micro-batch.
FINAL_OUTPUT_TABLES = {
    counters.stream_play_counters: "play_counters",
    counters.stream_user_totals: "user_totals",
    counters.stream_intake_health: "intake_health",
    charts.stream_daily_chart: "daily_chart",
    enrichment.stream_resolve_names: "unmatched_names",
    enrichment.stream_discoveries: "discoveries",
    sessions.stream_listening_sessions: "sessions",
    requests.stream_serve_requests: "unanswered_requests",
    requests.stream_request_conversions: "conversions",
}

# Maps each job to its quarantine table and a query for the IDs expected in it.
QUARANTINE_CASES = {
    counters.stream_play_counters: (
        "unattributed_submissions",
        "SELECT submission_id FROM feed_plays WHERE user_id IS NULL OR artist_id IS NULL",
    ),
    counters.stream_user_totals: (
        "quarantined_lines.parquet",
        "SELECT line_no FROM play_lines EXCEPT SELECT line_no FROM dumped_plays",
    ),
    enrichment.stream_resolve_names: (
        "unmatched_names",
        """SELECT submission_id FROM feed_plays LEFT JOIN keys_of_names USING (artist_name)
           ANTI JOIN keyed_artists USING (name_key) WHERE artist_id IS NULL""",
    ),
    requests.stream_serve_requests: (
        "unanswered_requests",
        """SELECT DISTINCT request_id FROM rec_requests r
           ANTI JOIN user_factors f ON f.user_id = r.user_id AND model_rank = 10""",
    ),
}


def test_late_play_merges_two_sessions(spark, make_data, tmp_path, out):
    noon = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)

    def make_play(minute, artist):
        return minute, 1, artist, None, noon + timedelta(minutes=minute), noon

    data_dir = make_data(
        submissions=[make_play(0, 10), make_play(60, 10), make_play(61, 11)]
    )
    assert sessions.stream_listening_sessions(spark, data_dir, out).count() == 2
    write_file(
        tmp_path / "data/submissions.parquet/late.parquet",
        "submissions",
        [make_play(30, None)],
    )
    merged_sessions = sessions.stream_listening_sessions(spark, data_dir, out)
    assert rows(merged_sessions) == [(1, noon, noon + timedelta(minutes=61), 4, 2)]


def test_user_totals_ingest_new_text_files(spark, tmp_path, out):
    input_dir = tmp_path / "play_lines.txt"
    input_dir.mkdir()
    assert counters.stream_user_totals(spark, str(tmp_path), out).isEmpty()
    for name, expected in [("monday", (1, -3, 2, -2)), ("tuesday", (1, -6, 4, -2))]:
        # The last line is deliberately malformed so that it is quarantined.
        (input_dir / name).write_text("1 10 -4\n1 10 1\nnot a play\n")
        assert rows(counters.stream_user_totals(spark, str(tmp_path), out)) == [
            expected
        ]
    assert spark.read.parquet(f"{out}/quarantined_lines.parquet").count() == 2


def test_polling_job_runs_until_stopped(spark, tmp_path, out):
    input_dir = tmp_path / "play_lines.txt"
    input_dir.mkdir()
    versions = VersionedFolder(spark, f"{out}/user_totals")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            counters.stream_user_totals, spark, str(tmp_path), out, poll_seconds=1
        )
        try:
            for batch_id in range(2):
                (tmp_path / "upload").write_text("1 10 5\n")
                (tmp_path / "upload").rename(input_dir / f"file-{batch_id}")
                deadline = time.monotonic() + 60
                while not versions.has(batch_id) and time.monotonic() < deadline:
                    time.sleep(0.2)
        finally:
            for active_query in spark.streams.active:
                active_query.processAllAvailable()
                active_query.stop()
    assert rows(future.result()) == [(1, 10, 2, 5)]


def test_compaction_preserves_upserts_and_deletes(spark, out):
    rng = random.Random(6)
    schema = "id BIGINT, value BIGINT"
    table = StreamTable(spark, out, schema, ("id",), fan_in=2)
    state = {}
    snapshots = []
    for batch_id in range(11):
        deleted_key, *upserted_keys = rng.sample(range(7), 4)
        snapshots.append(sorted(state.items()))
        state.pop(deleted_key, None)
        state |= dict.fromkeys(upserted_keys, batch_id)
        upserts = spark.createDataFrame(
            [(key, batch_id) for key in upserted_keys], schema
        )
        table.write(
            upserts, batch_id, removed=spark.range(deleted_key, deleted_key + 1)
        )
    assert rows(table.read()) == sorted(state.items())
    assert [rows(table.read(before=batch_id)) for batch_id in range(11)] == snapshots
    assert table.versions.manifest()["parts"] == [7, 9, 10]
    with pytest.raises(RuntimeError, match="has 11 batches"):
        table.write(upserts, 0)


def test_outlier_timestamp_does_not_cause_full_history_scan(spark):
    history = spark.range(1_000_000)

    def count_matching_rows(periods):
        return history.filter(
            build_period_filter(periods, "id", "id", margin=1)
        ).count()

    assert count_matching_rows(history.filter("id IN (5, 900000, 900003)")) == 3 + 6
    assert count_matching_rows(spark.range(0, 1_000_000, 5000)) == 1_000_000


def test_small_batch_prunes_unrelated_history_buckets(
    spark, make_data, out, monkeypatch
):
    monkeypatch.setattr("playweave.streaming.history.ROWS_PER_BUCKET", 100)
    data_dir = make_data(plays=[(user, 10, 1) for user in range(999)])
    assert enrichment.stream_discoveries(spark, data_dir, out).isEmpty()
    history_files = list(Path(out, "history_by_user_id").rglob("*.parquet"))
    unrelated_files = [
        path
        for path in history_files
        if 7 not in pq.read_table(path)["user_id"].to_pylist()
    ]
    assert (len(history_files), len(unrelated_files)) == (10, 9)
    for path in unrelated_files:
        path.write_text("damaged on purpose, so that reading it fails")

    new_submissions = [(1, 7, 10, None, 0, 0), (2, 7, 11, None, 0, 0)]
    write_file(
        Path(data_dir, "submissions.parquet", "new.parquet"),
        "submissions",
        new_submissions,
    )
    discoveries = enrichment.stream_discoveries(spark, data_dir, out)
    assert [row[:2] for row in rows(discoveries)] == [(7, 11)]


def test_id_filter_applies_only_to_small_batches(spark):
    df = spark.range(10_000)
    assert [
        df.filter(build_id_filter(spark.range(n))).count() for n in (0, 30, 5000)
    ] == [0, 30, 10_000]
