"""Tests for the CLI and the shared directory."""

from unittest.mock import Mock

import pytest

from playweave.cli import discover_jobs, main
from playweave.sources import files
from playweave.workspace import (
    SHARED_DIR_SETTING,
    materialize,
    release,
    scratch_scope,
    shared_dir,
)
from tests.support import read_text_lines


def test_cli_lists_all_jobs(capsys):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_cli_passes_parameters_and_writes_result(spark, awkward_dir, out, monkeypatch):
    monkeypatch.setattr("playweave.cli.build_session", lambda master: spark)
    main(
        ["top_listeners_report", "--data", awkward_dir, "--output", out, "--set", "n=2"]
    )
    assert len(read_text_lines(f"{out}/top_listeners.txt")) == 2
    assert (
        spark.read.parquet(f"{out}/results/top_listeners_report.parquet").count() == 2
    )


@pytest.mark.parametrize(
    "arguments", ["nothing", "audit_plays", "audit_plays --data . --set n=1"]
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())


def test_scratch_tables_use_shared_dir_and_scope_deletes_only_its_own(spark):
    unscoped_path = materialize(spark.range(3)).inputFiles()[0]
    with scratch_scope(spark):
        scoped_path = materialize(spark.range(3)).inputFiles()[0]
    assert shared_dir(spark).removeprefix("file:") in unscoped_path
    assert files.exists(spark, unscoped_path) and not files.exists(spark, scoped_path)


def test_release_deletes_only_materialized_tables(spark):
    materialized = materialize(spark.range(3))
    path = materialized.inputFiles()[0]
    release(materialized.select("id"), spark.read.parquet(path), None)
    assert files.exists(spark, path)
    release(materialized)
    assert not files.exists(spark, path)


def test_shared_dir_raises_when_unconfigured_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        shared_dir(mock_spark)
