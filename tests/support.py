"""Helpers for writing test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from playweave.plain_sql import prepend_ctes
from playweave.sources import files
from playweave.sources.schemas import TABLE_SCHEMAS

PLAYS_SCHEMA = TABLE_SCHEMAS["plays"]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def write_file(path, table_name, table_rows):
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in table_rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **tables):
    for name in TABLE_SCHEMAS:
        write_file(
            data_dir / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def add_line_numbers(entries):
    """Prepend a 1-based line number to each row or line."""
    return [
        (i, *(e if isinstance(e, tuple) else (e,))) for i, e in enumerate(entries, 1)
    ]


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        return connection.sql(statement).to_arrow_table()


def query(data_dir, sql):
    """Run a DuckDB query with the library's CTEs available and return its sorted rows."""
    return rows(run_sql(data_dir, prepend_ctes(sql)))


def rows(table):
    """Collect a DataFrame or Arrow table as sorted tuples, excluding floats from the sort key."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: [
            repr(v).rjust(24) for v in row if not isinstance(v, float | None)
        ],
    )


def assert_same_rows(actual, expected):
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def read_text_lines(directory):
    parts = sorted(Path(directory).glob("part-*"))
    return [
        line
        for part in parts
        for line in part.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def collect_vectors_by_id(df):
    return {key: np.array(features, dtype=float) for key, features in df.collect()}


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(monkeypatch, should_stop):
    """Raise `Stopped` instead of writing a manifest when `should_stop(path, content)` is true."""
    create_json = files.create_json

    def create_json_or_raise(spark, path, content):
        if should_stop(path, content):
            raise Stopped(f"Stopped before {path}")
        create_json(spark, path, content)

    with monkeypatch.context() as patch:
        patch.setattr(files, "create_json", create_json_or_raise)
        yield
