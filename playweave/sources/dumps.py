"""Read, parse and write the text dump formats for play counts, artist names and aliases."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from playweave.functions.numbers import parse_integer
from playweave.operators.ranking import with_running_totals
from playweave.sources import files
from playweave.sources.schemas import LINES_SCHEMA
from playweave.sources.tables import table_path, write_table
from playweave.workspace import materialize

ACCEPTED_PARSE_STATUSES = ("ok", "extra_fields")


class RejectedLineError(ValueError):
    """Raised when a strict load encounters a line that does not match its layout."""


@dataclass(frozen=True)
class Layout:
    """Record layout of integer fields followed by text fields, with no quoting or header."""

    name: str
    tab_separated: bool
    integer_fields: tuple[str, ...]
    text_fields: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return self.integer_fields + self.text_fields

    def split(self, line: Column) -> Column:
        """Split a line on single tabs if `tab_separated`, otherwise on runs of whitespace."""
        if self.tab_separated:
            return F.split(line, "\t", len(self.fields) + 1)
        return regexp_extract_all(line, lit(r"\S+"), 0)


PLAY_LAYOUT = Layout("play_lines", False, ("user_id", "artist_id", "play_count"))
ARTIST_LAYOUT = Layout("artist_lines", True, ("artist_id",), ("artist_name",))
ALIAS_LAYOUT = Layout("alias_lines", True, ("bad_id", "good_id"))
LAYOUTS = (PLAY_LAYOUT, ARTIST_LAYOUT, ALIAS_LAYOUT)


def find_dump(spark: SparkSession, data_dir: str, layout: Layout) -> str:
    """Return a dump's path in `data_dir`: `<name>.txt` if it exists, else `<name>.parquet`."""
    text_path = f"{data_dir}/{layout.name}.txt"
    return (
        text_path
        if files.exists(spark, text_path)
        else table_path(data_dir, layout.name)
    )


def is_line_table(path: str) -> bool:
    """Return whether a dump is a Parquet table of numbered lines rather than plain text."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read `line_no` and `line` from a text file, a directory of text files or a table of lines.

    Text lines are numbered from 1 across files in filename order. Lines are numbered within each
    file split, then offset by the row counts of the preceding splits. The input is read once and
    materialized to a scratch table after applying the row-wise `transform`.
    """
    if is_line_table(path):
        return materialize(transform(spark.read.schema(LINES_SCHEMA).parquet(path)))
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.schema("line STRING")
        .text(path)
        .select("line", *(f"_metadata.{name}" for name in split_keys))
        .withColumn("serial", monotonically_increasing_id())
        .transform(transform)
    )
    sizes = lines.groupBy(split_keys).agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    end_offsets = with_running_totals(sizes, [], split_keys, last_line_no=col("size"))
    line_no = col("last_line_no") - (col("last") - col("serial"))
    data_columns = lines.drop(*split_keys, "serial").columns
    return lines.join(end_offsets, split_keys).select(
        line_no.alias("line_no"), *data_columns
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's typed fields, `verdict` and `is_accepted` to a batch or stream of lines.

    `verdict` is the first matching status: 'blank', 'short', 'bad_number', 'extra_fields' or 'ok'.
    """
    parts = col("parts")
    fields = {name: get(parts, i) for i, name in enumerate(layout.fields)}
    typed_columns = [
        parse_integer(fields[name]).alias(name) for name in layout.integer_fields
    ]
    typed_columns += [fields[name].alias(name) for name in layout.text_fields]
    parse_status = (
        when(~col("line").rlike(r"\S"), "blank")
        .when(size(parts) < len(layout.fields), "short")
        .when(reduce(or_, map(isnull, layout.integer_fields)), "bad_number")
        .when(size(parts) > len(layout.fields), "extra_fields")
        .otherwise("ok")
    )
    # Single-row generators prevent downstream filters from re-evaluating the regular expressions.
    return (
        lines.withColumn("parts", explode(array(layout.split(col("line")))))
        .select("*", inline(array(struct(*typed_columns))))
        .withColumn("verdict", parse_status)
        .withColumn("is_accepted", col("verdict").isin(*ACCEPTED_PARSE_STATUSES))
        .drop("parts")
    )


def read_dump(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Parse a dump once into a scratch table, retaining raw text only for rejected lines."""
    raw_text = {"line": when(~col("is_accepted"), col("line"))}
    return read_lines(
        spark, path, lambda lines: parse_lines(lines, layout).withColumns(raw_text)
    )


def rejected_lines(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines rejected by `parse_lines`, each with its `reason`."""
    rejected = parsed.filter(~col("is_accepted"))
    return rejected.drop("is_accepted", *layout.fields).withColumnRenamed(
        "verdict", "reason"
    )


def load_dump(
    spark: SparkSession, path: str, layout: Layout, quarantine_dir: str | None = None
) -> DataFrame:
    """Load a dump and return `line_no` and the typed fields of each accepted line.

    Rejected lines are written to `<quarantine_dir>/<layout name>`. Without `quarantine_dir`, the
    load is strict and raises `RejectedLineError` for the first rejected line.
    """
    parsed = read_dump(spark, path, layout)
    rejected = rejected_lines(parsed, layout)
    if quarantine_dir:
        write_table(rejected, f"{quarantine_dir}/{layout.name}")
    elif first := rejected.orderBy("line_no").first():
        raise RejectedLineError(
            f"{path}, line {first.line_no} ({first.reason}): {first.line!r}"
        )
    return parsed.filter("is_accepted").select("line_no", *layout.fields)


def write_dump(df: DataFrame, output_dir: str, layout: Layout) -> None:
    """Write a text dump to the path `find_dump` expects, overwriting any previous export.

    The layouts have no quoting, so tabs and line breaks in text fields are replaced with spaces,
    and null text values are written as empty fields.
    """
    text_columns = [
        regexp_replace(coalesce(name, lit("")), r"[\t\r\n]", " ")
        for name in layout.text_fields
    ]
    line = concat_ws(
        "\t" if layout.tab_separated else " ", *layout.integer_fields, *text_columns
    )
    path = files.claim_output(df.sparkSession, f"{output_dir}/{layout.name}.txt")
    df.select(line).write.mode("overwrite").text(path)
