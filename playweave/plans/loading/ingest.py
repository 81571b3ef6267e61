"""Ingest the text dumps into typed tables.

Rejected lines are written to `quarantine` with a reason. If `strict` is set, the first one fails
the job instead. Running `ingest_plays`, `ingest_artists` and `ingest_aliases` with the same
`output_dir` produces a data directory for downstream jobs.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, lit

from playweave.operators.catalog import canonicalize_plays, get_latest_aliases
from playweave.plans.inputs import DumpPaths, ListeningData
from playweave.sources import dumps
from playweave.sources.dumps import ALIAS_LAYOUT, ARTIST_LAYOUT, PLAY_LAYOUT, Layout
from playweave.sources.tables import write_table
from playweave.workspace import job_dir


def ingest_artists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    dump_paths: DumpPaths = None,
) -> DataFrame:
    """Load the artist dump into the `artists` table, preserving names verbatim."""
    output_dir = job_dir(spark, output_dir, "ingest_artists")
    artists = ListeningData(spark, data_dir, dump_paths).dump(
        ARTIST_LAYOUT, output_dir, strict
    )
    return write_table(artists, f"{output_dir}/artists.parquet")


def ingest_aliases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    dump_paths: DumpPaths = None,
) -> DataFrame:
    """Load the alias dump into the `artist_aliases` table, keeping conflicts and self-mappings."""
    output_dir = job_dir(spark, output_dir, "ingest_aliases")
    aliases = ListeningData(spark, data_dir, dump_paths).dump(
        ALIAS_LAYOUT, output_dir, strict
    )
    return write_table(aliases, f"{output_dir}/artist_aliases.parquet")


def ingest_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    dump_paths: DumpPaths = None,
) -> DataFrame:
    """Load the play dump into the `plays` table, keeping artist ids as submitted."""
    output_dir = job_dir(spark, output_dir, "ingest_plays")
    plays = ListeningData(spark, data_dir, dump_paths).dump(
        PLAY_LAYOUT, output_dir, strict
    )
    return write_table(plays, f"{output_dir}/plays.parquet")


def ingest_canonical_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    dump_paths: DumpPaths = None,
) -> DataFrame:
    """Load the play dump into `canonical_plays`, resolving artist ids with the alias dump."""
    output_dir = job_dir(spark, output_dir, "ingest_canonical_plays")
    data = ListeningData(spark, data_dir, dump_paths)
    aliases = get_latest_aliases(data.dump(ALIAS_LAYOUT, output_dir, strict))
    canonical_plays = canonicalize_plays(
        data.dump(PLAY_LAYOUT, output_dir, strict), aliases
    )
    return write_table(canonical_plays, f"{output_dir}/canonical_plays.parquet")


def validate_dump_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dump_paths: DumpPaths = None,
) -> DataFrame:
    """Count each dump's lines by validation result, and write invalid lines to `rejected_lines`."""
    output_dir = job_dir(spark, output_dir, "validate_dump_files")
    data = ListeningData(spark, data_dir, dump_paths)

    def validate_dump(layout: Layout) -> DataFrame:
        return dumps.read_dump(spark, data.dump_path(layout), layout).select(
            lit(layout.name).alias("source"),
            "verdict",
            "line_no",
            "line",
            "is_accepted",
        )

    lines = reduce(DataFrame.union, map(validate_dump, dumps.LAYOUTS))
    rejected = lines.filter("NOT is_accepted").drop("is_accepted")
    write_table(rejected, f"{output_dir}/rejected_lines.parquet")
    return lines.groupBy("source", "verdict").agg(
        count("*").alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
        every("is_accepted").alias("is_accepted"),
    )
