"""I/O helpers for Parquet tables and text reports."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from playweave.sources import files
from playweave.sources.schemas import TABLE_SCHEMAS
from playweave.sources.versions import VersionedFolder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def link_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    store: str,
    table: str,
    source_dir: str,
) -> None:
    """Link table `name` in `data_dir` to the latest version of `table` in `<data_dir>/<store>`.

    Other tables fall back to the `source_dir` recorded with the first link.
    """
    links = {name: {"store": store, "table": table}}
    if (
        files.resolve_hadoop_path(spark, source_dir)[1]
        != files.resolve_hadoop_path(spark, data_dir)[1]
    ):
        links["_source"] = {"data_dir": source_dir}
    for link_name, link in links.items():
        if not files.exists(spark, path := f"{data_dir}/_links/{link_name}.json"):
            files.create_json(spark, path, link)


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's current path, following any links created by merge jobs."""
    if link := files.read_json(spark, f"{data_dir}/_links/{name}.json"):
        store = VersionedFolder(spark, f"{data_dir}/{link['store']}")
        return f"{store.path(store.latest())}/{link['table']}"
    path = table_path(data_dir, name)
    source = files.read_json(spark, f"{data_dir}/_links/_source.json")
    if source and not files.exists(spark, path):
        return find_table(spark, source["data_dir"], name)
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        find_table(spark, data_dir, name)
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a job's result as Parquet, overwriting any previous run's output, and read it back."""
    spark = df.sparkSession
    writer = df.write.option("partitionOverwriteMode", "static").mode("overwrite")
    writer.parquet(files.claim_output(spark, path), partitionBy=partition_by)
    stored = spark.read.schema(df.schema).parquet(path)
    return stored.select(df.columns) if partition_by else stored


def write_report(report: DataFrame, path: str, order_by: str) -> None:
    """Write a small report's `line` column to a single text file, sorted by `order_by`."""
    lines = report.repartition(1).sortWithinPartitions(order_by).select("line")
    lines.write.mode("overwrite").text(files.claim_output(report.sparkSession, path))


def content_fingerprint(df: DataFrame) -> str:
    """Return a short hash of a table's rows, independent of row order and file layout."""
    row_hash = xxhash64(*df.columns).cast("decimal(38, 0)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return hashlib.sha256(f"{n_rows}:{hash_sum}".encode()).hexdigest()[:16]


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of all files under `paths` without opening them."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return content_fingerprint(listing.select("path", "length", "modificationTime"))
