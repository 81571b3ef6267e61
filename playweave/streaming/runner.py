"""Utilities for reading the feeds and running streaming queries over them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from playweave.operators.joins import salted_lookup_join
from playweave.plans.inputs import ListeningData
from playweave.sources.dumps import Layout, find_dump, is_line_table
from playweave.sources.schemas import TABLE_SCHEMAS
from playweave.sources.tables import find_table, table_path
from playweave.streaming.history import BucketedHistory
from playweave.streaming.tables import StreamTable
from playweave.workspace import job_dir, materialize, scratch_scope

BatchHandler = Callable[[DataFrame, int], None]

# State retains every id ever seen, so keep it on disk. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Number of most recent feed files sampled at job startup to detect hot artist keys.
_RECENT_FILES = 32

_query_start_lock = Lock()


class StreamJob:
    """Manages a streaming job's input feeds, output tables and checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        files_per_batch: int | None = None,
        poll_seconds: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.files_per_batch = files_per_batch
        self.name = name
        self.output_dir = job_dir(spark, output_dir, name)
        self.poll_seconds = poll_seconds

    def feed(self, name: str) -> DataFrame:
        """Read a table in the data directory as a file stream, using its declared schema."""
        path = find_table(self.spark, self.data_dir, name)
        return self._reader(TABLE_SCHEMAS[name]).parquet(_as_glob(path))

    def with_aliases(self, submissions: DataFrame) -> DataFrame:
        """Resolve one level of artist aliases, salting the join for recently hot artist keys."""
        path = find_table(self.spark, self.data_dir, "submissions")
        listing = self.spark.read.format("binaryFile").load(path)
        recent_files = (
            listing.orderBy(desc("modificationTime")).select("path").take(_RECENT_FILES)
        )
        sample = self.spark.read.schema("artist_id BIGINT").parquet(
            *(row.path for row in recent_files)
        )
        aliases = (
            ListeningData(self.spark, self.data_dir)
            .aliases()
            .toDF("artist_id", "_target")
        )
        joined = salted_lookup_join(submissions, aliases, "artist_id", sample)
        return joined.withColumn("artist_id", coalesce("_target", "artist_id")).drop(
            "_target"
        )

    def history(self, rows: DataFrame, key: str) -> BucketedHistory:
        """Store `rows`, derived from the canonical plays, bucketed by `key`.

        The stored copy is reused until the plays or aliases change.
        """
        data = ListeningData(self.spark, self.data_dir)
        root = f"{self.output_dir}/history_by_{key}"
        signature = data.fingerprint("plays", "artist_aliases")
        return BucketedHistory.store(
            root, rows, key, data.table("plays").count, signature
        )

    def line_feed(self, layout: Layout) -> DataFrame:
        """Stream a dump as numbered lines from a table, or as text lines with their `file_path`."""
        path = find_dump(self.spark, self.data_dir, layout)
        if is_line_table(path):
            return self.feed(layout.name)
        lines = self._reader("line STRING").text(_as_glob(path))
        return lines.select("_metadata.file_path", "line")

    def table(
        self,
        name: str,
        schema: str,
        key: tuple[str, ...] = (),
        sort_by: str | None = None,
    ) -> StreamTable:
        """Return the named table in the job's output directory."""
        return StreamTable(
            self.spark, f"{self.output_dir}/{name}", schema, key, sort_by
        )

    def run(
        self, stream: DataFrame, handler: BatchHandler, **side_outputs: DataFrame
    ) -> None:
        """Run the stream, passing each micro-batch of new and updated rows to `handler`.

        `handler` must be idempotent, because the last batch may be replayed after a restart.
        Each side output is appended exactly once to a Parquet directory named after its keyword.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Materialize first so that state is updated exactly once and the rows move to a session
            # with adaptive query execution, which a stateful query disables in its own session.
            with scratch_scope(self.spark):
                handler(materialize(batch, self.spark), batch_id)

        writers = {
            self.name: stream.writeStream.outputMode("update").foreachBatch(
                process_batch
            )
        }
        for name, side_output in side_outputs.items():
            path = table_path(self.output_dir, name)
            writers[name] = side_output.writeStream.format("parquet").option(
                "path", path
            )
        self._drain(writers)

    def _drain(self, writers: dict[str, DataStreamWriter]) -> None:
        interval = f"{self.poll_seconds} seconds"
        queries = []
        trigger = (
            {"processingTime": interval}
            if self.poll_seconds
            else {"availableNow": True}
        )
        try:
            with _query_start_lock, _state_settings(self.spark):
                for name, writer in writers.items():
                    writer.option(
                        "checkpointLocation", f"{self.output_dir}/checkpoints/{name}"
                    )
                    queries.append(writer.trigger(**trigger).start())
            # Poll every query so that a failure in one is raised while the others are running.
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _reader(self, schema: str) -> DataStreamReader:
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader


def deduplicate_stream(stream: DataFrame, *key: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive."""
    return stream.dropDuplicates(list(key))


def deduplicate_within_batches(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch, to reduce skew before `deduplicate_stream`.

    Streaming `dropDuplicates` has no map-side step, so all rows of a hot key would go to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate, stream.schema)


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `STATE_SETTINGS` that the session has not set.

    A query copies the session config at startup, so the settings are only needed until then.
    """
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _as_glob(path: str) -> str:
    """Convert `path` to a glob, as the file source accepts a directory or glob but not a file."""
    parent, name = path.rsplit("/", 1)
    return f"{parent}/{{{name}}}"
