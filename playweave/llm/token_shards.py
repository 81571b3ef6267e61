"""Store a tokenized corpus as binary shards that can be queried without decoding the token ids.

A store is a directory of shard files plus an `_index` table, which is written last and records each
shard's token range in the corpus. A shard is one Zstandard frame with this little-endian layout:

    magic "WAVELET1", then document, token and plane counts         8 + 3 * 8 bytes
    document ids, then per-document token counts                    2 * 8 bytes per document
    null mask for the document ids                                  1 byte per document
    wavelet matrix bit planes, most significant bit first           tokens // 64 + 1 words each
"""

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from playweave.llm.corpus import select_id_and_text, text_hash
from playweave.llm.ragged import Ragged
from playweave.llm.tokenizing import Vocabulary
from playweave.llm.wavelet_matrix import BitPlane, WaveletMatrix
from playweave.operators.ranking import with_running_totals
from playweave.session import get_shuffle_partitions
from playweave.sources import files
from playweave.workspace import materialize

_MAGIC = b"WAVELET1"
_HEADER_FORMAT = "<8sqqq"


@dataclass(frozen=True)
class Shard:
    """The ids, token counts and tokens of a contiguous range of complete documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard file. The Zstandard frame checksum detects corruption."""
        stream = pa.BufferReader(zstandard.decompress(content))
        header = stream.read(struct.calcsize(_HEADER_FORMAT))
        magic, n_documents, n_tokens, n_planes = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC:
            raise ValueError("This is not a token shard.")

        def read_array(dtype: str, n: int) -> np.ndarray:
            return np.frombuffer(stream.read(n * np.dtype(dtype).itemsize), dtype)

        doc_ids, lengths, is_null = (
            read_array(dtype, n_documents) for dtype in ("<i8", "<i8", "?")
        )
        planes = [
            BitPlane(read_array("<u8", n_tokens // 64 + 1), n_tokens)
            for _ in range(n_planes)
        ]
        return cls(pa.array(doc_ids, mask=is_null), lengths, WaveletMatrix(planes))

    def to_bytes(self) -> bytes:
        """Serialize the shard to its compressed file format."""
        planes = self.tokens.planes
        sections = [
            struct.pack(
                _HEADER_FORMAT, _MAGIC, len(self.doc_ids), len(self.tokens), len(planes)
            ),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.lengths.astype("<i8"),
            self.doc_ids.is_null().to_numpy(False),
            *(plane.words for plane in planes),
        ]
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(sections)
        )

    @property
    def starts(self) -> np.ndarray:
        """The token offset of each document within the shard."""
        return np.cumsum(self.lengths) - self.lengths


class TokenStore:
    """A directory of token shards. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._uri = _qualify_path(spark, directory)
        self.index = spark.read.parquet(f"{self._uri}/_index/shards")

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        vocabulary: Vocabulary,
        directory: str,
        shard_tokens: int = 1 << 22,
    ) -> "TokenStore":
        """Tokenize all documents and write them to shards in ascending `doc_id` order.

        Documents are never split, so a shard can exceed the `shard_tokens` target. Null or empty
        text is encoded as just the end-of-document id. Null ids sort first, and rows with duplicate
        ids are all kept, ordered by text hash. Raises `FileExistsError` if the store already exists.
        """
        spark = documents.sparkSession
        uri = _qualify_path(spark, directory)
        if files.exists(spark, f"{uri}/_index"):
            raise FileExistsError(f"{directory} already holds a token store")

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = _resolve_filesystem(uri)
            filesystem.create_dir(path)
            encoded = vocabulary.encode(batches)
            for shard_id, (partition_id, shard) in enumerate(
                _build_shards(encoded, shard_tokens)
            ):
                # File names are unique per task attempt; readers ignore files not in the index.
                file_name = f"{partition_id:06d}-{shard_id:04d}-{uuid.uuid4().hex[:12]}.wavelet.zst"
                with filesystem.open_output_stream(
                    f"{path}/{file_name}", compression=None
                ) as stream:
                    stream.write(shard.to_bytes())
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        "place": [partition_id << 32 | shard_id],
                        "n_documents": [len(shard.doc_ids)],
                        "n_tokens": [len(shard.tokens)],
                    }
                )

        shard_metadata = materialize(
            select_id_and_text(documents)
            .select("*", text_hash())
            .repartitionByRange(get_shuffle_partitions(spark), "doc_id", "text_hash")
            .sortWithinPartitions("doc_id", "text_hash")
            .withColumn("part", spark_partition_id())
            .mapInArrow(
                write_shards, "file STRING, place LONG, n_documents LONG, n_tokens LONG"
            )
        )
        index = with_running_totals(shard_metadata, [], ["place"], end=col("n_tokens"))
        index = index.selectExpr(
            "file", "n_documents", "end - n_tokens AS start", "end"
        )
        index.write.parquet(f"{uri}/_index/shards")
        return cls(spark, directory)

    def documents(self) -> DataFrame:
        """Return each `doc_id`, `start`, `n_tokens`, and `ids` as little-endian 32-bit integers."""

        def decode_shard(shard: Shard, shard_start: int) -> dict:
            ids = Ragged.of_lengths(shard.tokens.decode().astype("<u4"), shard.lengths)
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.starts,
                "n_tokens": shard.lengths,
                "ids": ids.to_binary(),
            }

        return self._visit(
            self.index,
            decode_shard,
            "doc_id LONG, start LONG, n_tokens LONG, ids BINARY",
        )

    def tokens(self, begin: int, end: int) -> DataFrame:
        """Return each `position` and `token` in `[begin, end)`, reading only overlapping shards."""

        def read_range(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(begin, shard_start), min(end, shard_start + len(shard.tokens))
            )
            return {
                "position": positions,
                "token": shard.tokens.access(positions - shard_start),
            }

        overlapping = self.index.filter((col("start") < end) & (col("end") > begin))
        return self._visit(overlapping, read_range, "position LONG, token INT")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the count `n` of each requested `token`. An empty store returns no rows."""
        token_ids = sorted(set(tokens))

        def count_tokens(shard: Shard, _: int) -> dict:
            return {
                "token": np.int32(token_ids),
                "n": np.int64([*map(shard.tokens.count, token_ids)]),
            }

        shard_counts = self._visit(self.index, count_tokens, "token INT, n LONG")
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.tokens.occurrences(token)
            doc_starts = shard.starts
            doc_indices = doc_starts.searchsorted(positions, "right") - 1
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - doc_starts[doc_indices],
            }

        return self._visit(
            self.index, find_occurrences, "position LONG, doc_id LONG, offset LONG"
        )

    def _visit(
        self, index: DataFrame, shard_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        uri = self._uri

        def scan_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = _resolve_filesystem(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                    shard = Shard.from_bytes(stream.read())
                yield pa.record_batch(shard_fn(shard, entry["start"]))

        return index.repartition(get_shuffle_partitions(index.sparkSession)).mapInArrow(
            scan_shards, schema
        )


def _build_shards(
    encoded: Iterator[tuple[pa.RecordBatch, Ragged]], shard_tokens: int
) -> Iterator[tuple[int, Shard]]:
    """Group one partition's encoded batches into shards, yielding `(partition_id, shard)`."""
    while True:
        buffer, n_tokens = [], 0
        for batch, ids in encoded:
            buffer.append(
                (pa.concat_arrays([batch["doc_id"]]), ids.lengths, ids.values)
            )
            n_tokens += len(ids.values)
            if n_tokens >= shard_tokens:
                break
        if not buffer:
            return
        doc_ids, lengths, tokens = zip(*buffer)
        matrix = WaveletMatrix.of(np.concatenate(tokens))
        shard = Shard(pa.concat_arrays(doc_ids), np.concatenate(lengths), matrix)
        yield batch["part"][0].as_py(), shard


def _qualify_path(spark: SparkSession, directory: str) -> str:
    """Return a directory's fully qualified URI on the filesystem Spark resolves it to."""
    filesystem, path = files.resolve_hadoop_path(spark, directory)
    return filesystem.makeQualified(path).toString()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    # Arrow takes local paths without a scheme and uses s3 instead of Hadoop's s3a.
    return FileSystem.from_uri(
        {"file": "", "s3a": "s3:"}.get(scheme, f"{scheme}:") + rest
    )
