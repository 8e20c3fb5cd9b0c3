"""Binary storage for a tokenized corpus, with random access to any token without decoding its neighbors.

The folder holds ``tokens/*.dac``, each a series of segments in the `direct_codes` format, and ``index``, a Parquet
table with one row per segment: its file and byte offset, the corpus position of its first token, and its documents.
"""

import os
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from slopewise.llm import direct_codes
from slopewise.llm.batches import (
    Batches,
    lengths_to_offsets,
    pack_binary,
    rebatch_by_text_size,
)
from slopewise.llm.corpus import document_id, document_text
from slopewise.llm.direct_codes import DirectCodes
from slopewise.llm.tokenizing import BatchTokenizer
from slopewise.operators.lookup import join_lookup
from slopewise.storage.folders import Folder, checkpoint

_INDEX_SCHEMA = "part int, file string, offset bigint, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_DOCUMENTS_PER_BATCH = 512


class TokenStore:
    """Reader for the token files written by `write_tokens`."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._files_uri = (folder / "tokens").uri()
        self.index = (folder / "index").read(_INDEX_SCHEMA)

    def documents(self) -> DataFrame:
        """Decode the files into one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's token offset in the corpus; ``ids`` holds little-endian unsigned 32-bit integers.
        """
        files_uri = self._files_uri

        def decode_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
            file_system, root = _file_system(files_uri)
            for segment in (
                row for batch in batches for row in batch.to_struct_array()
            ):
                with file_system.open_input_file(f"{root}/{segment['file']}") as file:
                    ids = _open_segment_codes(file, segment["offset"].as_py()).decode()
                lengths = segment["lengths"].values.to_numpy()
                offsets = lengths_to_offsets(lengths)
                starts = segment["start"].as_py() + offsets[:-1]
                columns = [
                    segment["doc_ids"].values,
                    starts,
                    lengths,
                    pack_binary(ids, offsets),
                ]
                table = pa.table(columns, ["doc_id", "start", "n_tokens", "ids"])
                yield from table.to_batches(_DOCUMENTS_PER_BATCH)

        # The index is much smaller than the token files, so its size must not determine the parallelism.
        n_partitions = int(
            self.index.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self.index.repartition(n_partitions).mapInArrow(
            decode_segments, _DOCUMENT_SCHEMA
        )

    def tokens_at(self, positions: Sequence[int]) -> list[int]:
        """Return the token ids at zero-based corpus positions. Each takes a few small reads and no segment decoding."""
        start = col("start")
        end = col("start") + col("n_tokens")
        in_segment = F.filter(
            lit(list(positions)).cast("array<bigint>"),
            lambda pos: (start <= pos) & (pos < end),
        )
        segments = self.index.select(
            "file", "offset", "start", in_segment.alias("inside")
        ).where("size(inside) > 0")
        file_system, root = _file_system(self._files_uri)
        ids_by_position = {}
        for segment in segments.collect():
            with file_system.open_input_file(f"{root}/{segment.file}") as file:
                codes = _open_segment_codes(file, segment.offset)
                ids_by_position |= {
                    pos: codes[pos - segment.start] for pos in segment.inside
                }
        if missing := set(positions) - set(ids_by_position):
            raise IndexError(f"the corpus has no token at {min(missing)}")
        return [ids_by_position[pos] for pos in positions]


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    segment_bytes: int = 8 << 20,
    chunk_bits: Sequence[int] = direct_codes.CHUNK_BITS,
) -> TokenStore:
    """Tokenize every row, append `end_id` to each, and write the token ids to a new folder in ``doc_id`` order.

    Null ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved. A null or empty text
    produces only `end_id`. A segment holds the token ids for up to `segment_bytes` of text, or for a single longer
    text. `tokenizer_file` is in the JSON format of the tokenizers library and is read on the driver. Other columns
    are ignored, and empty input produces an empty store.

    The texts are range-partitioned in one shuffle. Each task attempt writes a uniquely named file and only successful
    attempts are indexed, so a lost executor cannot corrupt the store. The folder is written atomically.
    """
    spark = documents.sparkSession
    # Each worker reuses one copy across tasks, since the library never frees the caches of a discarded tokenizer.
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file)
    )
    index_schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
    # The input partition id is the final tiebreaker, so that even heavily duplicated rows are spread across tasks.
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    rows = documents.select(document_id(), document_text()).withColumns(tiebreakers)
    sorted_rows = rows.repartitionByRange("doc_id", *tiebreakers).sortWithinPartitions(
        "doc_id", "text_hash"
    )

    with Folder(spark, path).appearing_whole() as staging_dir:
        files_uri = (staging_dir / "tokens").uri()

        def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            # A task has one core, and each extra thread would allocate its own cache and heap.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            task = TaskContext.get()
            tokenizer = BatchTokenizer(broadcast_tokenizer.value)
            name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.dac"
            file_system, root = _file_system(files_uri)
            file_system.create_dir(root)
            segments, start = [], 0
            with file_system.open_output_stream(f"{root}/{name}") as file:
                for batch in rebatch_by_text_size(batches, segment_bytes):
                    ids, lengths = tokenizer.encode(batch["text"], end_id)
                    row = (
                        task.partitionId(),
                        name,
                        file.tell(),
                        start,
                        len(ids),
                        batch["doc_id"].to_pylist(),
                        lengths,
                    )
                    segments.append(dict(zip(index_schema.names, row, strict=True)))
                    file.write(direct_codes.encode(ids, chunk_bits))
                    start += len(ids)
            yield pa.RecordBatch.from_pylist(segments, index_schema)

        _with_global_offsets(
            checkpoint(sorted_rows.mapInArrow(write_partition, _INDEX_SCHEMA))
        ).write.parquet((staging_dir / "index").path)
    return TokenStore(spark, path)


def _with_global_offsets(segments: DataFrame) -> DataFrame:
    """Convert each segment's ``start`` from file-relative to corpus-relative. The window has only one row per task."""
    partitions = segments.groupBy("part").agg(
        F.sum("n_tokens").alias("size"), count("*").alias("segments")
    )
    partitions = partitions.withColumn(
        "before", F.sum("size").over(Window.orderBy("part")) - col("size")
    )
    joined = join_lookup(segments, partitions, ["part"], "inner", row_count="segments")
    return joined.withColumn("start", col("start") + col("before")).select(
        *segments.columns
    )


def _open_segment_codes(file: pa.NativeFile, segment_offset: int) -> DirectCodes:
    return DirectCodes(
        lambda offset, length: file.read_at(length, segment_offset + offset)
    )


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
