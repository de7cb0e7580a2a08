"""Read and write a corpus as binary files of token ids, sorted by ascending `doc_id`.

A directory contains one `.s8b` file per `doc_id` range and a Parquet `index` table of their segments.
Each file is a sequence of little-endian, 8-byte aligned segments:

    magic | document count, segment bytes (u64) | `_DOCUMENT_DTYPE` record per document | `PackedIds`

Each task attempt writes uniquely named files, and Spark commits the index rows of only one attempt.
Readers use the index, so orphaned files from a lost executor are never read.
"""

import struct
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.arrays import to_binary_array, lengths_to_offsets
from closebook.llm.corpus import select_texts
from closebook.llm.prefix_sums import PrefixSums, range_partition
from closebook.llm.simple8b import PackedIds
from closebook.llm.tokenizing import TextEncoder, Tokens
from closebook.llm.worker_memory import get_or_create_cached
from closebook.llm.workers import Batches, Columns, map_batches, slice_text_batches
from closebook.operators.frames import get_shuffle_partitions
from closebook.sources.files import FileSystem

_MAGIC = b"S8BTOK01"
_HEADER = struct.Struct("<8s2Q")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<u4"), ("id_is_null", "<u4")]
)
_INDEX_SCHEMA = (
    "segment bigint, file string, position bigint, n_bytes bigint, n_tokens bigint"
)


def write_token_files(
    docs_df: DataFrame, output_dir: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenise the documents, append `end_id` to each, and write them to a new shared directory.

    Null or empty text is encoded as just `end_id`. Null ids sort first, and rows with duplicate ids
    are all written, ordered by text. Other columns are ignored. Empty input produces an empty index.
    The directory must be accessible to both Spark and `pyarrow.fs`.
    """
    uri = FileSystem(docs_df.sparkSession, output_dir).uri(output_dir)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        fs, root = ArrowFileSystem.from_uri(uri)
        fs.create_dir(root)
        for partition_id, segments in groupby(
            _iter_segments(batches, tokenizer_path, end_id), itemgetter(0)
        ):
            filename = f"part-{partition_id:06d}-{uuid4().hex}.s8b"
            with fs.open_output_stream(f"{root}/{filename}") as file:
                sizes = [
                    (file.write(content), n_tokens) for _, content, n_tokens in segments
                ]
            n_bytes, n_tokens = np.array(sizes).T
            yield {
                "segment": (partition_id << 32) + np.arange(len(sizes)),
                "file": [filename] * len(sizes),
                "position": lengths_to_offsets(n_bytes)[:-1],
                "n_bytes": n_bytes,
                "n_tokens": n_tokens,
            }

    texts_df = select_texts(docs_df).drop("text_hash")
    texts_df = texts_df.withColumn("part", range_partition(texts_df, F.col("doc_id")))
    sorted_df = texts_df.repartition("part").sortWithinPartitions("doc_id", "text")
    map_batches(sorted_df, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{output_dir}/index"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    The columns are `doc_id`, `start` (the token count of all preceding documents), `n_tokens` and
    `ids` (little-endian unsigned 32-bit integers, including the end id).
    """
    uri = FileSystem(spark, input_dir).uri(input_dir)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        fs, root = ArrowFileSystem.from_uri(uri)
        for segment in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{segment['file']}") as file:
                documents, packed = parse_segment(
                    file.read_at(segment["n_bytes"], segment["position"])
                )
            offsets = lengths_to_offsets(documents["n_tokens"].astype(np.int64))
            yield {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["id_is_null"] > 0
                ),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(packed.decode(), offsets),
            }

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{input_dir}/index")
    start = PrefixSums(index_df, F.col("segment"), ids=F.col("n_tokens")).before("ids")
    segments_df = index_df.withColumn("start", start).repartition(
        get_shuffle_partitions(index_df), "segment"
    )
    return map_batches(
        segments_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def parse_segment(content: bytes) -> tuple[np.ndarray, PackedIds]:
    """Parse a segment into document records and packed ids. Usable in training code without Spark."""
    magic, n_documents, n_bytes = _HEADER.unpack_from(content.ljust(_HEADER.size))
    if magic != _MAGIC or n_bytes != len(content):
        raise ValueError("Not a whole segment of a token file")
    documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
    return documents, PackedIds.from_bytes(
        memoryview(content)[_HEADER.size + documents.nbytes :]
    )


def _iter_segments(
    batches: Batches, tokenizer_path: str, end_id: int
) -> Iterator[tuple[int, bytes, int]]:
    """Yield the partition id, serialised content and token count of each segment, in order."""
    encoder = get_or_create_cached(TextEncoder, tokenizer_path)
    for batch in slice_text_batches(batches):
        tokens = encoder.encode(batch["text"]).ended_by(end_id)
        partition_ids = batch["part"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(partition_ids, prepend=-1)), len(partition_ids)]
        ):
            offsets = tokens.bounds[start : end + 1]
            segment = Tokens(tokens.ids[offsets[0] : offsets[-1]], offsets - offsets[0])
            yield int(partition_ids[start]), _serialize_segment(
                batch["doc_id"][start:end], segment
            ), len(segment.ids)


def _serialize_segment(doc_ids: pa.Array, tokens: Tokens) -> bytes:
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["n_tokens"] = tokens.counts
    documents["id_is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    body = documents.tobytes() + PackedIds.encode(tokens.ids).to_bytes()
    return _HEADER.pack(_MAGIC, len(documents), _HEADER.size + len(body)) + body
