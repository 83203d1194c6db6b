"""A binary store of token ids with random access to individual documents.

Each document's ids are one Zstandard frame. Short frames compress poorly on their own, so all share
a dictionary trained on serialized id arrays. A store is a folder containing:

``dictionary.zstd``
    The shared dictionary.
``shards/*.tok``
    ``MAGIC``, the dictionary's SHA-256, then frames in ascending ``doc_id`` order. A frame holds
    little-endian ids of 2 or 4 bytes, and a checksum.
``index/``
    Parquet: each document's ``shard``, its frame's ``offset`` and ``size``, its ``n_tokens`` and
    its token offset within the shard (``tokens_before``).
``manifest.json``
    The id type, the dictionary's hash and the ordered list of shards. It is written last.

Each task attempt writes its own file, and the index references only successful attempts.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tillroll.llm import corpus
from tillroll.llm.arrays import (
    build_binary_array,
    offsets,
    run_offsets,
    slice_by_weight,
)
from tillroll.llm.tokenizing import Encoder, Tokenization
from tillroll.sources import files

MAGIC = b"TOKZSTD1"
DICTIONARY_BYTES = 64 << 10
# Dictionary training limits: the number of documents, and the bytes of token ids per document.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_BYTES = 8 << 10
COMPRESSION_LEVEL = 3

_INDEX_SCHEMA = "doc_id long, shard string, offset long, size long, n_tokens long, tokens_before long"
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class _ShardFormat:
    """The settings that tasks need to read and write a store's shards."""

    folder: str
    id_type: str
    dictionary: bytes

    def write_shard(
        self, get_encoder: Callable[[], Encoder], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Tokenize sorted texts, write them to a new shard and yield their index rows."""
        if (first_batch := next(batches, None)) is None:
            return
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.tok"
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(self.dictionary),
            write_checksum=True,
        )
        filesystem, path = _resolve_filesystem(f"{self.folder}/shards/{shard}")
        with filesystem.open_output_stream(path, compression=None) as output:
            bytes_written, tokens_written = output.write(self._header()), 0
            for batch in chain([first_batch], batches):
                ids, token_offsets = get_encoder().encode(batch["text"])
                ids = ids.astype(self.id_type)
                frames = [
                    compressor.compress(ids[start:end])
                    for start, end in pairwise(token_offsets)
                ]
                frame_offsets = bytes_written + offsets(list(map(len, frames)))
                output.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": pa.repeat(shard, len(frames)),
                        "offset": frame_offsets[:-1],
                        "size": np.diff(frame_offsets),
                        "n_tokens": np.diff(token_offsets),
                        "tokens_before": tokens_written + token_offsets[:-1],
                    }
                )
                bytes_written, tokens_written = (
                    frame_offsets[-1],
                    tokens_written + token_offsets[-1],
                )

    def read_frames(self, shard: str, offset: int, sizes: np.ndarray) -> pa.Array:
        """Read the token ids of contiguous frames as little-endian unsigned 32-bit integers."""
        filesystem, path = _resolve_filesystem(f"{self.folder}/shards/{shard}")
        with filesystem.open_input_file(path) as source:
            header = self._header()
            if source.read_at(len(header), 0) != header:
                raise ValueError(f"{path} wasn't written with this store's dictionary")
            frames = source.read_at(int(sizes.sum()), offset)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        arrays = [
            decompressor.decompress(frames[start:end])
            for start, end in pairwise(offsets(sizes))
        ]
        ids = np.frombuffer(b"".join(arrays), self.id_type)
        token_offsets = offsets(list(map(len, arrays))) // ids.itemsize
        return build_binary_array(ids.astype("<u4"), token_offsets).cast(pa.binary())

    def _header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenization: Tokenization,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> None:
    """Tokenize every text and write the token ids to ``folder``, which must be new or empty.

    Executors access the folder through ``pyarrow.fs``. A null or empty text is encoded as just the
    end-of-document token, and texts are never truncated. Null document ids sort first. Rows that
    share an id are ordered by text hash, and duplicate rows are all stored. Other columns are
    ignored, and empty input produces a store with no shards.
    """
    spark = documents.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    folder = _qualify_path(spark, folder)
    get_encoder = tokenization.distribute(spark)
    id_type = "<u2" if tokenization.largest_id() < 1 << 16 else "<u4"
    dictionary = _train_dictionary(documents, get_encoder, id_type, sample_documents)
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(f"{path}/shards")
    with filesystem.open_output_stream(
        f"{path}/dictionary.zstd", compression=None
    ) as output:
        output.write(dictionary)

    # Duplicate rows can go in any order, so salt with the source partition to spread them over shards.
    source_partition = spark_partition_id().alias("origin")
    texts_df = documents.select(
        *corpus.document_key_columns(), source_partition, corpus.sanitized_text()
    )
    partitioned_df = texts_df.repartitionByRange(*corpus.DOCUMENT_KEY, "origin")
    sorted_df = partitioned_df.sortWithinPartitions(corpus.DOCUMENT_KEY).select(
        "doc_id", "text"
    )
    write_partition = partial(
        _ShardFormat(folder, id_type, dictionary).write_shard, get_encoder
    )
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    shards = (
        _read_index(spark, folder).groupBy("shard").agg(F.sum("n_tokens")).collect()
    )
    manifest = {
        "id_type": id_type,
        "end_id": tokenization.end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "shards": [
            {"file": shard, "n_tokens": n_tokens} for shard, n_tokens in sorted(shards)
        ],
    }
    files.write_json(spark, f"{folder}/manifest.json", manifest)


def read_token_store(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Read the store, optionally filtering the index by ``predicate`` to skip all other frames.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers. Raises an error if the store is incomplete or corrupt.
    """
    folder = _qualify_path(spark, folder)
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    if manifest is None:
        raise FileNotFoundError(f"there is no finished token store at {folder}")
    filesystem, path = _resolve_filesystem(f"{folder}/dictionary.zstd")
    with filesystem.open_input_file(path) as source:
        shard_format = _ShardFormat(folder, manifest["id_type"], source.read())
    if (
        hashlib.sha256(shard_format.dictionary).hexdigest()
        != manifest["dictionary_sha256"]
    ):
        raise ValueError(f"{path} isn't the dictionary that the store was written with")
    shards = manifest["shards"]
    shard_starts = dict(
        zip([s["file"] for s in shards], offsets([s["n_tokens"] for s in shards]))
    )

    def read_partition(batches):
        for rows in _coalesce_reads(batches):
            shard = rows["shard"][0].as_py()
            offset = rows["offset"][0].as_py()
            ids = shard_format.read_frames(shard, offset, rows["size"].to_numpy())
            start = shard_starts[shard] + rows["tokens_before"].to_numpy()
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "start": start, "ids": ids}
            )

    index_df = _read_index(spark, folder).filter(
        lit(True) if predicate is None else predicate
    )
    tokens_df = index_df.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )
    return tokens_df.selectExpr(
        "doc_id", "start", "octet_length(ids) div 4 AS n_tokens", "ids"
    )


def _train_dictionary(
    documents: DataFrame,
    get_encoder: Callable[[], Encoder],
    id_type: str,
    sample_size: int,
) -> bytes:
    def serialize(texts):
        ids, token_offsets = get_encoder().encode(texts)
        return [
            ids[start:end].astype(id_type).tobytes()[:SAMPLE_BYTES]
            for start, end in pairwise(token_offsets)
        ]

    serialized_ids = corpus.apply_arrow_udf(
        documents.sparkSession, serialize, "binary", corpus.sanitized_text()
    )
    sample = (
        corpus.sample_documents(documents, sample_size)
        .select(serialized_ids)
        .take(sample_size)
    )
    arrays = sorted({bytes(row[0]) for row in sample})
    if sum(map(len, arrays)) <= DICTIONARY_BYTES:
        # Too little data to train on, so use the raw content, which Zstandard accepts as a dictionary.
        return MAGIC + b"".join(arrays)
    return zstandard.train_dictionary(DICTIONARY_BYTES, arrays, k=200, d=6).as_bytes()


def _coalesce_reads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group index rows into bounded batches of contiguous frames, each fetched in a single read."""
    for batch in batches:
        shard_ids = batch["shard"].dictionary_encode().indices.to_numpy()
        skipped_bytes = (
            batch["offset"].to_numpy() - offsets(batch["size"].to_numpy())[:-1]
        )
        for start, end in pairwise(
            run_offsets(np.column_stack([shard_ids, skipped_bytes]))
        ):
            rows = batch[start:end]
            yield from (
                rows[chunk]
                for chunk in slice_by_weight(
                    rows["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
                )
            )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return str(filesystem.makeQualified(hadoop_path))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
