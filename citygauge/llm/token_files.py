"""Store a corpus as a single stream of token ids in compressed, random-access files.

A folder contains the data files and a Parquet table, ``manifest``, with each file's offset in the
stream. Data files have the following layout, with all numbers 64-bit little-endian::

    patched frame-of-reference blocks (see `frames`)
    the byte offset of each block, followed by the end offset of the last block
    the id of each document
    the token offset of each document, followed by the total token count
    the block count, the document count, and the eight magic bytes "CGPFOR01"

Each task attempt writes to unique file names. The manifest is written last and lists only files
from successful tasks, so at worst a lost executor leaves orphaned files.
"""

import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygauge.llm.batches import (
    build_binary_array,
    sizes_to_offsets,
    slice_by_size,
    slice_texts_by_bytes,
)
from citygauge.llm.frames import BLOCK_SIZE, decode_blocks, encode_blocks
from citygauge.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from citygauge.llm.words import sanitize_text
from citygauge.session import get_qualified_uri, materialize

_MAGIC = b"CGPFOR01"
_TRAILER_FORMAT = "<qq8s"
_INDEX_DTYPE = np.dtype("<i8")
_IDS_PER_READ = 1 << 19
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, first_token long"


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    encoder: TextEncoder,
    percentile: float = 95,
    file_tokens: int = 1 << 27,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize all texts and write the token ids to a new `folder`, in ascending document id order.

    Executors must be able to access the folder through an Arrow file system. Files roll over soon
    after reaching `file_tokens` tokens; a document is never split across files. A null or empty text
    is stored as just the end id. Rows with a null id are dropped. Rows with duplicate ids are all
    kept, ordered by text. Other columns are ignored, and empty input produces an empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    uri = get_qualified_uri(docs_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        writer = None
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"]):
                writer = writer or _FileWriter(
                    uri, partition_id, token_offset, percentile
                )
                token_ids, offsets = encoder(batch["text"][row_slice])
                writer.append(
                    batch["doc_id"][row_slice].to_numpy().copy(),
                    token_ids,
                    np.diff(offsets),
                )
                token_offset += len(token_ids)
                if writer.n_tokens >= file_tokens:
                    yield writer.close()
                    writer = None
        if writer:
            yield writer.close()

    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    ).where("doc_id IS NOT NULL")
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    files_df = materialize(
        sorted_df.mapInArrow(write_partition, f"part long, {_MANIFEST_SCHEMA}")
    )

    # There is only one row per shuffle partition, so a single-partition window is safe.
    totals_df = files_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offset = F.sum("total").over(
        Window.partitionBy(F.lit(0)).orderBy("part")
    ) - F.col("total")
    manifest_df = files_df.join(
        F.broadcast(totals_df.select("part", partition_offset.alias("before"))), "part"
    )
    manifest_df.selectExpr(
        "file", "n_documents", "n_tokens", "before + first_token AS first_token"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**62
) -> DataFrame:
    """Return ``(doc_id, start, ids)`` for documents whose stream offset is in ``[start, stop)``.

    Only the files and blocks containing those documents are read.
    """
    uri = get_qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(
                    uri, entry["file"], entry["first_token"], start, stop
                )

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    manifest_df = manifest_df.where(
        f"first_token < {stop} AND first_token + n_tokens > {start}"
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = manifest_df.repartitionByRange(n_partitions, "first_token")
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class _FileWriter:
    """Streaming token file writer that flushes blocks as they fill and keeps the indexes in memory."""

    def __init__(self, folder: str, part: int, first_token: int, percentile: float):
        self.n_tokens = 0
        self._name = (
            f"tokens-{part:06d}-{first_token:012d}-{uuid.uuid4().hex[:12]}.pfor"
        )
        self._part = part
        self._first_token = first_token
        self._percentile = percentile
        file_system, path = _open_folder(folder)
        file_system.create_dir(path)
        self._stream = file_system.open_output_stream(f"{path}/{self._name}")
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._block_sizes = []
        self._doc_ids = []
        self._doc_sizes = []

    def append(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, doc_sizes: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids)
        self._doc_sizes.append(doc_sizes)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            token_ids, [len(token_ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def close(self) -> pa.RecordBatch:
        """Flush pending tokens, write the indexes and trailer, and return the file's manifest row."""
        self._write_blocks(self._pending)
        block_sizes = np.concatenate(self._block_sizes)
        doc_ids = np.concatenate(self._doc_ids)
        for index in (
            sizes_to_offsets(block_sizes),
            doc_ids,
            sizes_to_offsets(np.concatenate(self._doc_sizes)),
        ):
            self._stream.write(index.astype(_INDEX_DTYPE))
        self._stream.write(
            struct.pack(_TRAILER_FORMAT, len(block_sizes), len(doc_ids), _MAGIC)
        )
        self._stream.close()
        return pa.record_batch(
            {
                "part": [self._part],
                "file": [self._name],
                "n_documents": [len(doc_ids)],
                "n_tokens": [self.n_tokens],
                "first_token": [self._first_token],
            }
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        if len(token_ids):
            data, block_sizes = encode_blocks(token_ids, self._percentile)
            self._stream.write(data)
            self._block_sizes.append(block_sizes)


def _read_file(
    folder: str, file_name: str, first_token: int, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = _open_folder(folder)
    with file_system.open_input_file(f"{path}/{file_name}") as file:
        index_end = max(file.size() - struct.calcsize(_TRAILER_FORMAT), 0)
        trailer = file.read_at(file.size() - index_end, index_end)
        if not trailer.endswith(_MAGIC):
            raise ValueError(f"{file_name} is cut short or no token file")
        n_blocks, n_docs, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        index_bytes = (n_blocks + 2 * n_docs + 2) * _INDEX_DTYPE.itemsize
        indexes = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), _INDEX_DTYPE
        )
        block_offsets, doc_ids, doc_offsets = np.split(
            indexes, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

        start_doc, stop_doc = np.searchsorted(
            first_token + doc_offsets[:-1], [start, stop]
        )
        doc_ids, doc_offsets = (
            doc_ids[start_doc:stop_doc],
            doc_offsets[start_doc : stop_doc + 1],
        )
        for doc_slice in slice_by_size(np.diff(doc_offsets), _IDS_PER_READ):
            token_offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
            first_block = token_offsets[0] // BLOCK_SIZE
            byte_offsets = block_offsets[
                first_block : (token_offsets[-1] - 1) // BLOCK_SIZE + 2
            ]
            data = np.frombuffer(
                file.read_at(byte_offsets[-1] - byte_offsets[0], byte_offsets[0]),
                np.uint8,
            )
            token_ids = decode_blocks(data, byte_offsets[:-1] - byte_offsets[0]).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_slice],
                    "start": first_token + token_offsets[:-1],
                    "ids": build_binary_array(
                        token_offsets - first_block * BLOCK_SIZE, token_ids
                    ),
                }
            )
