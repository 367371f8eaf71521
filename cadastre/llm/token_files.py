"""Token ids in compact binary files: blocks of ids split into planes.

A file is `MAGIC`, the compressed planes of each block, an index and a footer. A block of
ids is transposed: all lowest bytes first, then all second bytes, and so on (or the same by
single bits), and each plane is compressed with zstandard, which does far better on planes
than on whole ids. The index gives every plane's place and every document's length, so a
reader fetches only the blocks it wants.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastre.llm.tokens import pack_ids, text_encoder

MAGIC = b"IDPLANE1"
_FOOTER = struct.Struct("<QQQQ8s")  # index start, index size, blocks, documents, magic
FILE_SCHEMA = "part int, path string, n_ids bigint, n_docs bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The ids' byte planes, lowest first, or their 32 bit planes; a plane of zeros is empty."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little"), axis=0)
    return [plane.tobytes() if plane.any() else b"" for plane in np.ascontiguousarray(rows.T)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    size = n if len(planes) == 4 else -(-n // 8)
    rows = np.array([np.frombuffer(p, np.uint8) if p else np.zeros(size, np.uint8) for p in planes]).T
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=0, count=n), axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view("<u4").ravel()


class PlaneWriter:
    """Writes documents to an open binary stream, one block of ids at a time."""

    def __init__(self, stream, block_ids: int = 1 << 16, bits: bool = False):
        import zstandard

        self.stream, self.block_bytes, self.bits = stream, 4 * block_ids, bits
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.pending, self.at = bytearray(), len(MAGIC)
        self.blocks, self.doc_ids, self.lengths = [], [], []
        stream.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.pending += ids
        while len(self.pending) >= self.block_bytes:
            self._block(bytes(self.pending[: self.block_bytes]))
            del self.pending[: self.block_bytes]

    def _block(self, ids: bytes) -> None:
        planes = [self.compress(p) if p else b"" for p in to_planes(np.frombuffer(ids, "<u4"), self.bits)]
        self.stream.write(b"".join(planes))
        self.blocks.append([self.at, len(ids) // 4, *map(len, planes)])
        self.at += sum(map(len, planes))

    def close(self) -> None:
        if self.pending:
            self._block(bytes(self.pending))
        known = np.array([d is not None for d in self.doc_ids], np.uint8)
        index = self.compress(
            np.array(self.blocks, "<i8").tobytes()
            + np.array([d or 0 for d in self.doc_ids], "<i8").tobytes()
            + np.array(self.lengths, "<i8").tobytes()
            + known.tobytes()
        )
        self.stream.write(index)
        self.stream.write(_FOOTER.pack(self.at, len(index), len(self.blocks), len(self.doc_ids), MAGIC))
        self.stream.close()


def read_documents(source) -> Iterator[tuple[int | None, bytes]]:
    """Each document's id and token ids from a seekable stream, holding one block at a time."""
    import zstandard

    decompress = zstandard.ZstdDecompressor().decompress
    source.seek(0, 2)
    size = source.tell()
    source.seek(max(0, size - _FOOTER.size))
    tail = source.read(_FOOTER.size)
    if len(tail) < _FOOTER.size or tail[-8:] != MAGIC:
        raise ValueError("not a token file, or cut short")
    at, length, n_blocks, n_docs, _ = _FOOTER.unpack(tail)
    source.seek(at)
    index = decompress(source.read(length)) if length else b""
    wide = (len(index) - 17 * n_docs) // 8
    blocks = np.frombuffer(index, "<i8", wide).reshape(n_blocks, -1) if n_blocks else []
    doc_ids = np.frombuffer(index, "<i8", n_docs, 8 * wide)
    lengths = np.frombuffer(index, "<i8", n_docs, 8 * (wide + n_docs))
    known = np.frombuffer(index, np.uint8, n_docs, 8 * (wide + 2 * n_docs))
    held, used, block = bytearray(), 0, 0
    for doc_id, n, real in zip(doc_ids.tolist(), lengths.tolist(), known):
        while len(held) - used < 4 * n:
            del held[:used]
            used = 0
            start, n_ids, *sizes = blocks[block].tolist()
            source.seek(start)
            planes = [decompress(source.read(s)) if s else b"" for s in sizes]
            held += from_planes(planes, n_ids).tobytes()
            block += 1
        yield (doc_id if real else None), bytes(held[used : used + 4 * n])
        used += 4 * n


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int | None = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    bits: bool = False,
) -> DataFrame:
    """Write all texts' ids under `folder` in ascending id order; one row per file, in order.

    The folder must be one that every executor and the driver reach. Each attempt of a task
    writes a file of its own, and the returned list, itself stored as `folder`/files, names
    only those of the attempts that Spark accepted. A null text is empty; null ids come
    first and equal ids are ordered by text.
    """
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, writer = text_encoder(tokenizer_path).encode, b"" if end_id is None else pack_ids([end_id]), None
        path = f"{folder}/{uuid.uuid4().hex}.ids"
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if writer is None:
                    system, local = fs.FileSystem.from_uri(path)
                    writer = PlaneWriter(system.open_output_stream(local), bits=bits)
                writer.add(doc_id.as_py(), encode(text.as_py()) + end)
        if writer:
            writer.close()
            row = [[TaskContext.get().partitionId()], [path], [sum(writer.lengths)], [len(writer.lengths)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                names=["part", "path", "n_ids", "n_docs"],
            )

    ordered.mapInArrow(write, FILE_SCHEMA).write.parquet(f"{folder}/files")
    return token_files(docs.sparkSession, folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder in order."""
    return spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/files")


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """One row per document: its place in the stream of all ids, its length, checksum and ids.

    `start` counts the ids of all documents before it over all files. Without `with_ids` the
    ids are read and checked but not returned.
    """
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    n_files = max(1, files.count())
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before")).repartitionByRange(n_files, "before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]

        def table(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, local = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_file(local) as source:
                    for doc_id, ids in read_documents(source):
                        rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), ids if with_ids else None))
                        start += len(ids) // 4
                        size += len(ids) * with_ids
                        if len(rows) >= 5000 or size > 1 << 25:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    return placed.mapInArrow(read, DOCUMENT_SCHEMA)
