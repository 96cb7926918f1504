"""Token ids of documents in seekable Zstandard files.

A file holds, in ascending ``doc_id`` order:

1. one independent Zstandard frame per document, its ids as little-endian
   unsigned integers of 2 or 4 bytes;
2. a skippable frame with the width and every ``doc_id`` (signed 64 bit);
3. the seek table of the public seekable format: a skippable frame with each
   frame's compressed size, plain size and checksum (the low 32 bits of its
   plain bytes' xxh64), then the number of frames and the format's magic number.

A reader loads the two tables at the end of a file and then decompresses only
the frames of the documents it wants. Ordinary Zstandard tools skip the tables.

Writing sorts documents by range, so a file covers a range of ids and no task
needs more than its own range. Each attempt of a task writes files under new
names and returns them as rows; only the files of attempts that Spark accepted
reach the manifest, so a lost executor leaves no trace in the result.

Null texts count as empty. A null ``doc_id`` sorts first and is stored as the
smallest 64-bit integer. Rows that share a ``doc_id`` are all kept, ordered by
text. An empty table gives an empty manifest. Other columns are ignored.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.llm.storage import keyed_texts, open_folder, real_id
from pricetrail.llm.tokenization import text_encoder

SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
DOCUMENT_TABLE = 0x184D2A50
HAS_CHECKSUMS = 0x80
FILE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20

MANIFEST = "part int, file_no int, file string, n_documents long, n_tokens long"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


class TokenFileWriter:
    """Writes one file, a frame per document; ``close`` adds the tables."""

    def __init__(self, stream, width: int, level: int = 3):
        self._stream, self._width = stream, width
        self._zstd = zstandard.ZstdCompressor(level=level)
        self._doc_ids: list[int] = []
        self._frames: list[tuple[int, int, int]] = []
        self.size = self.n_tokens = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        """Append a document; ``ids`` are 32-bit little-endian integers."""
        plain = ids
        if self._width == 2:
            wide = np.frombuffer(ids, dtype="<u4")
            if len(wide) and wide.max() > 0xFFFF:
                raise ValueError(f"document {doc_id} has ids beyond 2 bytes")
            plain = wide.astype("<u2").tobytes()
        frame = self._zstd.compress(plain)
        self._stream.write(frame)
        self._frames.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self._doc_ids.append(doc_id)
        self.size += len(frame)
        self.n_tokens += len(ids) // 4

    def __len__(self) -> int:
        return len(self._doc_ids)

    def close(self) -> None:
        ids = struct.pack("<I", self._width) + np.array(self._doc_ids, dtype="<i8").tobytes()
        self._stream.write(struct.pack("<II", DOCUMENT_TABLE, len(ids)) + ids)
        table = np.array(self._frames, dtype="<u4").tobytes()
        self._stream.write(struct.pack("<II", SEEK_TABLE, len(table) + 9) + table
                           + struct.pack("<IBI", len(self._frames), HAS_CHECKSUMS, SEEKABLE))
        self._stream.close()


class TokenFileReader:
    """Reads documents of one file by position or by ``doc_id``."""

    def __init__(self, stream):
        self._stream = stream
        self._zstd = zstandard.ZstdDecompressor()
        end = stream.size()
        n, flags, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a seekable token file")
        table = end - 9 - 12 * n
        frames = np.frombuffer(self._at(table, 12 * n), dtype="<u4").reshape(n, 3)
        self._sizes, self._checks = frames[:, :2].astype(np.int64), frames[:, 2]
        self._offsets = np.concatenate([[0], np.cumsum(self._sizes[:, 0])])
        self._width, = struct.unpack("<I", self._at(int(self._offsets[-1]) + 8, 4))
        self.doc_ids = np.frombuffer(self._at(int(self._offsets[-1]) + 12, 8 * n), dtype="<i8")
        self.lengths = self._sizes[:, 1] // self._width

    def _at(self, offset: int, length: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(length)

    def _plain(self, k: int, frame: bytes) -> bytes:
        size = int(self._sizes[k, 1])
        plain = self._zstd.decompress(frame, max_output_size=size) if size else b""
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self._checks[k]:
            raise ValueError(f"frame {k} is damaged")
        return plain if self._width == 4 else np.frombuffer(plain, "<u2").astype("<u4").tobytes()

    def ids_at(self, k: int) -> bytes:
        """Ids of the k-th document."""
        return self._plain(k, self._at(int(self._offsets[k]), int(self._sizes[k, 0])))

    def find(self, doc_id: int) -> list[bytes]:
        """Ids of every document stored under ``doc_id``."""
        lo, hi = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [self.ids_at(k) for k in range(lo, hi)]

    def __iter__(self) -> Iterator[bytes]:
        """Ids of all documents in order, reading a few MB at a time."""
        k, n = 0, len(self.doc_ids)
        while k < n:
            stop = max(k + 1, int(np.searchsorted(self._offsets, self._offsets[k] + BATCH_BYTES)))
            stop = min(stop, n)
            start = int(self._offsets[k])
            held = self._at(start, int(self._offsets[stop]) - start)
            for j in range(k, stop):
                yield self._plain(j, held[self._offsets[j] - start:self._offsets[j + 1] - start])
            k = stop


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, cut: str,
                      end_id: int | None = None, width: int = 2) -> DataFrame:
    """Encode whole texts and write them under ``folder``; returns the manifest.

    ``tokenizer`` is a tokenizer file and ``cut`` its kind (see
    ``tokenization``); ``end_id`` is appended to every document. ``width`` is 2
    for vocabularies of at most 65,536 ids, else 4.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer, cut)
        files, root = open_folder(folder)
        part, file_no, writer, name = TaskContext.get().partitionId(), 0, None, ""

        def closed() -> pd.DataFrame:
            writer.close()
            return pd.DataFrame({"part": [part], "file_no": [file_no], "file": [name],
                                 "n_documents": [len(writer)], "n_tokens": [writer.n_tokens]})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), encoder.encode(batch["text"])):
                if writer is None:
                    name = f"tokens-{part:05d}-{file_no:03d}-{uuid.uuid4().hex[:12]}.zst"
                    writer = TokenFileWriter(files.open_output_stream(
                        f"{root}/{name}", compression=None), width)
                writer.add(doc_id, ids + end)
                if writer.size >= FILE_BYTES:
                    yield closed()
                    writer, file_no = None, file_no + 1
        if writer is not None:
            yield closed()

    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    (keyed_texts(docs).repartitionByRange("doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest"))
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files in document order, each with the ids before it (``start``)."""
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
            .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: its ids and how many ids precede it."""

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                with files.open_input_file(f"{root}/{name}") as stream:
                    reader = TokenFileReader(stream)
                    starts = start + np.cumsum(reader.lengths) - reader.lengths
                    held, size, done = [], 0, 0
                    for k, ids in enumerate(reader):
                        held.append(ids)
                        size += len(ids)
                        if size >= BATCH_BYTES or k + 1 == len(reader.doc_ids):
                            yield pd.DataFrame({
                                "doc_id": reader.doc_ids[done:k + 1], "start": starts[done:k + 1],
                                "n_tokens": reader.lengths[done:k + 1], "ids": held})
                            held, size, done = [], 0, k + 1

    manifest = read_manifest(spark, folder).select("file", "start")
    tasks = max(1, manifest.count())
    return manifest.repartition(tasks).mapInPandas(read, TOKENS).select(
        real_id(), "start", "n_tokens", "ids")
