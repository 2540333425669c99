"""Token files: one zstandard frame for each document and a trailing seek table.

Layout of a file, which any zstandard reader can decompress as a whole:

* a frame for each document, holding its ids as little-endian unsigned 32-bit
  integers;
* a skippable frame with the documents' ids (signed 64-bit; the lowest value
  stands for null);
* a skippable frame with the seek table of the zstandard seekable format:
  compressed size, size and checksum (the low half of XXH64) of each frame,
  then the frame count, a descriptor byte and a magic number.

A reader takes the table from the end of the file and decompresses only the
frames it is asked for.  Tasks write files under names of their own, and the
index lists those of finished tasks, so files of lost executors are ignored.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imageframe.llm.library_tokens import word_tokenizer

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = -(2**63)


def write_frames(sink, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write a token file to an open stream; the number of documents and of ids."""
    pack, ids, table = zstandard.ZstdCompressor(level=1), [], []
    for doc_id, data in documents:
        frame = pack.compress(data)
        sink.write(frame)
        ids.append(NO_ID if doc_id is None else doc_id)
        table.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
    names, entries = np.array(ids, "<i8").tobytes(), np.array(table, ENTRY)
    sink.write(struct.pack("<II", SKIPPABLE, len(names)) + names)
    sink.write(struct.pack("<II", SEEK_TABLE, entries.nbytes + 9) + entries.tobytes())
    sink.write(struct.pack("<IBI", len(table), 0x80, SEEKABLE))
    return len(table), int(entries["size"].sum(dtype=np.int64)) // 4


class TokenFile:
    """Random access to the documents of a token file, given a seekable stream."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2)
        count, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE:
            raise ValueError("not a token file: the seek table is missing")
        table = end - 9 - count * ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, count * ENTRY.itemsize), ENTRY)
        self.doc_ids = np.frombuffer(self._at(table - 8 - count * 8, count * 8), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.entries["stored"], dtype=np.int64)])

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(int(start))
        return self.source.read(int(size))

    def __len__(self) -> int:
        return len(self.entries)

    def read(self, frame: int) -> bytes:
        """The ids of the document at a position; raises when its checksum does not match."""
        entry = self.entries[frame]
        stored = self._at(self.starts[frame], entry["stored"])
        data = zstandard.ZstdDecompressor().decompress(stored, max_output_size=max(1, int(entry["size"])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {frame} is damaged")
        return data

    def find(self, doc_id: int) -> bytes | None:
        """The ids of the first document of that id, or None; only its frame is decompressed."""
        at = np.searchsorted(self.doc_ids, doc_id)
        return self.read(at) if at < len(self) and self.doc_ids[at] == doc_id else None


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int) -> DataFrame:
    """Encode every text, add ``end_id`` and write the ids in ascending ``doc_id`` order.

    Returns the index written beside the files: ``part``, ``path``,
    ``documents``, ``tokens`` and ``start``, the number of ids in all earlier
    files.  ``folder`` must be new and visible to all executors.  A null text
    counts as empty, null ids come first, and rows of equal id are ordered by
    their texts.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(definition).encode_texts, end_id.to_bytes(4, "little")
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"

        def documents():
            batch = first
            while batch is not None:
                for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                    yield doc_id.as_py(), ids + end
                batch = next(batches, None)

        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        with store.open_output_stream(name, compression=None) as sink:
            count, tokens = write_frames(sink, documents())
        yield pa.record_batch([[part], [path], [count], [tokens]], ["part", "path", "documents", "tokens"])

    spark = docs.sparkSession
    files = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(written, "part bigint, path string, documents bigint, tokens bigint")
    )
    files.write.parquet(f"{folder}/index")
    # One row for each file, so the running total stays small at any size of corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = spark.read.schema(files.schema).parquet(f"{folder}/index")
    return index.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Every document in the files of ``index``: ``doc_id``, ``start`` and ``token_ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    file = TokenFile(source)
                    starts = start + np.concatenate([[0], np.cumsum(file.entries["size"] // 4, dtype=np.int64)])
                    for at in range(0, len(file), 500):
                        rows = range(at, min(at + 500, len(file)))
                        ids = file.doc_ids[at : at + 500]
                        yield pa.record_batch(
                            [
                                pa.array(ids, pa.int64(), mask=ids == NO_ID),
                                pa.array(starts[at : rows.stop], pa.int64()),
                                pa.array([file.read(i) for i in rows], pa.binary()),
                            ],
                            ["doc_id", "start", "token_ids"],
                        )

    # A task for each file: a count given outright keeps Spark from merging tasks for their few rows.
    tasks = index.select("path", "start").repartition(max(1, index.count()))
    return tasks.mapInArrow(read, "doc_id bigint, start bigint, token_ids binary")
