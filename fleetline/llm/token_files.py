"""Token ids on disk: one zstandard frame per text, with a trailing seek table.

File layout (the public seekable format of zstandard, so ``zstd -d`` reads it):

* a frame per text, its ids as little-endian unsigned 32-bit integers;
* a skippable frame with the texts' ids: a byte each (1 = null), then 8 bytes each;
* a skippable frame with the seek table: per text the compressed size, the plain
  size and the low half of the ids' XXH64 checksum, then the footer.

A reader takes the table from the end of the file and then decompresses only the
frames it wants.  Files hold ascending ranges of document ids.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline.llm.tokens import ids_of_texts, known_words, load_tokenizer, row_slices
from fleetline.session import materialize

SKIPPABLE_IDS, SKIPPABLE_TABLE, SEEKABLE = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends texts to an open stream; ``close`` writes the tables."""

    def __init__(self, stream, level: int = 1):
        self.stream, self.packer = stream, zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.stream.write(frame)
        self.entries.append((len(frame), len(ids), checksum(ids)))
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        nulls = bytes(d is None for d in self.doc_ids)
        names = nulls + np.array([d or 0 for d in self.doc_ids], "<i8").tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE_IDS, len(names)) + names)
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE_TABLE, len(table)) + table)
        self.stream.close()


class TokenFile:
    """Random access to the texts of one file."""

    def __init__(self, path: str):
        system, name = _file_system(path)
        self.path, self.stream = path, system.open_input_file(name)
        end = self.stream.size()
        count, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = end - 9 - count * ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, count * ENTRY.itemsize), ENTRY)
        self.begins = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        names = self._at(table - 8 - 9 * count, 9 * count)
        numbers = np.frombuffer(names, "<i8", offset=count).tolist()
        self.doc_ids = [None if null else n for null, n in zip(names[:count], numbers)]
        self.unpacker = zstandard.ZstdDecompressor()

    def _at(self, start: int, length: int) -> bytes:
        self.stream.seek(start)
        return self.stream.read(length)

    def read(self, positions: Iterable[int]) -> Iterator[tuple[int | None, np.ndarray]]:
        """(doc_id, ids) of the texts at these positions of the file; fails on a wrong checksum."""
        for k in positions:
            ids = self.unpacker.decompress(self._at(int(self.begins[k]), int(self.entries["packed"][k])))
            if checksum(ids) != self.entries["check"][k]:
                raise ValueError(f"{self.path}: checksum of text {k} is wrong")
            yield self.doc_ids[k], np.frombuffer(ids, "<u4")

    def find(self, wanted: set[int]) -> Iterator[tuple[int | None, np.ndarray]]:
        """Only the texts with these ids."""
        return self.read(k for k, d in enumerate(self.doc_ids) if d in wanted)

    def close(self) -> None:
        self.stream.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write all texts, null as empty, in ascending id order; return the list of files.

    The list has path, first_id, n_docs and n_ids.  Each try of a task writes a
    file of its own name and only the files of successful tries are listed, so
    repeated tries do no harm.  Null ids come first; an empty table writes nothing.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, out, total, path = load_tokenizer(tokenizer_path), None, 0, ""
        for batch in batches:
            for rows in row_slices(batch, 1):
                ids, bounds = ids_of_texts(tokenizer, rows.column(1), end_id, known_words(tokenizer_path))
                ids, bounds = ids.astype("<u4"), bounds.tolist()
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.ids.zst"
                    system, name = _file_system(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = TokenFileWriter(system.open_output_stream(name, compression=None))
                for k, doc_id in enumerate(rows.column(0).to_pylist()):
                    out.add(doc_id, ids[bounds[k] : bounds[k + 1]].tobytes())
                total += len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "first_id": pa.array([out.doc_ids[0]], pa.int64()), "n_docs": [len(out.doc_ids)], "n_ids": [total]}
            )

    ordered = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    ordered = ordered.repartitionByRange("_id").sortWithinPartitions("_id")
    return materialize(ordered.mapInArrow(write, "path string, first_id long, n_docs long, n_ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every text in the listed files.

    ``start`` counts the ids of all texts before.  The running sum goes over the
    list of files, one row each.
    """
    order = Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)
    based = files.withColumn("base", F.coalesce(F.sum("n_ids").over(order), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                for first in range(0, len(file.doc_ids), 10_000):
                    docs, lengths, crcs = [], [], []
                    for doc_id, ids in file.read(range(first, min(first + 10_000, len(file.doc_ids)))):
                        docs.append(doc_id)
                        lengths.append(len(ids))
                        crcs.append(zlib.crc32(ids))
                    starts = start + np.cumsum(lengths) - lengths
                    start += sum(lengths)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs, pa.int64()), pa.array(starts), pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                file.close()

    # with a number, as Spark would merge the short list of files into one task
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = based.select("path", "base").repartition(tasks, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
