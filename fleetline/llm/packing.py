"""Best-fit packing of tokenized texts into sequences of a fixed length.

Texts are tokenized where they are read; only longer ones are cut.  The pieces
are packed by hierarchical rounds: each partition packs its own pieces by
best fit, nearly full sequences are finished, and the others go on as single
items to fewer partitions, where they are packed again by their total length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.tokens import SLICE_BYTES, ids_of_texts, known_words, load_tokenizer, row_slices
from fleetline.session import materialize

PIECE = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>"

# Items packed by one task; a task holds their lengths and members in memory.
ITEMS_PER_TASK = 40_000


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every text's ids with ``end_id``, cut at ``max_tokens``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            # Small slices take less memory, and cost little as known words are not encoded again.
            for rows in row_slices(batch, 1, SLICE_BYTES // 3):
                ids, bounds = ids_of_texts(tokenizer, rows.column(1), end_id, known_words(tokenizer_path))
                ids = ids.astype("<u4")
                lengths = np.diff(bounds)
                pieces = -(-lengths // max_tokens)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * max_tokens
                length = np.minimum(lengths[row] - start, max_tokens)
                first = bounds[row] + start
                crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(first.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """The bin of each item: the fullest open bin with room, else a new one.

    ``room`` has a bit for each amount of free space that some open bin has, so
    the tightest bin is found without a search through the bins.
    """
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    room, bins, placed = 0, 0, []
    for n in lengths:
        if fits := room >> n:
            space = n + (fits & -fits).bit_length() - 1
            at = free[space].pop()
            if not free[space]:
                room &= ~(1 << space)
        else:
            space, at, bins = capacity, bins, bins + 1
        placed.append(at)
        if space > n:
            free[space - n].append(at)
            room |= 1 << (space - n)
    return placed


def _pack_partition(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = list(batches)
        if not sum(b.num_rows for b in read):
            return
        items = pa.Table.from_batches(read).combine_chunks()
        used = items.column("used").to_numpy()
        members = items.column("members").chunk(0)
        place = np.array(best_fit(used.tolist(), capacity))
        order = np.argsort(place, kind="stable")
        bins = place[order]
        total = np.bincount(place, weights=used).astype(np.int64)
        # free space before each item within its sequence
        before = np.cumsum(used[order]) - used[order]
        base = before - np.repeat(before[np.searchsorted(bins, np.arange(len(total)))], np.bincount(place))
        moved = members.take(pa.array(order))
        sizes = np.diff(moved.offsets.to_numpy())
        fields = moved.flatten()
        columns = {f.name: fields.field(f.name) for f in fields.type}
        columns["offset"] = pa.array(columns["offset"].to_numpy() + np.repeat(base, sizes))
        merged = pa.StructArray.from_arrays(list(columns.values()), fields=list(fields.type))
        per_bin = np.bincount(bins, weights=sizes).astype(np.int32)
        offsets = np.concatenate([[0], np.cumsum(per_bin)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total), pa.ListArray.from_arrays(pa.array(offsets), merged)], ["used", "members"]
        )

    return pack


def pack_pieces(pieces: DataFrame, capacity: int, slack: int = 8, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """``pieces`` with sequence_id and offset, in few sequences of at most ``capacity``.

    A sequence with at most ``slack`` free places is finished at once.  The rest
    is packed again while that saves sequences; a round takes a quarter of the
    tasks of the one before, as long as a task's share stays near
    ``items_per_task``.  Nothing is dropped: what can't be filled stays as it is.
    """
    pieces = materialize(pieces)
    single = F.array(F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset")))
    items = pieces.select(F.col("length").alias("used"), single.alias("members"))
    done = items.filter(F.col("used") >= capacity - slack)
    left = items.filter(F.col("used") < capacity - slack)
    count, tasks, finished = left.count(), None, [done]
    while count:
        least = -(-count // items_per_task)
        tasks = least if tasks is None else max(least, tasks // 4)
        first = F.col("members")[0]
        dealt = left.repartition(tasks, F.xxhash64(first["doc_id"], first["piece"])).sortWithinPartitions(
            F.desc("used"), first["doc_id"], first["piece"]
        )
        bins = materialize(dealt.mapInArrow(_pack_partition(capacity), f"used long, members array<{PIECE}>"))
        finished.append(bins.filter(F.col("used") >= capacity - slack))
        left = bins.filter(F.col("used") < capacity - slack)
        before, count = count, left.count()
        if tasks == 1 or count > 0.98 * before:
            finished.append(left)
            break
    packed = finished[0]
    for part in finished[1:]:
        packed = packed.unionByName(part)
    return packed.withColumn("sequence_id", F.monotonically_increasing_id()).select(
        "sequence_id", F.inline("members")
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, max_tokens: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text of ``docs``, null as empty, packed into sequences: one row per piece."""
    return pack_pieces(token_pieces(docs, tokenizer_path, end_id, max_tokens, id_col, text_col), max_tokens)
