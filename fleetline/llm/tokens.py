"""Token ids of many texts through a table of distinct words.

A tokenizer that never merges across a word boundary gives a text the ids of its
words, one after the other.  So each batch of texts is cut into words, every
distinct word is encoded once, and the ids are put back by position with Arrow's
``take``.  Memory is bounded by the slice of texts, not by the corpus.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Text bytes handled at once inside a task; one longer text is handled alone.
SLICE_BYTES = 12 << 20

# Words and ids that a Python worker may remember from earlier texts.
KNOWN_BYTES = 16 << 20

# Bytes of a Parquet row group of texts; a task that writes holds one in memory.
ROW_GROUP_BYTES = 16 << 20


def limit_batches(spark: SparkSession) -> None:
    """Let batches of texts between Spark and Python hold ``SLICE_BYTES``, not 64 MB, unless the session says less.

    Both sides of every running task hold a batch, beside the memory that Spark manages.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(setting).removesuffix("b")) > SLICE_BYTES:
        spark.conf.set(setting, f"{SLICE_BYTES}b")


def limit_row_groups(spark: SparkSession) -> None:
    """Let tables of texts be written in row groups of ``ROW_GROUP_BYTES``, not 128 MB, unless the session names a size."""
    setting = "parquet.block.size"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(ROW_GROUP_BYTES))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a file, without truncation or padding, once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers live on and serve later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def row_slices(batch: pa.RecordBatch, column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts hold about ``max_bytes``; one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def encode_distinct(tokenizer, words: pa.Array, chunk: int = 8192) -> pa.ListArray:
    """One list of ids for each word."""
    lengths, ids = [np.zeros(1, np.int32)], [np.zeros(0, np.int32)]
    for start in range(0, len(words), chunk):
        found = [e.ids for e in tokenizer.encode_batch_fast(words.slice(start, chunk).to_pylist(), add_special_tokens=False)]
        lengths.append(np.fromiter(map(len, found), np.int32, len(found)))
        ids.append(np.fromiter((i for x in found for i in x), np.int32))
    offsets = np.cumsum(np.concatenate(lengths), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))


class KnownWords:
    """Ids of the words met in earlier texts, so that a word is seldom encoded twice.

    Starts anew when it holds more than ``max_bytes``.  For one tokenizer only.
    """

    def __init__(self, max_bytes: int = KNOWN_BYTES):
        self.max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def encode(self, tokenizer, words: pa.Array) -> pa.ListArray:
        """One list of ids for each of these distinct words."""
        words = words.cast(pa.string())
        places = pc.index_in(words, value_set=self.words)
        new = places.is_null()
        unknown = words.filter(new)
        places = places.to_numpy(zero_copy_only=False).copy()
        places[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(unknown))
        self.words = pa.concat_arrays([self.words, unknown])
        self.ids = pa.concat_arrays([self.ids, encode_distinct(tokenizer, unknown)])
        found = self.ids.take(pa.array(places.astype(np.int64)))
        if self.words.nbytes + self.ids.nbytes > self.max_bytes:
            self._forget()
        return found


@lru_cache(maxsize=4)
def known_words(path: str) -> KnownWords:
    """The words that this process remembers for the tokenizer of a file."""
    return KnownWords()


def ids_of_words(
    tokenizer, words: pa.ListArray, any_case: bool = False, known: KnownWords | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """All ids of texts given as lists of words, and where each text's ids begin and end.

    ``any_case`` says that the tokenizer lowers A-Z, so that words that differ in
    nothing else are encoded once.  Words that may hold a special token are left alone,
    and so are words beyond ASCII: some capitals compose with a mark only once lowered.
    Words that ``known`` remembers are not encoded again.
    """
    starts = words.offsets.to_numpy().astype(np.int64)
    table = words.flatten().dictionary_encode()
    distinct, places = table.dictionary, table.indices
    if any_case:
        plain = pc.and_not(pc.string_is_ascii(distinct), pc.match_substring(distinct, "<|"))
        lower = pc.if_else(plain, pc.ascii_lower(distinct), distinct).dictionary_encode()
        distinct, places = lower.dictionary, lower.indices.take(places)
    encoded = known.encode(tokenizer, distinct) if known else encode_distinct(tokenizer, distinct)
    placed = encoded.take(places)
    if not len(placed):
        return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
    begins = placed.offsets.to_numpy().astype(np.int64)
    return placed.flatten().to_numpy(zero_copy_only=False), begins[starts - starts[0]] - begins[0]


def ids_of_texts(
    tokenizer, texts: pa.Array, end_id: int | None = None, known: KnownWords | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and bounds of whole texts for a tokenizer that lowers case and drops white space.

    Null counts as empty.  With ``end_id``, that id closes every text.  Signs at
    the end of a word are set apart first, as such tokenizers do, so that the table
    of distinct words stays smaller.
    """
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([A-Za-z])([.,;:!?]+)(\s|$)", r"\1 \2\3")
    ids, bounds = ids_of_words(tokenizer, pc.ascii_split_whitespace(apart), any_case=True, known=known)
    if end_id is None:
        return ids, bounds
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
