"""Byte-level BPE encoding and decoding of whole texts through tables.

Spark cuts texts into words at places where the tokenizer's own pattern always
cuts.  Each batch then builds a table of its distinct words, encodes every one of
them once and puts the ids back by position.  Decoding joins ids with the table
of pieces: ``take`` on a binary array lines up the bytes of all ids, and a text
is the stretch between its first and last id.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.tokens import ids_of_words, load_tokenizer


def _byte_of_character() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=4)
def piece_table(path: str) -> pa.Array:
    """The bytes of every id, in order of ids."""
    tokenizer, byte = load_tokenizer(path), _byte_of_character()
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    return pa.array([bytes(byte[c] for c in n) for n in names], pa.binary())


def added_tokens(path: str) -> list[str]:
    """Strings that the tokenizer takes whole wherever they occur."""
    with open(path, encoding="utf-8") as f:
        return [t["content"] for t in json.load(f).get("added_tokens") or []]


def split_words(text: Column, whole: list[str]) -> Column:
    """Words with their leading space, runs of white space, and the strings in ``whole``.

    A space belongs to the word behind it.  Of a longer run, all but the last
    character stay together.
    """
    quoted = "|".join(re.sub(r"([^\w\s])", r"\\\1", w) for w in whole)
    first, inside = (f"{quoted}|", f"(?:(?!{quoted})\\S)++") if quoted else ("", r"\S++")
    before = f"\\s+(?={quoted}|\\z)|" if quoted else ""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"(?U){first} ?{inside}|{before}\\s+(?!\\S)|\\s+"), F.lit(0))


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): the ids of every whole text; null counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            ids, bounds = ids_of_words(tokenizer, batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    words = split_words(F.col(text_col), added_tokens(tokenizer_path))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), words.alias("words")).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids, text): bytes that aren't UTF-8 become U+FFFD; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_table(tokenizer_path)
        for batch in batches:
            lists = pc.fill_null(batch.column(1), pa.scalar([], pa.list_(pa.int32())))
            joined = pieces.take(lists.flatten())
            ends = np.frombuffer(joined.buffers()[1], np.int32) if len(joined) else np.zeros(1, np.int32)
            data = memoryview(joined.buffers()[2] or b"")
            bounds = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()].tolist()
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
