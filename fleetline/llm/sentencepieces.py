"""Encoding and decoding with the merge-type (BPE) models of SentencePiece, exactly.

A text has one valid encoding: the one that merging its characters by score ends in.
It is also the only one in which every two neighbours are compatible, that is, merging
the characters of both ends in the same two pieces.  So the encoder takes the longest
piece at each place, found for all places at once by an Aho-Corasick automaton, and
falls back to shorter ones until the piece suits the one before it.  Where none does,
the place is marked as failed in a bitfield, and the piece before it is chosen again.

Usual models have no piece that reaches across the start of a word, so a word always has
the same ids: texts are cut into words, every distinct one of a slice of texts is encoded
once, and ids are put back by position.  Memory is bounded by the slice or one longer text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.tokens import row_slices

# Words, and pairs of pieces, that a process remembers; it starts anew beyond that.
REMEMBERED = 150_000
# Text bytes encoded at once inside a task.
TEXT_BYTES = 4 << 20
# Longer words are encoded each time, so that memory stays bounded.
LONGEST_REMEMBERED = 64

SPACE = "▁"  # how models write a space
LETTER, SIGN = "[0-9A-Za-zÀ-ÿ]", r"[\x00-\x1F!-/:-@\[-`{-\x7F]"  # Latin letters and digits; ASCII signs
# The same for the bytes of a text: 1 letter, 2 sign, 4 space, 8 anything else.
_BYTES = [chr(b) for b in range(128)]
KINDS = np.array([4 if c == " " else 2 if re.match(SIGN, c) else 1 for c in _BYTES] + [8] * 128, np.uint8)
LATIN = 0xC3  # first byte of À to ÿ


def _load(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class MergeEncoder(dict):
    """Maps a word, as it is in the normal form of a text, to its ids: 32-bit integers, as bytes."""

    def __init__(self, path: str):
        super().__init__()
        model = _load(path)
        probe = " ﬁ  é "
        if model.decode(model.encode(probe)) != probe:
            raise ValueError("only models that keep texts as they are can be used")
        usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i).replace(SPACE, " "): i for i in usual}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.first_byte = model.piece_to_id("<0x00>")
        # For each piece, what stands at its left and right end while it is merged, each with
        # the score of the merge that takes it up next.
        self.ends: dict[str, tuple[list, list]] = {}
        # Pieces that merging never ends in are of no use to the encoder.
        self.automaton = ahocorasick.Automaton()
        reachable = [piece for piece in self.ids if self.merged(piece) == [piece]]
        for piece in reachable:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        known = set(reachable)
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in known), None) for p in reachable}
        # Texts are cut before spaces, and between letters and signs, if no piece reaches across.
        across = [piece.lstrip(" ") for piece in known]
        self.cut_spaces = not any(" " in piece for piece in across)
        self.cut_signs = self.cut_spaces and not any(re.search(f"{SIGN}{LETTER}|{LETTER}{SIGN}", piece) for piece in across)

    def merged(self, text: str) -> list[str]:
        """The pieces that merging ends in: always the best pair, the first of equal ones."""
        parts = list(text)
        edges = [([(c, None)], [(c, None)]) for c in parts]
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [whole := parts[k] + parts[k + 1]]
            (left, _), (_, right) = edges[k : k + 2]
            edges[k : k + 2] = [tuple([*end[:-1], (end[-1][0], best), (whole, None)] for end in (left, right))]
        if len(parts) == 1:
            self.ends[text] = edges[0]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of both ends in these two pieces.

        Merges at the border are gone through again, best first, to see if one across
        it would come before those that take up the parts beside it.
        """
        before, after = self.ends[left][1], self.ends[right][0]
        i = j = 0
        while True:
            (a, next_a), (b, next_b) = before[i], after[j]
            across = self.scores.get(a + b)
            if next_a is None and next_b is None:
                return across is None
            step_left = next_b is None or (next_a is not None and next_a >= next_b)
            soonest = next_a if step_left else next_b
            if across is not None and across >= soonest:
                return across == soonest and self.merged(left + right) == [left, right]
            if step_left:
                i += 1
            else:
                j += 1

    def pieces(self, text: str) -> list[str]:
        """The encoding of a text; characters without a piece stand for themselves."""
        if text in self.shorter:
            return [text]
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        pairs, shorter = self.pairs, self.shorter
        longest = {end - size: piece for end, (size, piece) in self.automaton.iter(text)}
        failed = None  # the bitfield, once a place has failed
        chosen: list[str] = []
        start = at = 0  # pieces before ``start`` are settled
        last, size = None, len(text)
        while at < size:
            piece = longest.get(at)
            if piece is None:  # an unknown character, which nothing merges with
                chosen.append(text[at])
                at += 1
                start, last = len(chosen), None
                continue
            while True:
                while piece is not None:
                    end = at + len(piece)
                    if failed is None or not failed[end >> 3] >> (end & 7) & 1:
                        if last is None:
                            break
                        suits = pairs.get((last, piece))
                        if suits is None:
                            suits = pairs[last, piece] = self.compatible(last, piece)
                        if suits:
                            break
                    piece = shorter[piece]
                if piece is not None:
                    break
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = chosen.pop()
                at -= len(piece)
                last = chosen[-1] if len(chosen) > start else None
            chosen.append(piece)
            at, last = end, piece
        return chosen

    def __missing__(self, word: str) -> bytes:
        ids = array("i")
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.first_byte + b for b in piece.encode()])
        found = ids.tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in their normal form, and where each text's words begin and end."""
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.string()), SPACE, " ")
        texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
        ends = texts.buffers()[1], texts.offset * 4
        ends = np.frombuffer(ends[0], np.int32, len(texts) + 1, ends[1])
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        cut = np.zeros(len(data) + 1, bool)
        if self.cut_spaces and len(data):
            kinds = KINDS[data]
            if self.cut_signs:
                latin = np.flatnonzero(data == LATIN)
                kinds[latin] = kinds[latin + 1] = 1
            before, after = kinds[:-1], kinds[1:]
            cut[1:-1] = (after == 4) & (before != 4)
            if self.cut_signs:
                cut[1:-1] |= before | after == 3
        cut[ends] = True
        places = np.flatnonzero(cut).astype(np.int32)
        words = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data)))
        return words, np.searchsorted(places, ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the whole texts, and where each text's ids begin and end; null counts as empty."""
        words, bounds = self.split(texts)
        table = words.dictionary_encode()
        found = [self[word] for word in table.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *sizes]).astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32))
        )
        ends = np.concatenate([[0], np.cumsum(sizes[table.indices.to_numpy()])])
        return lists.take(table.indices).flatten().to_numpy(), ends[bounds]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> MergeEncoder:
    """The encoder of a model file, once per process."""
    return MergeEncoder(path)


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> pa.Array:
    """What each id stands for in a text, in order of ids; control ids stand for nothing."""
    model = _load(path)

    def meaning(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([i - model.piece_to_id("<0x00>")])
        if model.is_control(i):
            return b""
        return model.decode([i]).encode() if model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode()

    return pa.array([meaning(i) for i in range(model.get_piece_size())], pa.binary())


def encode_texts(
    docs: DataFrame, model_path: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, ids): the ids of every whole text, closed by ``end_id`` if given.

    Null counts as empty.  Rows that share an id are encoded each for itself.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model_path)
        for batch in batches:
            for rows in row_slices(batch, 1, TEXT_BYTES):
                ids, bounds = encoder.encode(rows.column(1))
                if end_id is not None:
                    ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, text): the texts that lists of ids stand for.

    Null ids give an empty text, and bytes that aren't UTF-8 become U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_bytes(model_path)
        for batch in batches:
            lists = pc.fill_null(batch.column(1), pa.scalar([], pa.list_(pa.int32())))
            joined = pieces.take(lists.flatten())
            ends = np.frombuffer(joined.buffers()[1], np.int32) if len(joined) else np.zeros(1, np.int32)
            data = memoryview(joined.buffers()[2] or b"")
            bounds = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()].tolist()
            # The first space is the model's own.
            begins = [a + (a < b and data[a] == 32) for a, b in zip(bounds, bounds[1:])]
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(begins, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
