"""Secrets in whole texts: known forms, and strings that look random.

Known forms are assignments to secret-like names, cloud access keys and long
hexadecimal numbers.  Other long strings of letters and digits are put to a battery
of randomness tests over the alphabet of the encoding they seem to use: chi-squared
uniformity, runs about the middle of the alphabet, and serial correlation.  Names,
paths and identifiers are far from random and fail one of them.

A corpus has very many such strings, and short ones fail less clearly.  So for
every class of length the rejections follow the Benjamini-Hochberg rule over the whole
corpus, taken from a histogram of p-values.  Strings that are not rejected are reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.tokens import row_slices
from fleetline.session import materialize

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

# Pattern, group that counts, and its least length.
FORMS = (
    (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    (re.compile(r"[0-9a-f]+"), 0, 32),
)
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_-])")

# Alphabets by name, most restricted first; a string uses the first that holds it.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_PLACES = {name: {c: k for k, c in enumerate(letters)} for name, letters in ALPHABETS.items()}

# Runs that one alphabet holds, for strings that join several by the signs of another.
_PARTS = (re.compile(r"[A-Za-z0-9_-]{20,}={0,2}"), re.compile(r"[A-Za-z0-9+/]{20,}={0,2}"))

# A random string lacks digits less often than this: then it is a word, not a string of its alphabet.
NO_DIGITS_CHANCE = 0.002

FALSE_DISCOVERY_RATE = 0.05
P_BINS = 400  # of p-values, twenty to a power of ten


def _normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _alphabet(text: str) -> dict[str, int] | None:
    return next((p for p in _PLACES.values() if all(c in p for c in text)), None)


def readings(text: str) -> list[tuple[int, int]]:
    """(start, end) of what may be one encoded string: all of ``text``, or its long parts if no alphabet holds it.

    A path before a base64url token has signs that the token can't have, and the other way round.
    """
    if _alphabet(text.rstrip("=")):
        return [(0, len(text))]
    return sorted({m.span() for part in _PARTS for m in part.finditer(text)})


def randomness(text: str) -> float | None:
    """p-value of "``text`` is random" over its encoding's alphabet; None without letters,
    or if digits are missing that a random string would have.

    The least of the three tests counts, times three.
    """
    text = text.rstrip("=")
    if not any(map(str.isalpha, text)):
        return None
    places = _alphabet(text)
    if places is None:
        return 0.0
    size, n = len(places), len(text)
    if not any(map(str.isdigit, text)) and (sum(not c.isdigit() for c in places) / size) ** n < NO_DIGITS_CHANCE:
        return None
    values = [places[c] for c in text]
    # uniformity, over so many equal parts of the alphabet that each expects three signs or more
    parts = max(2, min(size, n // 3))
    counts, widths = [0] * parts, [0] * parts
    for v in values:
        counts[v * parts // size] += 1
    for v in range(size):
        widths[v * parts // size] += 1
    chi2 = sum((c - n * w / size) ** 2 / (n * w / size) for c, w in zip(counts, widths))
    df = parts - 1
    uniform = _normal_tail(((chi2 / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df)))
    # runs of the upper and lower half of the alphabet
    high = [v >= size / 2 for v in values]
    up, runs = sum(high), 1 + sum(a != b for a, b in zip(high, high[1:]))
    expected = 1 + 2 * up * (n - up) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    in_runs = 2 * _normal_tail(abs(runs - expected) / spread)
    # correlation of neighbours
    mean = sum(values) / n
    total = sum((v - mean) ** 2 for v in values) or 1e-9
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / total
    in_series = 2 * _normal_tail(abs(serial) * math.sqrt(n))
    return min(1.0, 3 * min(uniform, in_runs, in_series))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the known forms, in order."""
    found = []
    for kind, (pattern, group, least) in enumerate(FORMS):
        # long hexadecimal runs are searched directly, which gives the same spans
        for m in (_LONG_HEX if KINDS[kind] == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def other_strings(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
    """(start, end, p-value) of long strings that overlap no known span."""
    found, starts = [], [s for s, _, _ in known]
    furthest = [max(e for _, e, _ in known[: k + 1]) for k in range(len(known))]
    for m in _CANDIDATE.finditer(text):
        for a, b in readings(m[0]):
            start, end = m.start() + a, m.start() + b
            k = bisect_left(starts, end) - 1
            if (k < 0 or furthest[k] <= start) and (p := randomness(text[start:end])) is not None:
                found.append((start, end, p))
    return found


def _length_class(start: int, end: int) -> int:
    """Classes of length that double: 16 to 31, 32 to 63, 64 to 127, and so on."""
    return (end - start).bit_length() - 1


def _p_bin(p: float) -> int:
    return min(P_BINS - 1, math.floor(-20 * math.log10(max(p, 1e-300))))


def rejection_bins(histogram: list[tuple[int, int, int]], rate: float) -> dict[int, int]:
    """For each class of length, the least bin whose strings are rejected as not random.

    ``histogram`` has (class, bin, count).  Going from the smallest p-values, the
    last bin k with p_k <= rate * (strings so far) / (all strings) closes the rejections.
    """
    least = {}
    for length in {h[0] for h in histogram}:
        bins = sorted(((b, n) for c, b, n in histogram if c == length), reverse=True)
        total, so_far, cut = sum(n for _, n in bins), 0, P_BINS
        for b, n in bins:
            so_far += n
            if 10 ** (-b / 20) <= rate * so_far / total:
                cut = b
        least[length] = cut
    return least


def _scanned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, known, others): known spans, and other strings with their class of length and bin of p-value."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, 1):
                known, others = [], []
                for text in rows.column(1).to_pylist():
                    spans = known_spans(text) if text else []
                    known.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
                    strings = other_strings(text, spans) if text else []
                    others.append([{"start": a, "end": b, "length": _length_class(a, b), "bin": _p_bin(p)} for a, b, p in strings])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(known, _KNOWN), pa.array(others, _OTHERS)], ["id", "known", "others"]
                )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known, others = "array<struct<start:int,end:int,kind:int>>", "array<struct<start:int,end:int,length:int,bin:int>>"
    return texts.mapInArrow(scan, f"id long, known {known}, others {others}")


def _cuts(scanned: DataFrame, rate: float) -> dict[int, int]:
    """``rejection_bins`` of all strings of a corpus."""
    histogram = scanned.select(F.inline("others")).groupBy("length", "bin").count()
    return rejection_bins([tuple(r) for r in histogram.collect()], rate)  # some thousand rows at most


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row: spans of (start, end, kind), in code points, end exclusive.

    Spans are in order of start, then kind (its place in ``KINDS``).  Null and empty texts have none.
    """
    found = materialize(_scanned(docs, id_col, text_col))
    cuts = _cuts(found, rate)
    random = F.col("others")
    if cuts:
        cut = F.create_map(*(F.lit(x) for pair in cuts.items() for x in pair))
        random = F.filter(random, lambda s: s["bin"] < cut[s["length"]])
    added = F.transform(random, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(3).alias("kind")))
    in_order = lambda a, b: F.when((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["kind"] < b["kind"])), -1).otherwise(1)
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat("known", added), in_order).alias("spans"))


_KNOWN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))
_OTHERS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("length", pa.int32()), ("bin", pa.int32())]))


def span_list(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: str, cuts: dict[int, int], mark: str) -> str:
    """``text`` with its known spans, and the strings that ``cuts`` don't reject, replaced by ``mark``."""
    known = known_spans(text)
    random = [(a, b) for a, b, p in other_strings(text, known) if _p_bin(p) < cuts[_length_class(a, b)]]
    kept, at = [], 0
    for start, end in sorted([(a, b) for a, b, _ in known] + random):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of ``find_secrets`` replaced by ``mark``; no row goes.

    Texts are scanned twice, for the cuts and to replace, so ids play no part.
    """
    cuts = _cuts(_scanned(docs, id_col, text_col), FALSE_DISCOVERY_RATE)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        done = [pa.array([], pa.string())]
        for rows in row_slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0):
            done.append(pa.array([redact(t, cuts, mark) if t else t for t in rows.column(0).to_pylist()], pa.string()))
        return pa.concat_arrays(done)

    return docs.withColumn(text_col, clean(F.col(text_col)))
