"""Language of a text by compression.

For every language a zstandard compressor gets a dictionary of plain text of that
language.  A text belongs to the language whose dictionary packs it smallest.
If the second best is nearly as small, the answer is rejected.  Long texts are packed
in independent blocks, so that a dictionary saves as large a share of them as of short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.tokens import row_slices

UNKNOWN = "und"

# Most bytes of a text that are compressed at once, half a dictionary.
BLOCK_BYTES = 1 << 14

_OTHER = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Dictionary text of each language, and the compression level."""

    samples: tuple[tuple[str, bytes], ...]
    level: int = 9


def letters_only(text: str) -> str:
    """Lower-case letters; everything else becomes a single space."""
    return _OTHER.sub(" ", text.lower())


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = 150,
    dictionary_bytes: int = 1 << 15,
) -> LanguageModel:
    """Dictionaries from a bounded sample: about ``sample_texts`` texts a language.

    The sample takes the texts whose id hashes lowest; of those, at most
    ``dictionary_bytes`` in equal shares.  Rows without text or language
    are left out.  A table without labels gives a model without languages.
    """
    rows = labelled.select(
        F.xxhash64(id_col).alias("h"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).filter("lang is not null and text is not null and trim(text) != ''")
    sizes = rows.groupBy("lang").count()
    # hashes are even, so this share of their range holds about sample_texts texts
    share = F.least(F.lit(1.0), F.lit(float(sample_texts)) / F.col("count"))
    low = sizes.select("lang", (share * 2.0**64 - 2.0**63).alias("limit"))
    piece = F.substring("text", 1, dictionary_bytes // 8)
    chosen = rows.join(F.broadcast(low), "lang").filter("h <= limit").select("lang", "h", piece.alias("text"))
    texts: dict[str, list[tuple[int, str]]] = {}
    for r in chosen.collect():
        texts.setdefault(r.lang, []).append((r.h, r.text))
    samples = []
    for lang in sorted(texts):
        found = [letters_only(t).encode("utf-8", "replace") for _, t in sorted(texts[lang])]
        each = dictionary_bytes // len(found)
        samples.append((lang, b" ".join(t[: max(each, 600)] for t in found)[:dictionary_bytes]))
    return LanguageModel(tuple(samples))


@lru_cache(maxsize=2)
def _compressors(model: LanguageModel) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    settings = zstandard.ZstdCompressionParameters.from_level(
        model.level, min_match=3, write_content_size=0, write_checksum=0, write_dict_id=0
    )
    for lang, sample in model.samples:
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        made.append((lang, zstandard.ZstdCompressor(dict_data=words, compression_params=settings)))
    return made


def classify(text: str, model: LanguageModel) -> tuple[str, float]:
    """(language, score) of one text; the score is 1 - best size / second best size."""
    data = letters_only(text).encode("utf-8", "replace")
    count = max(1, -(-len(data) // BLOCK_BYTES))
    cuts = [len(data) * k // count for k in range(count + 1)]
    blocks = [data[a:b] for a, b in zip(cuts, cuts[1:])]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in _compressors(model))
    if len(sizes) < 2:
        return (sizes[0][1], 1.0) if sizes else (UNKNOWN, 0.0)
    return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


def judge(text: str | None, model: LanguageModel, min_margin: float) -> tuple[str, float, bool]:
    """(language, score, rejected) of one text; a model without languages rejects only texts without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, True
    lang, score = classify(text, model)
    return lang, score, bool(model.samples) and (lang == UNKNOWN or score < min_margin)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.003, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every whole text.

    Null texts and texts without a letter are ``und`` with score 0 and rejected.
    ``rejected`` also marks scores below ``min_margin``; their best language is
    still given.  Equal sizes go to the first language by name.  If the model has
    no languages, texts with letters are ``und`` too, but not rejected.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, 1):
                found = [judge(t, model, min_margin) for t in rows.column(1).to_pylist()]
                lang = pa.array([x for x, _, _ in found], pa.string())
                score = pa.array([s for _, s, _ in found], pa.float64())
                rejected = pa.array([r for _, _, r in found], pa.bool_())
                yield pa.RecordBatch.from_arrays([rows.column(0), lang, score, rejected], ["id", "lang_pred", "score", "rejected"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(predict, "id long, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)


def drop_unidentified(docs: DataFrame, model: LanguageModel, min_margin: float = 0.003, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose language is rejected, each judged by its own text."""

    @F.arrow_udf("boolean")
    def identified(texts: pa.Array) -> pa.Array:
        found = []
        for rows in row_slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0):
            found += [not judge(t, model, min_margin)[2] for t in rows.column(0).to_pylist()]
        return pa.array(found, pa.bool_())

    return docs.filter(identified(F.col(text_col)))
