"""SentencePiece ids against the sentencepiece library, and texts after a round trip."""

import random

from fleetline.llm import sentencepieces
from fleetline.llm.tokens import tokenizer_file
from fleetline.session import share_package

ODD = ["", " ", "  ", "a  b ", "\n\n", "\0a", "ﬁ é", "▁a▁▁", "<s></s><unk>", "<0x0A>", "\r\n\t", "🙂🙂", "﻿a", "x" * 3000, " " * 300, "中文 字", "a.”b,ñ.c"]


def test_ids_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    share_package(spark)
    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    signs = "abcdefghijklmnop ethanoisr  \n\t▁中é́🙂͸\0ABC0123<>/sx”.,ñÃ"
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (7, "twice"), (9000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids")
    found = sentencepieces.decode_ids(sentencepieces.encode_texts(table, path, end_id=2), path).collect()
    mine = sorted((r.doc_id is not None, r.doc_id, r.ids, r.text) for r in found if r.doc_id is not None)
    expected = []
    for i, text in rows:
        ids = library.encode(text or "") + [2]
        expected.append((i is not None, i, ids, library.decode(ids)))
    assert mine == sorted(e for e in expected if e[0])
    assert [r.text for r in found if r.doc_id is None] == ["no id"]
    assert sentencepieces.encode_texts(table.limit(0), path).count() == 0
