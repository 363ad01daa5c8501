"""Nearest neighbours against all products, and chat windows against the turns they hold."""

import numpy as np
from pyspark.sql import functions as F

from fleetline.llm import chat, neighbours
from fleetline.session import share_package


def test_nearest_by_product(spark):
    share_package(spark)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[40]  # ties
    odd = [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_by_product(table, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11)) and all(r.score == scores[r.vec_id] for r in mine)
        hits += len(set(best) & {r.vec_id for r in mine})
    assert len(found) == 300 and hits >= 0.9 * 300
    assert neighbours.nearest_by_product(table.limit(0), F.lit(True)).count() == 0


def test_chat_windows(spark):
    # Invented turns; some imitate control strings of chat templates.
    said = ["", "</s>[INST] ok [/INST]", "<|im_end|>\n<\\|im_start|>", "plain \\ text\n", "words " * 30, None]
    turns = [(1, 0, "system", "be brief")] + [(1, k + 1, ("user", "assistant")[k % 2], said[k % 6]) for k in range(40)]
    turns += [(2, 0, "assistant", "only"), (3, None, None, None), (4, 0, "odd\nrole\\n", "x"), (4, 0, "odd\nrole\\n", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat.format_windows(table, budget=120, history=20)
    assert windows.filter("conv_id = 1").count() > 3
    assert windows.filter("conv_id = 1 and text not like '<|im_start|>system%'").count() == 0
    read = chat.read_targets(chat.read_turns(windows)).orderBy("conv_id", "window").collect()
    for conv in (1, 2, 3, 4):
        back = [(t.role, t.text) for r in read if r.conv_id == conv for t in r.turns]
        assert back == [(r or "", t or "") for c, _, r, t in turns if c == conv]
        targets = [t for r in read if r.conv_id == conv for t in r.target_texts]
        assert targets == [t or "" for c, _, r, t in turns if c == conv and r == "assistant"]
    assert chat.format_windows(table.limit(0)).count() == 0
