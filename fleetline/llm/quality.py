"""Quality of documents from their text and from the site that they come from.

A small logistic classifier gives each document's own evidence.  Sites are
judged by hierarchical empirical Bayes: the classifier's answers, or the labels where there
are any, are summed per path and per host in grouped aggregations; a host's posterior
shrinks towards the corpus, a path's towards its host, the more so the fewer
documents it has.  How strongly follows from how much hosts, and paths, differ.
The document's odds are then moved by those of its path against those of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.session import materialize

# Most labelled documents that the classifier is fitted on.
MAX_FIT_ROWS = 20_000

# Bounds of the prior's strength, in documents.
WEAKEST, STRONGEST = 2.0, 1000.0


def text_features(text: Column) -> dict[str, Column]:
    """Shares between 0 and 1 that tell prose from junk; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(text), r"\s+")
    count = F.greatest(F.size(words), F.lit(1))
    size = F.greatest(F.length(text), F.lit(1))
    return {
        "signs": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,;:'-]+", "")) / size,
        "capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / size,
        "digits": F.length(F.regexp_replace(text, r"[^0-9]+", "")) / size,
        "new_words": F.size(F.array_distinct(words)) / count / (1 + F.log10(count)),
        "repeats": 1 / F.greatest(F.size(F.array_distinct(words)), F.lit(1)) * F.log10(count),
        "short": 1 / count,
    }


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights, constant last, by Newton's method with a small ridge penalty on standardized columns."""
    middle, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    x = np.column_stack([(x - middle) / scale, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) / len(y) + penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(len(w))
        change = np.linalg.solve(curve, gradient)
        w -= change
        if np.abs(change).max() < 1e-8:
            break
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * middle / scale).sum())


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(sites: DataFrame, mean: Column) -> float:
    """Prior documents of a site, by the method of moments; one row leaves the grouping.

    Sites vary by their true difference plus p(1-p)/n from chance alone.
    """
    row = sites.agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2).alias("squares"),
        F.sum(mean * (1 - mean)).alias("chance"),
        F.sum(F.col("n") * mean * (1 - mean)).alias("spread"),
    ).first()
    if not row.n:
        return STRONGEST
    between = max((row.squares - row.chance) / row.n, 1e-12)
    return float(np.clip(row.spread / row.n / between - 1, WEAKEST, STRONGEST))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    threshold: float = 0.5,
) -> DataFrame:
    """(doc_id, own_score, site_score, score, kept) for every row of ``docs``.

    ``labels`` has the id and 0 or 1 of some documents; the classifier is fitted on the at most
    ``MAX_FIT_ROWS`` of them whose ids hash lowest.  Without two classes of labels every document
    scores alike.  Null hosts and paths are sites of their own.
    """
    features = text_features(F.col(text_col))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = known.filter("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
    rows = docs.select(
        F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), *(c.alias(f"f_{n}") for n, c in features.items())
    )
    rows = materialize(rows.join(known, "id", "left"))
    names = [f"f_{n}" for n in features]
    sample = rows.filter("label is not null").orderBy(F.xxhash64("id")).limit(MAX_FIT_ROWS).select(*names, "label").toPandas()
    weights = np.zeros(len(names) + 1)
    if sample["label"].nunique() > 1:
        weights = fit_logistic(sample[names].to_numpy(float), sample["label"].to_numpy(float))
    own = sum((F.col(n) * float(w) for n, w in zip(names, weights)), F.lit(float(weights[-1])))
    rows = rows.withColumn("own", 1 / (1 + F.exp(-F.greatest(F.least(own, F.lit(30.0)), F.lit(-30.0)))))

    paths = materialize(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(F.coalesce("label", "own")).alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = F.lit(float(total.good / total.n) if total.n else 0.5)
    of_host = _strength(hosts, overall)
    hosts = hosts.select("host", ((F.col("good") + of_host * overall) / (F.col("n") + of_host)).alias("of_host"))
    paths = paths.join(hosts, paths["host"].eqNullSafe(hosts["host"])).drop(hosts["host"])
    of_path = _strength(paths, F.col("of_host"))
    paths = paths.select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), ((F.col("good") + of_path * F.col("of_host")) / (F.col("n") + of_path)).alias("site")
    )
    judged = rows.join(paths, rows["host"].eqNullSafe(paths["_host"]) & rows["path"].eqNullSafe(paths["_path"]))
    score = 1 / (1 + F.exp(-(_logit(F.col("own")) + _logit(F.col("site")) - _logit(overall))))
    return judged.select(
        F.col("id").alias(id_col), F.col("own").alias("own_score"), F.col("site").alias("site_score"), score.alias("score"), (score >= threshold).alias("kept")
    )
