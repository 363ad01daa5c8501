"""The operators of this subpackage over whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm import (
    bpe,
    clusters,
    exact_dedup,
    language,
    near_dedup,
    neighbours,
    packing,
    quality,
    secrets,
    sentencepieces,
    token_files,
)
from fleetline.llm.tokens import limit_batches, tokenizer_file
from fleetline.session import scratch_path, share_package


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_package(spark)
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, and the text's digest."""
    digest = F.sha2(exact_dedup.without_space(F.col("text")), 256)
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"), carry={"text_sha256": digest})


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then list what the files hold."""
    files = token_files.write_token_files(
        _table(spark, data_dir, "documents"), scratch_path(spark, "token-files"), tokenizer_file("word_bpe_49k.json"), end_id=2
    )
    return token_files.read_token_files(files)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", "ids"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates on two-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.filter(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and all spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.span_list(known), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_by_product(vectors, F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; sources are the hosts, their languages the paths."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality.score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids, with an end id, and of the text decoded from them."""
    path = tokenizer_file("piece_bpe_32k.model")
    docs = _table(spark, data_dir, "documents")
    decoded = sentencepieces.decode_ids(sentencepieces.encode_texts(docs, path, end_id=2), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", "ids"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster after five rounds from 40 vectors drawn by a hash of their ids."""
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = clusters.cluster_vectors(_table(spark, data_dir, "embeddings"), first=drawn)
    return found.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.concat_ws(",", "centroid"), 256).alias("centroid_sha256"),
    )
