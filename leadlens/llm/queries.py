"""The operators of this package applied to whole stored tables.

Every function takes a session and the folder of the tables, and returns one
row per document (or per query and rank) with compact, comparable columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import (
    byte_bpe,
    class_model,
    credentials,
    language_id,
    licenses,
    mixing,
    nearest,
    phrases,
    prefix_trie,
    quality,
    sharding,
    simhash,
    token_counts,
)
from leadlens.llm.rows import read_documents
from leadlens.session import cut_lineage

SHARDS = 40


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in 40 shards by key, and tell where each goes when a shard is added."""
    placed = sharding.assign_shards(read_documents(spark, tables_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document, and judge it by the rules and by its host's record."""
    docs = read_documents(spark, tables_dir).select("doc_id", "source", "text")
    measured = cut_lineage(quality.measure(docs).select("doc_id", "source", "n_lines", *quality.MEASURES))
    judged = quality.judge(measured, quality.host_verdicts(measured, "source"), "source")
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "host_rate")


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")


def label_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, from whole phrases and from notices."""
    found = licenses.find_notices(read_documents(spark, tables_dir))
    whole = F.filter("places", lambda p: p.whole)
    starts = F.transform(whole, lambda p: p.first_word)
    return found.select(
        "doc_id",
        "n_words",
        F.size(whole).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        _labels(whole).alias("base_labels"),
        _labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.coverage)), F.lit(0.0)).alias("score"),
    )


def scan_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document; sources are the owners, documents the repositories."""
    found = credentials.find_credentials(read_documents(spark, tables_dir))
    general = [k[0] for k in credentials.GENERAL]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in general],
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(general))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"),
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text by byte-level BPE and decode it again; digests of the ids and of the decoded bytes."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), path).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(F.col("ids"), path))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


#: Texts of more tokens do not fit a training sequence.
SEQUENCE_TOKENS = 2048


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every text in bytes and tokens, and whether it exceeds a training sequence."""
    docs = read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest id of its group of near copies."""
    grouped = simhash.group_near_copies(read_documents(spark, tables_dir))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document, and the shards that get them."""
    return mixing.measure_mix(read_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken", F.array_join(F.col("shards").cast("array<string>"), ",").alias("shards"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every text, learned from two thirds of the labelled documents; the other third is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = read_documents(spark, tables_dir).withColumn("held_out", held_out)
    models = language_id.learn(docs.where("not held_out").select("text", "lang"))
    judged = cut_lineage(docs.select("doc_id", "held_out", (~held_out).alias("learned_from"), language_id.identify(F.col("text"), models).alias("found")).select("doc_id", "held_out", "learned_from", "found.*"))
    return language_id.mark_unlike(judged).select("doc_id", "held_out", F.col("lang").alias("lang_pred"), "score", "bits", "like_learned")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    return nearest.find_nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def _remainder(key: Column, parts: int) -> Column:
    """A key's part: the checksum of its decimal text, modulo the number of parts."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every text by words and by word classes, learned from six sevenths of the documents."""
    docs = read_documents(spark, tables_dir).select("doc_id", (_remainder(F.col("doc_id"), 7) == 2).alias("held_out"), "text")
    model, counts = class_model.learn(docs.where("not held_out").select("text"))
    scored = class_model.score(docs, model, counts)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return phrases.find_collocations(read_documents(spark, tables_dir))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared prefixes of all conversations, each starting with up to five turns of the first in its hundred."""
    turns = spark.read.parquet(os.path.join(tables_dir, "conversations.parquet"))
    conv = F.col("conv_id")
    return prefix_trie.prefix_trie(turns, conv - conv % 100, _remainder(conv, 6), 5)
