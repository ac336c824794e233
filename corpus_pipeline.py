"""From raw documents to token ids for training, in five stored stages.

Every stage takes the session, the documents that the stage before left, and
the folder of the tables.  All but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import byte_bpe, credentials, mixing, quality, simhash
from leadlens.llm.queries import tokenizer_file
from leadlens.llm.rows import read_documents
from leadlens.session import scratch_path


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.keep_one(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by marks."""
    return credentials.mask_credentials(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, or parts of them, once or more until every source has its target share."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text; ``exact`` tells that they decode to the same bytes."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = docs.select("doc_id", "source", "lang", "text", byte_bpe.encode(F.col("text"), path).alias("ids"))
    exact = byte_bpe.decode(F.col("ids"), path).eqNullSafe(F.encode("text", "UTF-8"))
    return encoded.withColumn("exact", exact).select("doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids", "exact")


STAGES = [
    ("quality rules", drop_bad_documents),
    ("near copies", drop_near_copies),
    ("credentials", mask_credentials),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents.

    Each stage's result is written under ``spark.checkpoint.dir`` and read
    again, so a failure repeats one stage at most.
    """
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
