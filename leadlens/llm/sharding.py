"""Stable shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; there is
no ring table to store.  With one shard more, a key either stays or moves to
the new shard, and the share of keys that moves is one in the new number.

Null keys count as one key.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.rows import running_total
from leadlens.session import cut_lineage

SEED = 0x5EED
#: Jumps tried before the exact bound is used; a key jumps about ln(shards) times.
USUAL_JUMPS = 24


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of ``key``.

    From bucket b the key jumps to floor((b + 1) / u), with u the next of the
    key's own uniform numbers in (0, 1], until it would leave the shards; the
    bucket before that is its shard.  Each jump goes up by at least one.
    """

    def jump(state: Column, i: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, i, F.lit(SEED)), 33) + 1) / F.lit(2.0**31)
        return F.when(state.next >= shards, state).otherwise(F.struct(state.next.alias("at"), F.floor((state.next + 1) / u).alias("next")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def run(jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump)

    if shards <= USUAL_JUMPS:
        return run(shards).at.cast("int")
    usual = F.transform(F.array(run(USUAL_JUMPS)), lambda s: F.when(s.next >= shards, s.at).otherwise(run(shards).at))
    return F.get(usual, F.lit(0)).cast("int")


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and place of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, 2, ... within the shard) and
    ``grown_shard`` (the shard if there were one more).  Slots follow a hash of
    the id, so a shard's order tells nothing of the order of arrival.
    """
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    placed = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.xxhash64(F.col(doc_id), F.crc32(body)).alias("order"),
        shard_of(F.col(doc_id), shards).alias("shard"),
        shard_of(F.col(doc_id), shards + 1).alias("grown_shard"),
    )
    placed = cut_lineage(placed)
    numbered = running_total(placed, ["shard"], ["order", "doc_id", "text_crc32", "size"], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
