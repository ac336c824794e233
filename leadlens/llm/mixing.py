"""A training mix in which every source has its target share.

The documents of a source are laid end to end in an order given by a hash,
and cut into blocks of a fixed number of words.  The places of the mix are
dealt to output shards at random: the numbers of blocks that a shard gets
from the sources are a multinomial draw under the condition that all shards
together meet the targets.  Without that condition a small source would miss
its target by several percent.  A place of a source stands for a block by way of a pseudorandom
permutation, a new one for each pass over the source, and the blocks are
joined by number.  So no block comes a second time before all came once, and
the last block of a source is cut where its target is met.

A document goes to the place of the first block taken from it, in each pass
anew, and is not torn apart.  The mix is stored in the order of its places, so
a shard is a run of rows, and repeats of a document lie far apart.

A null or empty text has no words and nothing is taken from it.  Documents
without a source form a source of their own.  The same rows give the same mix
in any order.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.rows import fields, keyed, numbered, running_total, words_of
from leadlens.session import cut_lineage

BLOCK_WORDS = 1024
SHARD_BLOCKS = 8192
SEED = 42
#: Most times that a source is repeated.
MAX_PASSES = 3
#: Places that one task makes at a time.
PLACES_AT_ONCE = 10_000


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where ``index`` goes in the permutation of 0 to ``n`` - 1 that ``key`` names.

    A Feistel network permutes the next power of four; what falls outside
    ``n`` goes through it again until it falls inside.
    """
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype("u8")
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype("u8"), np.arange(len(index))
    key = key.astype("i8").view("u8")
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= n[todo].astype("u8")]
    return out.astype("i8")


def permute(index: Column, n: Column, key: Column) -> Column:
    @F.arrow_udf("long")
    def places(i: pa.Array, size: pa.Array, k: pa.Array) -> pa.Array:
        return pa.array(permuted(*(x.to_numpy(zero_copy_only=False) for x in (i, size, k))), pa.int64())

    return places(index.cast("long"), n.cast("long"), key.cast("long"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size): adds ``target``.

    Weights are 1, 2, 3, 1, ... in the order of the names, null last.  The
    targets share all words by weight, but none exceeds three times its
    source; the water level is the share per unit of weight at which the
    targets add up.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("most", MAX_PASSES * F.col("source_size"))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source"))
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    levels = levels.withColumn("level", F.max("level").over(everything))
    return levels.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def deal_places(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Every place of the mix: ``source``, ``pass``, ``block``, ``words`` (taken from the block's start), ``place``, ``n_places`` (of the mix), ``shard``."""
    size, want = F.col("source_size"), F.round("target").cast("long")
    blocks = F.ceil(size / block_words)
    rest = want - F.col("passes") * size
    planned = (
        targets.where((size > 0) & (want > 0))
        .withColumn("passes", F.expr("cast(round(target) as long) div source_size"))
        .withColumns({"blocks": blocks, "full": F.floor(size / block_words), "places": F.col("passes") * blocks + F.ceil(rest / block_words), "rest": rest})
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    planned = planned.withColumns({"before": F.sum("places").over(by_name) - F.col("places"), "all": F.sum("places").over(Window.partitionBy())})
    parts = planned.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(places - 1) div {PLACES_AT_ONCE}")))).repartition("source", "part")
    last = F.least((F.col("part") + 1) * PLACES_AT_ONCE, F.col("places")) - 1
    places = parts.withColumn("place", F.explode(F.sequence(F.col("part") * PLACES_AT_ONCE, last)))
    places = places.withColumns({"pass": F.expr("place div blocks"), "turn": F.expr("place % blocks")})
    key = F.xxhash64("source", "pass")
    # The short block at the end of a source comes last in every pass.
    block = F.when(F.col("turn") < F.col("full"), permute(F.least("turn", F.greatest(F.col("full") - 1, F.lit(0))), F.greatest("full", F.lit(1)), key)).otherwise(F.col("full"))
    end = F.when(F.col("pass") < F.col("passes"), size).otherwise(F.col("rest"))
    words = F.least(F.lit(block_words).cast("long"), end - F.col("turn") * block_words)
    spot = permute(F.col("before") + F.col("place"), F.col("all"), F.lit(SEED))
    dealt = places.select("source", "pass", block.alias("block"), words.alias("words"), spot.alias("place"), F.col("all").alias("n_places"))
    return dealt.withColumn("shard", F.floor(F.col("place") / shard_blocks))


def lay_out(rows: DataFrame) -> DataFrame:
    """``row_id``, ``doc_id``, ``source``, ``size`` (words) and ``start``, the words before the document in its source.

    ``rows`` has row_id, doc_id, source and text.
    """
    body = F.coalesce("text", F.lit(""))
    sized = cut_lineage(rows.select("row_id", "doc_id", "source", F.size(words_of(body)).cast("long").alias("size"), F.xxhash64("doc_id", body).alias("order")))
    return running_total(sized, ["source"], ["order", "doc_id", "size", "row_id"], F.col("size"), "start").drop("order")


def taken_ranges(laid: DataFrame, places: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the places of the mix take from each document: ``row_id``, ``pass``, ``from``, ``to`` (words of the document), and where it goes."""
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    pieces = laid.where("size > 0").select("row_id", F.col("source").alias("of"), "start", "size", F.explode(F.sequence(first, last)).alias("piece"))
    begin = F.col("block") * block_words
    ranges = pieces.join(places, F.col("of").eqNullSafe(F.col("source")) & (F.col("piece") == F.col("block"))).select(
        "row_id",
        "pass",
        (F.greatest(F.col("start"), begin) - F.col("start")).alias("from"),
        (F.least(F.col("start") + F.col("size"), begin + F.col("words")) - F.col("start")).alias("to"),
        "start",
        "place",
        "n_places",
        "shard",
    )
    return ranges.where(F.col("to") > F.col("from"))


def plan_mix(rows: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> tuple[DataFrame, DataFrame]:
    """Documents with ``size``, ``source_size`` and ``target``, and the ranges that the mix takes of them."""
    laid = cut_lineage(lay_out(rows))
    targets = source_targets(laid.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = cut_lineage(targets)
    ranges = taken_ranges(laid, deal_places(targets, block_words, shard_blocks), block_words)
    named = targets.withColumnRenamed("source", "of")
    return laid.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of", "start"), ranges


def measure_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards`` (one for each pass) of every document."""
    sized, ranges = plan_mix(keyed(docs, doc_id=doc_id, text=text, source=source), block_words, shard_blocks)
    passes = ranges.groupBy("row_id", "pass").agg(F.sum(F.col("to") - F.col("from")).alias("taken"), F.min_by("shard", "from").alias("shard"))
    taken = passes.groupBy("row_id").agg(F.sum("taken").alias("taken"), F.array_sort(F.collect_list("shard")).alias("shards"))
    return sized.join(taken, "row_id", "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.coalesce("shards", F.array().cast("array<long>")).alias("shards"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", length: str = "n_chars", block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` as the mix takes them, in its order: a row per pass, with the words taken in that pass.

    A document taken whole keeps its text as it is; of others the words taken
    are joined by spaces, and ``length`` is brought up to date where it exists.
    """
    rows = numbered(docs)
    sized, ranges = plan_mix(fields(rows, doc_id=doc_id, text=text, source=source), block_words)
    passes = ranges.groupBy("row_id", "pass").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("ranges"), F.sum(F.col("to") - F.col("from")).alias("taken"), F.min_by(F.struct("place", "start", "n_places"), "from").alias("at"))
    passes = passes.join(sized.select("row_id", "size"), "row_id")
    body = F.col(f"doc.`{text}`")

    def cut(words: Column) -> Column:
        parts = F.transform("ranges", lambda r: F.slice(words, (r["from"] + 1).cast("int"), (r["to"] - r["from"]).cast("int")))
        return F.array_join(F.flatten(parts), " ")

    part = F.get(F.transform(F.array(words_of(body)), lambda w: cut(w)), F.lit(0))
    mixed = rows.join(passes, "row_id").withColumn("text", F.when(F.col("taken") == F.col("size"), body).otherwise(part))
    new = {text: F.col("text"), length: F.length("text").cast(dict(docs.dtypes).get(length, "long"))}
    placed = mixed.select(F.struct(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]).alias("doc"), "at")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The places are spread evenly, so the parts of the order are known without sampling the texts.
    part = F.floor(F.col("at.place") * parts / F.col("at.n_places")).cast("int")
    return placed.repartitionById(parts, part).sortWithinPartitions("at.place", "at.start").select("doc.*")
