"""Prefix trie of conversations that borrow their first turns from another one.

A conversation is rebuilt from the first turns of its base and its own later
turns, but no rebuilt text is ever made.  A sequence of turns has a
fingerprint that can be put together from those of its parts: turn i adds its
hash times A^i, modulo two primes.  The fingerprint of a rebuilt prefix is
that of the base's head plus that of the own turns so far, moved by a power of
A.  Prefixes of one depth with one fingerprint are a node; that their last
turns and the prefixes before them are equal is verified by the digests that
refer to the turns, and a difference is an error.

A node is named by its smallest conversation and its depth.  The nodes of one
name form a chain, which hangs from a node of a smaller conversation.  Sums
over subtrees are sums over chains, passed up in steps that double, and then
along each chain.

Conversations of any length are ordered and summed in ranges by many tasks.
Turns with a null conversation are left out; null roles and texts are empty;
turns of one number are ordered by role, by the text's first 64 characters and
by digest, and copies count as turns of their own.  Without any turn there is
no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import cut_lineage

PRIMES = (2147483647, 2147483629)
BASE = 1_000_003
#: Positions are counted in this many bits.
POSITION_BITS = 31
RANGE = "__range"


def _power(prime: int, exponent: Column) -> Column:
    """BASE^exponent modulo the prime, from the squares that the exponent's bits name."""
    out = F.lit(1).cast("long")
    for bit in range(POSITION_BITS):
        square = F.lit(pow(BASE, 1 << bit, prime)).cast("long")
        out = out * F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, square).otherwise(F.lit(1).cast("long")) % prime
    return out


def _in_ranges(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Rows stored in ranges of the order, so a group of any size lies in several."""
    return cut_lineage(rows.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()))


def _running(rows: DataFrame, group: str, order: Sequence[Column | str], **sums: Column) -> DataFrame:
    """Add inclusive running sums within a group over rows from ``_in_ranges``.

    Only the first group of a range can have rows in earlier ranges, so the
    broadcast table of earlier sums has a row per range at most.
    """
    totals = rows.groupBy(group, RANGE).agg(*[F.sum(v).alias(f"__{n}") for n, v in sums.items()])
    earlier = Window.partitionBy(group).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, RANGE, *[F.sum(f"__{n}").over(earlier).alias(f"__{n}") for n in sums])
    before = before.where(F.coalesce(*[F.col(f"__{n}") for n in sums]).isNotNull())
    inside = Window.partitionBy(group, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(F.broadcast(before), [group, RANGE], "left")
    return joined.select(*rows.columns, *[(F.sum(v).over(inside) + F.coalesce(F.col(f"__{n}"), F.lit(0))).alias(n) for n, v in sums.items()])


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, h0, h1, digest, length): turns by place from 1, their hash terms and what refers to them."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(text, 1, 64).alias("start"),
        F.unhex(F.sha2(whole, 256)).alias("digest"),
        F.xxhash64(whole).alias("hash"),
        F.length(text).cast("long").alias("length"),
    )
    order = [F.asc_nulls_first("turn"), "role", "start", "digest"]
    placed = _running(_in_ranges(rows, "conv_id", *order), "conv_id", order, place=F.lit(1))
    terms = [F.pmod(F.col("hash"), F.lit(p)) * _power(p, F.col("place")) % p for p in PRIMES]
    return cut_lineage(placed.select("conv_id", "place", RANGE, "digest", "length", *[t.alias(f"h{i}") for i, t in enumerate(terms)]))


def _rebuilt(turns: DataFrame, base: Column, head: Column, longest_head: int) -> tuple[DataFrame, DataFrame]:
    """Every prefix of every rebuilt conversation, and the conversations with their rebuilt length.

    Prefixes: conv_id, depth, f0 and f1 (fingerprint), b0 and b1 (that of the
    prefix one turn shorter), digest and length of the last turn.
    """
    firsts = turns.where(F.col("place") <= longest_head).groupBy(F.col("conv_id").alias("base"))
    heads = firsts.agg(F.array_sort(F.collect_list(F.struct("place", "h0", "h1", "digest", "length"))).alias("turns"))  # longest_head turns at most
    own = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own"))
    convs = own.select("conv_id", "own", base.alias("base"), head.cast("int").alias("head")).join(heads, "base", "left")
    taken = F.coalesce(F.slice("turns", F.lit(1), F.col("head")), F.array().cast(heads.schema["turns"].dataType))
    convs = convs.withColumn("turns", taken).withColumn("taken", F.size("turns"))
    convs = cut_lineage(convs.withColumn("depth", F.col("taken") + F.greatest(F.col("own") - F.col("head"), F.lit(0))))

    def upto(i: int, d: Column) -> Column:
        return F.aggregate(F.slice("turns", F.lit(1), d), F.lit(0).cast("long"), lambda acc, t: (acc + t[f"h{i}"]) % PRIMES[i])

    borrowed = convs.select("conv_id", "turns", F.explode("turns").alias("t")).select(
        "conv_id", F.col("t.place").alias("depth"), *[upto(i, F.col("t.place").cast("int")).alias(f"f{i}") for i in (0, 1)], "t.h0", "t.h1", "t.digest", "t.length"
    )

    later = turns.withColumn("later", F.col("place") > head)
    sums = _running(later, "conv_id", ["place"], **{f"s{i}": F.when(F.col("later"), F.col(f"h{i}")).otherwise(F.lit(0)) for i in (0, 1)})
    parts = convs.select("conv_id", "head", "taken", *[upto(i, F.col("taken")).alias(f"head{i}") for i in (0, 1)])
    joined = sums.where("later").join(parts, "conv_id")
    # The own turns move from place to place - head + taken: a power of BASE that is not above 0.
    back = {i: F.element_at(F.array(*[F.lit(pow(BASE, -k, p)).cast("long") for k in range(longest_head + 1)]), F.col("head") - F.col("taken") + 1) for i, p in enumerate(PRIMES)}
    added = joined.select(
        "conv_id",
        (F.col("place") - F.col("head") + F.col("taken")).alias("depth"),
        *[((F.col(f"head{i}") + F.col(f"s{i}") % p * back[i]) % p).alias(f"f{i}") for i, p in enumerate(PRIMES)],
        *[(F.col(f"h{i}") * back[i] % p).alias(f"h{i}") for i, p in enumerate(PRIMES)],
        "digest",
        "length",
    )
    rows = borrowed.unionByName(added)
    before = [F.pmod(F.col(f"f{i}") - F.col(f"h{i}"), F.lit(p)).alias(f"b{i}") for i, p in enumerate(PRIMES)]
    return cut_lineage(rows.select("conv_id", "depth", "f0", "f1", *before, "digest", "length")), convs.select("conv_id", F.col("depth").cast("long").alias("depth"))


def _same(column: str) -> Column:
    fault = F.raise_error(F.lit("different conversations have one fingerprint"))
    return F.when(F.min(column).eqNullSafe(F.max(column)), F.min(column)).otherwise(fault)


def _nodes(prefixes: DataFrame, convs: DataFrame) -> DataFrame:
    """One row per node with its members and the node before it; the root has depth 0."""
    found = prefixes.groupBy("depth", "f0", "f1").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), _same("length").alias("length"), _same("digest").alias("digest"), _same("b0").alias("b0"), _same("b1").alias("b1")
    )
    zero = F.lit(0).cast("long")
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(zero.alias("depth"), zero.alias("f0"), zero.alias("f1"), "conv_id", "n_convs", zero.alias("length"), F.lit(None).cast("binary").alias("digest"), *[F.lit(None).cast("long").alias(b) for b in ("b0", "b1")])
    nodes = cut_lineage(found.unionByName(root).drop("digest"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f0").alias("b0"), F.col("f1").alias("b1"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, ["depth", "b0", "b1"], "left").drop("b0", "b1")


def _chain_totals(chains: DataFrame) -> DataFrame:
    """(conv_id, saved, leaves) of each chain with all chains below it.

    In every round a chain adds the sums of those that many steps below, and
    the steps double, so a nesting of n takes log n rounds.
    """
    chains = cut_lineage(chains)
    while not chains.where(F.col("above").isNotNull()).isEmpty():
        below = chains.where(F.col("above").isNotNull()).groupBy(F.col("above").alias("conv_id")).agg(F.sum("saved").alias("s"), F.sum("leaves").alias("l"))
        higher = chains.select(F.col("conv_id").alias("above"), F.col("above").alias("next"))
        chains = cut_lineage(
            chains.join(below, "conv_id", "left")
            .join(higher, "above", "left")
            .select("conv_id", F.col("next").alias("above"), (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"), (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"))
        )
    return chains.drop("above")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(depth, f0, f1, ends_sha256): digest of the ascending ids that end at a node, read as a sorted stream."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        names = ["depth", "f0", "f1", "ends_sha256"]

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done))
            return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())], names)

        for batch in batches:
            for depth, f0, f1, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
                if (depth, f0, f1) != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (depth, f0, f1), hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            if done:
                yield flush()
                done = []
        if node is not None:
            done.append((*node, state.hexdigest()))
            yield flush()

    key = ["depth", "f0", "f1"]
    ordered = ends.select(*key, "conv_id").repartition(*key).sortWithinPartitions(*key, "conv_id")
    return ordered.mapInArrow(digests, "depth long, f0 long, f1 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """Nodes of the trie of the rebuilt conversations of ``turns`` (conv_id, turn, role, text).

    ``base`` and ``head`` give, from ``conv_id``, the conversation that lends
    its first turns and how many of them (``longest_head`` at most); they take
    the place of as many own ones.  ``saved_tokens`` counts, below and at a
    node, the characters of last turns that more than one member shares.
    """
    placed = _ordered_turns(turns)
    prefixes, convs = _rebuilt(placed, base, head, longest_head)
    nodes = cut_lineage(_nodes(prefixes, convs))
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("length")
    nodes = nodes.join(children, ["conv_id", "depth"], "left").withColumns({"n_children": F.coalesce("n_children", F.lit(0)), "saved": saved})
    nodes = _in_ranges(nodes.withColumn("leaves", F.when(F.col("n_children") == 0, 1).otherwise(0)), "conv_id", F.desc("depth"))

    starts = F.when(F.col("parent_conv_id") != F.col("conv_id"), F.col("parent_conv_id"))
    chains = nodes.groupBy("conv_id").agg(F.max(starts).alias("above"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"), F.min("depth").alias("top"))
    chains = cut_lineage(chains)
    hung = _chain_totals(chains.drop("top")).join(chains.where(F.col("above").isNotNull()).select("conv_id", "above", "top"), "conv_id")
    hung = hung.groupBy(F.col("above").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(F.sum("saved").alias("hung_saved"), F.sum("leaves").alias("hung_leaves"))
    valued = nodes.join(hung, ["conv_id", "depth"], "left")
    total = {name: F.col(name) + F.coalesce(F.col(f"hung_{name}"), F.lit(0)) for name in ("saved", "leaves")}
    valued = _running(valued, "conv_id", [F.desc("depth")], saved_tokens=total["saved"], n_leaves=total["leaves"])

    zero = F.lit(0).cast("long")
    ended = prefixes.join(convs, ["conv_id", "depth"], "left_semi").select("depth", "f0", "f1", "conv_id")
    ended = ended.unionByName(convs.where("depth = 0").select("depth", zero.alias("f0"), zero.alias("f1"), "conv_id"))
    return valued.join(_end_digests(ended), ["depth", "f0", "f1"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
