"""Near-duplicate texts by SimHash fingerprints a few bits apart.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it.  Two fingerprints at most three bits apart differ in at most three of
their eight bytes, so at least five bytes are equal in place.  Of five places
three always lie in the same half, so an inverted index on three bytes of one
half finds every pair; an index on single bytes would do too, but its lists
hold one fingerprint in 256 and their pairs grow with the square of the
corpus.  Within a list the equal bytes are tallied, pairs with fewer than five
dropped, and the rest verified bit by bit.

Equal fingerprints are one entry, so a text copied a million times costs
nothing more.  A list whose members link to each other gives one row per
member and not one per pair.  Its length is bounded by the fingerprints that
fit it: about ten thousand within three bits of one text, plus one in 16
million of the corpus.

A null or empty text has fingerprint zero and links like any other.  An empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.rows import fields, keyed, numbered
from leadlens.session import cut_lineage

SHINGLE, SEED, MAX_BITS = 3, 42, 3
#: Shingles whose bits are counted at once.
AT_ONCE = 65_536
#: Places, within a half of four bytes, of the three bytes of an index key.
TRIPLES = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (1, 2, 3))


def fingerprint_of(text: str, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    counts = np.zeros(64, "i8")
    for at in range(0, len(hashes), AT_ONCE):
        part = hashes[at : at + AT_ONCE].view("u1").reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash (long) of the lower-case word shingles of ``text``."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py() or "", shingle) for x in texts], pa.int64())

    return prints(text)


def linked(members: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """(member, smallest member reachable) of distinct fingerprints that have a link among each other.

    A member that is reached is taken off the list, so a dense group is
    searched once and not once for every member.
    """
    left = np.sort(members).view("u8")
    found = []
    while len(left) > 1:
        root, left, reached = left[0], left[1:], []
        frontier = [root]
        while frontier and len(left):
            apart = left ^ frontier.pop()
            tally = (apart.view("u1").reshape(-1, 8) == 0).sum(axis=1)
            near = np.flatnonzero(tally >= 8 - max_bits)
            near = near[np.bitwise_count(apart[near]) <= max_bits]
            if len(near):
                reached.extend(left[near])
                frontier.extend(left[near])
                left = np.delete(left, near)
        found += [(int(m.view("i8")), int(root.view("i8"))) for m in reached]
    return found


def find_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join all near fingerprints of the distinct column ``print``."""
    if max_bits > 3:
        raise ValueError("three equal bytes in one half are certain for at most three differing bits")

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def spanning(lists: pa.Array) -> pa.Array:
        rows = [[{"a": a, "b": b} for a, b in linked(x.values.to_numpy().copy(), max_bits)] for x in lists]
        return pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    masks = [sum(0xFF << 8 * (half + i) for i in triple) for half in (0, 4) for triple in TRIPLES]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("place"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)])
    lists = prints.select("print", F.inline(keys)).groupBy("place", "bytes").agg(F.collect_list("print").alias("members"))
    return lists.where(F.size("members") > 1).select(F.explode(spanning("members")).alias("link")).select("link.*").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node of the links ``a`` - ``b``; one root per connected component.

    Each round points every node to its smallest neighbour and puts the link
    between the nodes pointed to; links inside one node vanish.  Nodes are
    compared by a hash, so long chains shrink by a share in each round.  The
    hash of a 64-bit number is one to one.
    """
    links = cut_lineage(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")))
    roots = None
    while roots is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("from"), F.least("a", "b").alias("to")))
        if roots is None:
            roots = step.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            roots = roots.join(step, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = cut_lineage(roots)
        a, b = (step.select(F.col("from").alias(x), F.col("to").alias(f"to_{x}")) for x in "ab")
        moved = links.join(a, "a").join(b, "b").where("to_a != to_b")
        links = cut_lineage(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    return roots


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Group of every row: ``row_id``, ``doc_id``, ``print``, ``first_id`` and ``first_row``.

    ``first_id`` is the smallest id of the group (null only if all are), and
    ``first_row`` the row that has it.
    """
    return group_prints(cut_lineage(keyed(docs, doc_id=doc_id, print=fingerprint(F.col(text), shingle))), max_bits)


def group_prints(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The groups of a stored table of ``row_id``, ``doc_id`` and ``print``."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id"))
    prints = cut_lineage(rows.groupBy("print").agg(first.alias("first")))
    roots = components(find_links(prints.select("print"), max_bits))
    grouped = prints.join(roots, F.xxhash64("print") == F.col("node"), "left").withColumn("group", F.coalesce("root", F.xxhash64("print")))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("of_group"))
    of_print = grouped.join(firsts, "group").select("print", F.col("of_group.doc_id").alias("first_id"), F.col("of_group.row_id").alias("first_row"))
    return rows.join(of_print, "print").select("row_id", "doc_id", "print", "first_id", "first_row")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id."""
    rows = numbered(docs)
    prints = cut_lineage(fields(rows, doc_id=doc_id, text=text).select("row_id", "doc_id", fingerprint(F.col("text")).alias("print")))
    dropped = group_prints(prints).where("row_id != first_row").select("row_id")
    return rows.join(dropped, "row_id", "left_anti").select("doc.*")
