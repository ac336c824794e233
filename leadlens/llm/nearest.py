"""Nearest vectors by a navigable small-world graph per shard.

Vectors are dealt to shards of a bounded size.  A task builds the graph of its
shard in flat arrays of neighbours, one array per layer, then searches it for
one batch of queries after the other and keeps nothing of them.  The results
of all shards are merged by distance.  A lost task builds its graph again.

Equal vectors are one node, so a vector that a third of the table shares
neither swells the graph nor crowds out other neighbours; their ids are
brought back in order when results are written.

Vectors that are null, empty, all zeros or hold a null or a value that is not
finite take no part, neither do their queries.  Vectors of different length
are never compared.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, about.
SHARD_ROWS = 8192
#: Neighbours of a node in an upper layer (twice as many in the lowest), and candidates held when building and searching.
NEIGHBOURS, BUILD_WIDTH, SEARCH_WIDTH = 12, 48, 96
#: Nodes added, or queries searched, side by side.
SIDE_BY_SIDE = 256


class Graph:
    """Layers of neighbour arrays over ``vectors``; layer i holds the first nodes, ``NEIGHBOURS`` times fewer than the one below."""

    def __init__(self, vectors: np.ndarray) -> None:
        # Which nodes reach the upper layers must not depend on the order of arrival.
        self.order = np.random.default_rng(len(vectors)).permutation(len(vectors))
        # Squares of vectors far from the origin would drown their differences.
        self.centre = vectors.mean(axis=0, dtype="f8")
        self.vectors = np.ascontiguousarray(vectors[self.order] - self.centre, "f4")
        self.squares = np.einsum("nd,nd->n", self.vectors, self.vectors)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * NEIGHBOURS:
            sizes.append(sizes[-1] // NEIGHBOURS)
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            links = np.full((size, NEIGHBOURS * (2 if size == len(vectors) else 1)), -1, "i4")
            self._build(links)
            self.layers.append(links)

    def _apart(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances, less the query's own square."""
        return self.squares[nodes] - 2 * np.einsum("qnd,qd->qn", self.vectors[nodes], queries)

    def _walk(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found from ``entry`` (one node per query), nearest first; -1 and infinity fill up."""
        n = len(queries)
        nodes, apart = np.full((n, width), -1, "i4"), np.full((n, width), np.inf, "f4")
        nodes[:, 0], apart[:, 0] = entry, self._apart(queries, entry[:, None])[:, 0]
        done = np.zeros((n, width), bool)
        seen = np.zeros((n, len(links)), bool)
        seen[np.arange(n), entry] = True
        active = np.arange(n)
        while len(active):
            open_ = ~done[active] & (nodes[active] >= 0)
            going = open_.any(axis=1)
            active, open_ = active[going], open_[going]
            if not len(active):
                break
            first = open_.argmax(axis=1)
            done[active, first] = True
            near = links[nodes[active, first]]
            new = (near >= 0) & ~seen[active[:, None], near]
            seen[active[:, None], np.where(new, near, nodes[active, first][:, None])] = True
            far = np.where(new, self._apart(queries[active], near), np.inf)
            all_nodes, all_apart = np.hstack([nodes[active], np.where(new, near, -1)]), np.hstack([apart[active], far])
            best = np.argsort(all_apart, axis=1, kind="stable")[:, :width]
            all_done = np.hstack([done[active], np.zeros_like(new)])
            nodes[active], apart[active], done[active] = (np.take_along_axis(x, best, 1) for x in (all_nodes, all_apart, all_done))
        return nodes, apart

    def _enter(self, queries: np.ndarray) -> np.ndarray:
        """Where to enter the next layer: the nearest node found in those above."""
        entry = np.zeros(len(queries), "i4")
        for links in self.layers:
            entry = self._walk(links, queries, entry, 1)[0][:, 0]
        return entry

    def _spread(self, nodes: np.ndarray, apart: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of each row's nodes, nearest first, leaving out a node nearer to a chosen one than to the row's own."""
        order = np.argsort(apart, axis=1, kind="stable")
        nodes, apart = np.take_along_axis(nodes, order, 1), np.take_along_axis(apart, order, 1)
        among = self.squares[nodes][:, :, None] + self.squares[nodes][:, None, :] - 2 * np.matmul(self.vectors[nodes], self.vectors[nodes].transpose(0, 2, 1))
        chosen = np.zeros(nodes.shape, bool)
        for i in range(nodes.shape[1]):
            hidden = (chosen & (among[:, i] < apart[:, i, None])).any(axis=1)
            chosen[:, i] = np.isfinite(apart[:, i]) & ~hidden & (chosen.sum(axis=1) < most)
        # Free places go to the nearest of those left out.
        rank = np.where(np.isfinite(apart), np.where(chosen, 0, 1), 2)
        keep = np.argsort(rank, axis=1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(rank, keep, 1) < 2, np.take_along_axis(nodes, keep, 1), -1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def _build(self, links: np.ndarray) -> None:
        """Add the nodes of one layer, some side by side."""
        size, most = links.shape
        at = 1
        while at < size:
            end = min(size, at + min(at, SIDE_BY_SIDE))
            own = np.arange(at, end)
            queries = self.vectors[own]
            nodes, apart = self._walk(links, queries, self._enter(queries), BUILD_WIDTH)
            # Nodes added together also see each other.
            beside = self.squares[own][None, :] - 2 * queries @ queries.T
            np.fill_diagonal(beside, np.inf)
            closest = np.argsort(beside, axis=1)[:, :most]
            nodes = np.hstack([nodes, own[closest]])
            apart = np.hstack([apart, np.take_along_axis(beside, closest, 1)]) + self.squares[own][:, None]
            links[own] = self._spread(nodes, apart, most)
            self._link_back(links, own)
            at = end

    def _link_back(self, links: np.ndarray, own: np.ndarray) -> None:
        """Give the neighbours of new nodes a link back, and let full ones choose again."""
        most = links.shape[1]
        source, target = np.repeat(own, most), links[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        hit, first, count = np.unique(target, return_index=True, return_counts=True)
        more = np.full((len(hit), int(count.max())), -1, "i4")
        more[np.repeat(np.arange(len(hit)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for part in range(0, len(hit), SIDE_BY_SIDE):
            rows = slice(part, part + SIDE_BY_SIDE)
            nodes = np.sort(np.hstack([links[hit[rows]], more[rows]]), axis=1)
            nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
            apart = np.where(nodes >= 0, self._apart(self.vectors[hit[rows]], nodes) + self.squares[hit[rows]][:, None], np.inf)
            near = np.argsort(apart, axis=1, kind="stable")[:, : 2 * most]
            links[hit[rows]] = self._spread(np.take_along_axis(nodes, near, 1), np.take_along_axis(apart, near, 1), most)

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Positions in ``vectors`` of the nearest found, a row per query; -1 fills up."""
        queries = (queries - self.centre).astype("f4")
        upper, self.layers = self.layers, self.layers[:-1]
        entry = self._enter(queries)
        self.layers = upper
        nodes = self._walk(upper[-1], queries, entry, width)[0]
        return np.where(nodes >= 0, self.order[nodes], -1)


class Shard:
    """The vectors of one shard with their ids, and the graph over the distinct ones."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort([ids, *vectors.T[::-1]])
        ids, vectors = ids[order], vectors[order]
        new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])
        self.first = np.flatnonzero(new)
        self.ids, self.vectors, self.ends = ids, vectors[new], np.append(self.first[1:], len(ids))
        self.graph = Graph(self.vectors)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query id, id and exact distance of the ``k`` nearest of each query, its own row left out."""
        found = self.graph.search(queries, max(SEARCH_WIDTH, 2 * k))
        for query_id, query, at in zip(query_ids, queries, found):
            at = at[at >= 0]
            apart = np.sqrt(((self.vectors[at].astype("f8") - query.astype("f8")) ** 2).sum(axis=1))
            order = np.argsort(apart, kind="stable")[: 2 * k]
            # Of equal vectors the smallest ids come first; one more in case the query itself is among them.
            parts = [self.ids[self.first[i] : min(self.ends[i], self.first[i] + k + 1)] for i in at[order]]
            ids, apart = np.concatenate(parts), np.repeat(apart[order], [len(p) for p in parts])
            other = ids != query_id
            best = np.lexsort([ids[other], apart[other]])[:k]
            yield np.full(len(best), query_id), ids[other][best], apart[other][best]


def usable(vector: Column) -> Column:
    """Whether a vector is there, finite throughout and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank``, ``vec_id``, ``score`` (Euclidean distance).

    A row whose id equals the query's is not its neighbour.  Ties go to the
    smaller id.  A query id that occurs more than once is asked once, with the
    smallest of its vectors.  Every query visits every shard, in batches.
    """

    def parts(df: DataFrame, *more: Column) -> DataFrame:
        return df.where(usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("length"), *more)

    base = parts(vectors)
    shards = max(1, -(-base.count() // shard_rows))
    rows = base.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "asks": F.lit(False)})
    once = parts(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    asked = once.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"))
    dealt = rows.unionByName(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "length", "asks", "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows of a shard come first, then its queries.
        group, waiting, shard = None, [], None
        for batch in batches:
            ids, lengths, asks, numbers = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "length", "asks", "shard"))
            cuts = np.flatnonzero((np.diff(lengths) != 0) | (np.diff(asks.astype(int)) != 0) | (np.diff(numbers) != 0)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(ids)]):
                if begin == end:
                    continue
                if group != (numbers[begin], lengths[begin]):
                    group, waiting, shard = (numbers[begin], lengths[begin]), [], None
                block = batch["vector"].slice(begin, end - begin).flatten().to_numpy(zero_copy_only=False).reshape(end - begin, -1)
                if not asks[begin]:
                    waiting.append((ids[begin:end], block.copy()))
                    continue
                if not waiting and shard is None:
                    continue
                if shard is None:
                    shard, waiting = Shard(*map(np.concatenate, zip(*waiting))), []
                for at in range(0, end - begin, SIDE_BY_SIDE):
                    some = slice(at, at + SIDE_BY_SIDE)
                    found = list(shard.nearest(ids[begin:end][some], block[some], k))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
