"""Nearest neighbours by navigable small-world graphs, one per shard.

Vectors are dealt to shards at random. Each shard's graph is a hierarchy of flat neighbour arrays, stored as one row.
Blocks of queries meet every shard, and the shards' best results are merged. Nearness is the inner product; one more
dimension gives all vectors of a shard the same length, so that the graph also finds long ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trestle.session import checkpoint_root

#: Vectors per graph, and queries that search it at once.
SHARD = 8192
QUERIES = 1024
#: Links per vector, and vectors kept in view while linking and searching.
LINKS = 16
VIEW = 64
#: Vectors linked at once.
BATCH = 512


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, view: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the `view` nearest vectors that a best-first walk from its entries meets: ids (-1: none), products.

    All queries walk at once; each step follows the links of the four nearest vectors that were not followed yet.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    ids = np.full((len(queries), view), -1)
    near = np.full((len(queries), view), -np.inf)
    entry = entry[:, :view]
    ids[:, : entry.shape[1]] = entry
    near[:, : entry.shape[1]] = np.einsum("qnd,qd->qn", vectors[entry], queries)
    near[ids < 0] = -np.inf
    seen[rows, ids] = True
    followed = ids < 0
    while not followed.all():
        active = np.flatnonzero(~followed.all(1))
        at = np.arange(len(active))[:, None]
        best = np.argsort(np.where(followed[active], np.inf, -near[active]), axis=1)[:, :4]
        fresh = ~followed[active[:, None], best]
        followed[active[:, None], best] = True
        found = np.where(fresh[:, :, None], links[ids[active[:, None], best]], -1).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[active[:, None], found]] = -1
        seen[active[:, None], found] = True
        products = np.einsum("qnd,qd->qn", vectors[found], queries[active])
        products[found < 0] = -np.inf
        every = np.concatenate([near[active], products], 1)
        kept = np.argpartition(-every, view - 1, axis=1)[:, :view]
        near[active] = every[at, kept]
        ids[active] = np.concatenate([ids[active], found], 1)[at, kept]
        followed[active] = np.concatenate([followed[active], found < 0], 1)[at, kept]
    order = np.argsort(-near, axis=1, kind="stable")
    return ids[rows, order], near[rows, order]


def choose(vectors: np.ndarray, centres: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` links for each centre: the nearest first, without those nearer to a chosen one than to the centre."""
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    ids[ids == centres[:, None]] = -1
    near = np.einsum("qnd,qd->qn", vectors[ids], vectors[centres])
    near[ids < 0] = -np.inf
    order = np.argsort(-near, axis=1)[:, : 3 * most]
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    held = vectors[ids]
    between = held @ held.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        closest = np.where(chosen, between[:, k], -np.inf).max(1)
        chosen[:, k] = (ids[:, k] >= 0) & (near[:, k] > closest) & (chosen.sum(1) < most)
    # Free places go to the nearest of the others, so that every vector stays well connected.
    order = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :most]
    out = np.full((len(centres), most), -1)
    out[:, : order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


def build(vectors: np.ndarray, seed: int = 5) -> list[np.ndarray]:
    """The links of each level, the fullest first. Level k holds the first 1/LINKS^k of the vectors; -1 fills free places."""
    n, levels = len(vectors), []
    size = n
    while True:
        levels.append(np.full((size + 1, 2 * LINKS), -1))
        if size <= 2 * LINKS:
            break
        size = -(-size // LINKS)
    done = 0
    while done < n:
        new = np.arange(done, min(n, done + max(LINKS, min(BATCH, done))))
        entry = np.zeros((len(new), 1), int)
        for level in range(len(levels) - 1, -1, -1):
            links = levels[level]
            mine = new[new < len(links) - 1]
            there = min(done, len(links) - 1)
            near = np.zeros((len(new), 0), int)
            if there:
                near, _ = search(vectors, links, vectors[new], entry, VIEW if len(mine) else 8)
                entry = near[:, :8]
            if not len(mine):
                continue
            # Vectors linked at the same time do not see each other in the graph, so they are compared outright.
            among = vectors[mine] @ vectors[mine].T
            np.fill_diagonal(among, -np.inf)
            peers = mine[np.argsort(-among, axis=1)[:, : 2 * LINKS]]
            links[mine] = choose(vectors, mine, np.concatenate([near[: len(mine)], peers], 1), 2 * LINKS)
            source, target = np.repeat(mine, 2 * LINKS), links[mine].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            ends, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(ends), count.max(initial=0)), -1)
            back[np.repeat(np.arange(len(ends)), count), np.arange(len(target)) - np.repeat(first, count)] = source
            for some in range(0, len(ends), BATCH):
                part = ends[some : some + BATCH]
                links[part] = choose(vectors, part, np.concatenate([links[part], back[some : some + BATCH]], 1), 2 * LINKS)
        done = new[-1] + 1
    return levels


def nearest(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, view: int) -> np.ndarray:
    """The ids of about the `view` vectors with the largest products, by way of the sparse levels."""
    entry = np.zeros((len(queries), 1), int)
    for links in levels[:0:-1]:
        entry, _ = search(vectors, links, queries, entry, 8)
    return search(vectors, levels[0], queries, entry, view)[0]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(flat), -1)


def _index(table: pa.Table) -> pa.Table:
    """One row: the shard's distinct vectors in random order, the ids that have each, and the links of all levels."""
    ids, raw = table.column("id").to_numpy(), _matrix(table.column("vector"))
    order = np.argsort(ids, kind="stable")
    distinct, same = np.unique(raw[order], axis=0, return_inverse=True)
    shuffled = np.random.default_rng(5).permutation(len(distinct))
    place = np.argsort(shuffled)[same.ravel()]
    by_place = np.argsort(place, kind="stable")
    vectors = distinct[shuffled]
    square = (vectors.astype(float) ** 2).sum(1)
    level = np.sqrt(np.maximum(0, square.max() - square)).astype(np.float32)
    links = np.concatenate([x.astype(np.int32).ravel() for x in build(np.column_stack([vectors, level]))])
    parts = {"ids": ids[order][by_place], "places": np.sort(place), "vectors": vectors, "links": links}
    shard = pa.array([table.column("shard")[0].as_py()], pa.int64())
    return pa.table({"shard": shard, "width": pa.array([raw.shape[1]], pa.int32())} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in parts.items()})


def _ask(k: int):
    def ask(index: pa.Table, queries: pa.Table) -> pa.Table:
        row = {c: index.column(c)[0].as_py() for c in index.column_names} if index.num_rows else None
        empty = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
        if row is None or not queries.num_rows:
            return pa.table(empty)
        vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["width"])
        ids, places, flat = (np.frombuffer(row[c], t) for c, t in (("ids", np.int64), ("places", np.int64), ("links", np.int32)))
        levels, at, size = [], 0, len(vectors)
        while at < len(flat):
            levels.append(flat[at : at + (size + 1) * 2 * LINKS].reshape(-1, 2 * LINKS))
            at, size = at + (size + 1) * 2 * LINKS, -(-size // LINKS)
        asked, own = _matrix(queries.column("vector")), queries.column("id").to_numpy()
        found = nearest(vectors, levels, asked, max(VIEW, 2 * k))
        first = np.searchsorted(places, np.arange(len(vectors) + 1))
        out = []
        for query, vector, near in zip(own, asked.astype(float), found):
            near = near[near >= 0]
            products = vectors[near].astype(float) @ vector
            # Of equal vectors the least ids come first, so k of them besides the query's own are enough.
            rows = [(i, p) for n, p in zip(near, products) for i in ids[first[n] : min(first[n + 1], first[n] + k + 1)] if i != query]
            rows.sort(key=lambda r: (-r[1], r[0]))
            out += [(query, i, p) for i, p in rows[:k]]
        return pa.table(dict(zip(empty, (pa.array(x, t.type) for x, t in zip(zip(*out), empty.values()))))) if out else pa.table(empty)

    return ask


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product for each row that is_query (a condition on id_col) selects.

    Returns query_id, rank, vec_id, score. Vectors that are null, zero or hold null or non-finite components take no
    part. A repeated id counts once, with the least of its vectors. All vectors have the same length.
    """
    checkpoint_root(vectors.sparkSession)
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = F.forall(vector_col, usable) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & valid).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector_col).alias("vector")).checkpoint()
    queries = rows.where(is_query(F.col("id")))
    shards, blocks = (max(1, -(-x.count() // size)) for x, size in ((rows, SHARD), (queries, QUERIES)))
    index = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).groupBy("shard").applyInArrow(
        _index, "shard long, width int, ids binary, places binary, vectors binary, links binary"
    ).checkpoint()
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks))).withColumn("shard", every(shards))
    met = index.withColumn("block", every(blocks)).groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = met.applyInArrow(_ask(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
