"""Near-duplicate vectors by a pigeonhole join over subspaces.

Two unit vectors with a cosine of c lie at a squared distance of 2 - 2c. Rotate them at random and split them into blocks:
in at least one block, a pair within the allowed distance stays within that block's share of it. So each block is
joined by range on its own, and only pairs that meet in some block are checked by their true cosine.

The join works on tiles of neighbouring vectors. Tiles too far apart in every block never meet. Tiles so tight and close
that all their vectors must be linked are counted without a look at them, which keeps large groups of copies cheap. Pairs are
never listed: each meeting of two tiles returns how many links a vector has there, and one link that holds its group together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.llm.order_minhash import components
from trestle.llm.store import Store
from trestle.llm.vectors import complete, matrix, same_width

SIMILARITY = 0.9
#: Components in a block.
BLOCK = 16
#: Vectors in a tile at most, and the least that close vectors need for a tile of their own.
TILE = 8192
TIGHT = 512
#: A sample of so many vectors guides which vectors share a tile. It steers speed, not results.
PIVOTS = 64
STRIP = 1024
TILES = "tile long, weight long, radius double, center array<double>, low array<double>, high array<double>, nodes binary, weights binary, vectors binary"


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, by way of their largest component, so that squares neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same on every machine, which spreads the distance of a pair over all blocks."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def _place(pivots: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosines = units(matrix(batch.column("vector"))) @ pivots.T
                far = np.sqrt(np.maximum(0, 2 - 2 * cosines.max(axis=1)))
                yield pa.record_batch([*batch.columns, pa.array(cosines.argmax(axis=1).astype(np.int32)), pa.array(far)], [*batch.schema.names, "pivot", "far"])

    return place


def _tiles(pivots: np.ndarray, chord: float):
    def tile(rows: pa.Table, radius: float, center: np.ndarray) -> pa.RecordBatch:
        vectors = units(matrix(rows.column("vector")))
        turned = vectors @ rotation(vectors.shape[1])
        nodes, weights = (rows.column(c).to_numpy() for c in ("node", "weight"))
        values = [int(nodes.min()), int(weights.sum()), radius, center, turned.min(axis=0), turned.max(axis=0), nodes.tobytes(), weights.tobytes(), vectors.tobytes()]
        kinds = [pa.int64(), pa.int64(), pa.float64(), *[pa.list_(pa.float64())] * 3, *[pa.binary()] * 3]
        return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)], [c.split()[0] for c in TILES.split(", ")])

    def cut(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        pivot, far = rows.column("pivot").to_numpy(), rows.column("far").to_numpy()
        loose = np.ones(len(far), bool)
        for p in np.unique(pivot):
            near = (pivot == p) & (far <= chord / 4)
            if near.sum() >= TIGHT:
                loose &= ~near
                yield tile(rows.filter(pa.array(near)), float(far[near].max()), pivots[p])
        if loose.any():
            # No distance between unit vectors is above 2, so nothing is settled unseen for such a tile.
            yield tile(rows.filter(pa.array(loose)), 2.0, pivots[0])

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, TILE - n)
                batch = batch.slice(part.num_rows)
                held.append(part)
                n += part.num_rows
                if n == TILE:
                    yield from cut(pa.Table.from_batches(held))
                    held, n = [], 0
        if held:
            yield from cut(pa.Table.from_batches(held))

    return tiles


def linked(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which rows of a have at least this cosine with which rows of b: both hold unit vectors."""
    found = np.zeros((len(a), len(b)), bool)
    width = a.shape[1]
    turn = rotation(width)
    turned_a, turned_b = ((x @ turn).astype(np.float32) for x in (a, b))
    for start in range(0, len(a), STRIP):
        strip = slice(start, start + STRIP)
        met = np.zeros(found[strip].shape, bool)
        for first in range(0, width, BLOCK):
            x, y = turned_a[strip, first : first + BLOCK], turned_b[:, first : first + BLOCK]
            share = (2 - 2 * similarity) * x.shape[1] / width
            # |x - y|^2 <= share, with room for the rounding of single precision.
            met |= x @ y.T >= ((x * x).sum(axis=1)[:, None] + ((y * y).sum(axis=1) - np.float32(share + 1e-5))) / 2
        rows, columns = np.flatnonzero(met.any(axis=1)), np.flatnonzero(met.any(axis=0))
        if len(rows):
            cell = np.ix_(rows, columns)
            found[start : start + STRIP][cell] = met[cell] & (a[strip][rows] @ b[columns].T >= similarity)
    return found


def groups(links: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows and columns of each connected part of a table of links. Every row and column is looked at once."""
    rows_left, columns_left = links.any(axis=1), links.any(axis=0)
    for row in np.flatnonzero(rows_left):
        if not rows_left[row]:
            continue
        rows, columns, new = [np.array([row])], [], np.array([row])
        rows_left[row] = False
        while len(new):
            new = np.flatnonzero(links[new].any(axis=0) & columns_left)
            columns_left[new] = False
            columns.append(new)
            if len(new):
                new = np.flatnonzero(links[:, new].any(axis=1) & rows_left)
                rows_left[new] = False
                rows.append(new)
        yield np.concatenate(rows), np.concatenate(columns)


def weighed(links: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The total weight that each row is linked to."""
    return np.concatenate([links[i : i + STRIP] @ weights for i in range(0, len(links), STRIP)])


def _compare(similarity: float):
    def compare(one: pa.Table, other: pa.Table) -> pa.Table:
        sides = []
        for table in (one, other):
            row = {c: table.column(c)[0].as_py() for c in ("nodes", "weights", "vectors")}
            nodes, weights = (np.frombuffer(row[c], np.int64) for c in ("nodes", "weights"))
            sides.append((nodes, weights, np.frombuffer(row["vectors"]).reshape(len(nodes), -1)))
        (a, weight_a, x), (b, weight_b, y) = sides
        links = linked(x, y, similarity)
        same = a[0] == b[0]
        if same:
            np.fill_diagonal(links, False)
        out = []
        for rows, columns in groups(links):
            part = links[np.ix_(rows, columns)]
            least = min(a[rows].min(), b[columns].min())
            out.append((a[rows], weighed(part, weight_b[columns]), np.full(len(rows), least)))
            if not same:
                out.append((b[columns], weighed(part.T, weight_a[rows]), np.full(len(columns), least)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["node", "n", "near"])

    return compare


def _total(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0.0), lambda s, v: s + v)


def meetings(tiles: DataFrame, similarity: float) -> DataFrame:
    """The pairs of tiles that can hold a link: one, other, and sure where all their vectors are linked.

    In each block, tiles are joined on the cells of a grid over its first component. A pair stays if its boxes come within
    the block's share of the distance.
    """
    chord = (2 - 2 * similarity) ** 0.5
    block = lambda of: F.transform(F.sequence(F.lit(0), F.ceil(F.size(of) / BLOCK).cast("int") - 1), lambda i: F.slice(of, i * BLOCK + 1, F.lit(BLOCK)))
    told = tiles.select("tile", "radius", "center", F.size("low").alias("width"), F.posexplode(F.arrays_zip(block("low").alias("low"), block("high").alias("high"))).alias("block", "box"))
    told = told.select("tile", "radius", "center", "width", "block", "box.low", "box.high").withColumn("share", F.lit(chord * chord) * F.size("low") / F.col("width") + 1e-9)
    reach = F.sqrt("share")
    cells = lambda more: F.explode(F.sequence(F.floor((F.col("low")[0] - more) / reach), F.floor((F.col("high")[0] + more) / reach)))
    a = told.withColumn("cell", cells(F.lit(0.0))).alias("a")
    b = told.withColumn("cell", cells(reach)).alias("b")
    gap = lambda low, high: F.zip_with(low, high, lambda l, h: F.pow(F.greatest(l - h, F.lit(0.0)), 2))
    apart = _total(gap("a.low", "b.high")) + _total(gap("b.low", "a.high"))
    between = F.sqrt(_total(F.zip_with("a.center", "b.center", lambda x, y: (x - y) * (x - y))))
    met = a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.tile") <= F.col("b.tile")) & (apart <= F.col("a.share")))
    sure = between + F.col("a.radius") + F.col("b.radius") <= chord - 1e-6
    return met.select(F.col("a.tile").alias("one"), F.col("b.tile").alias("other"), sure.alias("sure")).distinct()


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: id_col, n_links, component_id and kept.

    Two vectors are linked if their cosine, in double precision, is at least similarity. n_links counts the other vectors
    that are linked to this one, component_id is the least id that links lead to, its own included, and kept marks the
    vectors with that id.

    Vectors that are null, zero or hold null or non-finite components have no links. A vector shorter than others counts as
    one that goes on with zeros. Every row counts as a vector, repeated ones too. Null ids come last in their group.
    """
    store = Store(vectors.sparkSession, "vector_links")
    valid = complete(vector_col) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(valid, F.col(vector_col)).alias("vector"))
    rows = store.keep(rows.withColumn("h1", F.xxhash64("vector")).withColumn("h2", F.xxhash64(F.lit(7), "vector")).withColumn("_row", F.monotonically_increasing_id()))
    equal = rows.where("vector is not null").groupBy("h1", "h2")
    nodes = equal.agg(F.min("_row").alias("node"), F.count(F.lit(1)).alias("weight"), F.min("id").alias("least"), F.first("vector").alias("vector"))
    nodes = store.keep(same_width(store.keep(nodes), "vector"))

    pivots = [r.vector for r in nodes.orderBy(F.xxhash64("h1"), "node").select("vector").limit(PIVOTS).collect()]
    pivots = units(np.array(pivots, float)) if pivots else np.zeros((1, 1))
    parts = max(1, -(-nodes.count() // TILE))
    placed = nodes.select("node", "weight", "vector").mapInArrow(_place(pivots), f"node long, weight long, vector {nodes.schema['vector'].dataType.simpleString()}, pivot int, far double")
    near = placed.repartitionByRange(parts, "pivot", "far", "node").sortWithinPartitions("pivot", "far", "node")
    chord = (2 - 2 * similarity) ** 0.5
    tiles = store.keep(near.mapInArrow(_tiles(pivots, chord), TILES))

    pairs = store.keep(meetings(tiles.drop("nodes", "weights", "vectors"), similarity))
    open_ = pairs.where("not sure")
    payload = tiles.select("tile", "nodes", "weights", "vectors")
    named = ["one", "other", "nodes", "weights", "vectors"]
    side = lambda c: open_.join(payload.withColumnRenamed("tile", c), c).select(*named).toDF(*named).groupBy("one", "other")
    compared = store.keep(side("one").cogroup(side("other")).applyInArrow(_compare(similarity), "node long, n long, near long"))

    # Every vector of a tile is linked to all vectors of the tiles that are sure to be close to it.
    sure = pairs.where("sure")
    both = sure.union(sure.where("one < other").select("other", "one", "sure"))
    weights = tiles.select(F.col("tile").alias("other"), "weight")
    around = both.join(weights, "other").groupBy(F.col("one").alias("tile")).agg(F.sum("weight").alias("around"), F.min("other").alias("near"))
    members = tiles.join(around, "tile").select("tile", "nodes", "weights", "around").mapInArrow(_members, "node long, n long, near long")
    counts = compared.select("node", "n").union(members.select("node", "n")).groupBy("node").agg(F.sum("n").alias("n"))
    links = compared.union(members).select(F.col("node").alias("a"), F.col("near").alias("b"))
    links = links.union(sure.select("one", "other")).where("a != b").distinct()
    roots = components(store.keep(links), store)

    told = nodes.select("node", "h1", "h2", "weight", "least").join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = told.groupBy("root").agg(F.min("least").alias("component"))
    told = store.keep(told.join(least, "root").select("h1", "h2", "component", (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n")))
    done = rows.select("id", F.when(F.col("vector").isNotNull(), F.col("h1")).alias("h1"), "h2").join(told, ["h1", "h2"], "left")
    component = F.coalesce("component", "id")
    return done.select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors of tiles with sure links: all vectors around a tile are linked to each of its own, itself excepted."""
    for batch in batches:
        for tile, nodes, weights, around in zip(*(batch.column(c).to_pylist() for c in ("tile", "nodes", "weights", "around"))):
            nodes, weights = np.frombuffer(nodes, np.int64), np.frombuffer(weights, np.int64)
            yield pa.record_batch([pa.array(nodes), pa.array(around - weights), pa.array(np.full(len(nodes), tile))], ["node", "n", "near"])
