"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Rows are dealt into buckets of similar length. Each bucket sorts its directions by every coordinate. For a product of a
given size, each coordinate of the partner must lie in a range around the anchor's own. The anchor's largest
coordinates give the narrowest ranges; only rows inside all of them are multiplied out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trestle.llm.store import Store
from trestle.llm.vectors import complete, matrix, same_width

#: Rows in a bucket, and anchors that meet a bucket at once.
BUCKET = 8192
ANCHORS = 4096
#: Coordinates of an anchor whose ranges are looked up, and rows first tried to find a bound.
FOCUS = 8
FIRST_LOOK = 64


class Bucket:
    """Vectors of similar length with a sorted list for each coordinate of their directions."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        self.vectors = matrix(rows.column("vector"))
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = lengths.max()
        directions = self.vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """The places of all rows whose product with the anchor can reach least, and of some others."""
        everyone = np.arange(len(self.ids))
        length = np.linalg.norm(anchor)
        if least <= 0 or not length:
            return everyone
        cosine = least / (length * max(self.longest, 1e-300)) - 1e-9
        if cosine > 1:
            return everyone[:0]
        # A partner is within this angle of the anchor, so its angle to each axis differs by no more than that.
        turn = np.arccos(cosine)
        lists = []
        for f in np.argsort(-np.abs(anchor))[:FOCUS]:
            angle = np.arccos(np.clip(anchor[f] / length, -1, 1))
            ends = np.cos([min(np.pi, angle + turn), max(0.0, angle - turn)]) + [-1e-9, 1e-9]
            start, end = np.searchsorted(self.sorted[:, f], ends)
            if end - start < len(everyone):
                lists.append(self.order[start:end, f])
        if not lists:
            return everyone
        return np.flatnonzero(np.bincount(np.concatenate(lists), minlength=len(everyone)) == len(lists))

    def first_look(self, anchor: np.ndarray, allowed: np.ndarray, k: int) -> float:
        """A product that at least k allowed rows reach: the k-th best of those far out along the anchor's main coordinate."""
        main = int(np.argmax(np.abs(anchor)))
        order = self.order[:, main] if anchor[main] < 0 else self.order[::-1, main]
        some = order[allowed[order]][:FIRST_LOOK]
        return np.partition(self.vectors[some] @ anchor, -k)[-k] if len(some) >= k else -np.inf


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, ties by id."""
    if len(scores) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _positives(k: int):
    def search(bucket: Bucket, anchors: pa.Table) -> Iterator[tuple]:
        for i, label, vector in zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), matrix(anchors.column("vector"))):
            allowed = (bucket.labels == label) & (bucket.ids != i)
            near = bucket.feasible(vector, bucket.first_look(vector, allowed, k))
            near = near[allowed[near]]
            scores = bucket.vectors[near] @ vector
            for n in _best(bucket.ids[near], scores, k):
                yield i, bucket.ids[near[n]], scores[n]

    return search


def _negatives(k: int, low: int, high: int):
    def search(bucket: Bucket, anchors: pa.Table) -> Iterator[tuple]:
        columns = (anchors.column(c).to_pylist() for c in ("id", "label", "positives"))
        for i, label, positives, vector in zip(*columns, matrix(anchors.column("vector"))):
            near = bucket.feasible(vector, min(low * p["score"] for p in positives) / 100)
            near = near[bucket.labels[near] != label]
            scores = bucket.vectors[near] @ vector
            for p in positives:
                fits = np.flatnonzero((low * p["score"] <= 100 * scores) & (100 * scores <= high * p["score"]))
                for n in fits[_best(bucket.ids[near[fits]], scores[fits], k)]:
                    yield i, p["id"], bucket.ids[near[n]], p["score"], scores[n]

    return search


def _meet(buckets: DataFrame, anchors: DataFrame, counts: tuple[int, int], search: Callable, columns: str) -> DataFrame:
    """What search finds for each block of anchors in each bucket."""
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.float64()) for c in columns.split(", ")])

    def one(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = list(search(Bucket(rows), asked)) if rows.num_rows and asked.num_rows else []
        return pa.table([pa.array(x, f.type) for x, f in zip(zip(*found), schema)] if found else [[]] * len(schema), schema=schema)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = buckets.withColumn("block", every(counts[1])).groupBy("bucket", "block")
    right = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(counts[1])).cast("int")).withColumn("bucket", every(counts[0]))
    return left.cogroup(right.groupBy("bucket", "block")).applyInArrow(one, columns)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    is_anchor is a condition on the id. An anchor's positives are the rows of its label with the largest inner products. For
    each of them, the negatives are the best rows of other labels that score between low and high percent of it. Ties
    go to the lesser id. Scores are exact where all components are whole numbers; a vector shorter than others
    counts as one that goes on with zeros.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no part. A repeated id counts
    once, with the least of its vectors. An anchor without positives or negatives gives no rows.
    """
    store = Store(vectors.sparkSession, "hard_negatives")
    whole = same_width(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & complete(vector_col)), vector_col)
    one = F.min(F.struct(F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("long").alias("label")))
    rows = store.keep(whole.groupBy(F.col(id_col).cast("long").alias("id")).agg(one.alias("_one")).select("id", "_one.*"))
    n = rows.count()
    asked = rows.where(is_anchor(F.col("id")))
    counts = max(1, -(-n // BUCKET)), max(1, -(-asked.count() // ANCHORS))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    buckets = store.keep(rows.repartitionByRange(counts[0], length.desc(), F.xxhash64("id")).withColumn("bucket", F.spark_partition_id()))

    found = _meet(buckets, asked, counts, _positives(positives), "id long, positive long, score double")
    best = Window.partitionBy("id").orderBy(F.desc("score"), "positive")
    found = found.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= positives)
    found = found.groupBy("id").agg(F.collect_list(F.struct(F.col("positive").alias("id"), "score")).alias("positives"))
    met = _meet(buckets, store.keep(asked.join(found, "id")), counts, _negatives(negatives, low, high), "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    whole_score = lambda c: F.col(c).cast("long").alias(c)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", whole_score("positive_score"), whole_score("negative_score"))
