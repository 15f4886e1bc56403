"""Near-duplicate documents by order MinHash, verified by banded alignment.

A document is the sequence of its five-word shingles, each labelled with how often it occurred before, so that
every labelled shingle is unique in its text. A sketch keeps the few shingles with the least hashes in the order in
which the text has them: two texts share a sketch if they share those shingles in that order. Texts that share one
are aligned. Exact copies are joined before that, by digest.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.store import Store
from trestle.llm.text_arrays import lower, mix, raw, slices, word_bounds, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches per document, and shingles in each. A pair with a similarity of 0.8 shares none with a chance of 5 in a million.
SKETCHES = 12
KEPT = 2
SEEDS = mix(np.arange(SKETCHES, dtype=np.uint64), 0x2545F491)[:, None]
#: What a task compares at once: a text counts 1, and 1 more for each LOAD_CHARS characters.
LOAD = 2048
LOAD_CHARS = 8192


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """The hashes of all runs of SHINGLE words with their occurrence numbers; a shorter text is one shingle."""
    n = max(1, len(words) - SHINGLE + 1)
    shingles = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        shingles = mix(shingles ^ words[k : k + n], k + 1)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return shingles
    place = np.arange(n)
    seen = np.empty(n, np.uint64)
    seen[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(seen > 0, mix(shingles ^ (seen * np.uint64(0x9E3779B97F4A7C15))), shingles)


def sketches(shingles: np.ndarray) -> np.ndarray:
    """SKETCHES hashes, each of the KEPT least shingles under its own order, as the text has them."""
    kept = min(KEPT, len(shingles))
    ranks = (shingles ^ SEEDS) * np.uint64(0xFF51AFD7ED558CCD)
    ranks ^= ranks >> np.uint64(32)
    least = np.sort(np.argpartition(ranks, kept - 1, axis=1)[:, :kept], axis=1) if len(shingles) > kept else np.tile(np.arange(kept), (SKETCHES, 1))
    found = SEEDS[:, 0]
    for place in least.T:
        found = mix(found ^ shingles[place], 1)
    return found


def word_arrays(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text in lower case."""
    data, offsets = raw(texts)
    data = lower(data)
    starts, ends, first = word_bounds(data, offsets)
    hashes = word_hashes(data, starts, ends)
    yield from (hashes[a:b] for a, b in zip(first[:-1], first[1:]))


def alignment(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Labelled shingles that both texts have in the same order, as a share of all that either has.

    Labelled shingles are unique in a text, so the longest common subsequence is the longest rising run of their
    places in b. Only matches within the band count: for the needed similarity no match can lie further from the
    diagonal than the shingles that may be missing. 0 if fewer shingles match than are needed.
    """
    total = len(a) + len(b)
    needed = similarity / (1 + similarity) * total
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    order = np.argsort(b)
    spot = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    places = order[spot]
    matched = np.flatnonzero(b[places] == a)
    places = places[matched]
    places = places[np.abs(places - matched) <= total - 2 * needed + 1]
    if len(places) < needed - 1e-9:
        return 0.0
    common = len(places)
    if (places[1:] < places[:-1]).any():
        ends: list[int] = []
        for x in places.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        common = len(ends)
    return common / (total - common)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with the sketches of their text and its load in place of the text."""
    for batch in slices(batches):
        found = [sketches(labelled_shingles(words)) for words in word_arrays(batch.column("text"))]
        _, offsets = raw(batch.column("text"))
        lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * SKETCHES, np.concatenate(found).view(np.int64))
        others = [c for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*(batch.column(c) for c in others), pa.array(1 + np.diff(offsets) // LOAD_CHARS), lists], [*others, "load", "sketches"])


def alike(texts: list[np.ndarray], part: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of texts, given by their labelled shingles, that join the parts as all pairs of alike texts would.

    part holds a number for each text; texts with one number are joined already. A text's common shingles with all others
    are counted at once, and only pairs that have enough of them are aligned.
    """
    part, links = part.copy(), []
    sizes = np.array([len(t) for t in texts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(texts)), sizes)
    _, codes, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    owners, starts = owner[np.argsort(codes, kind="stable")], np.concatenate([[0], np.cumsum(times)])
    common = times[codes] > 1
    share = SIMILARITY / (1 + SIMILARITY)
    # A text with too many shingles of its own is like no other.
    for i in np.flatnonzero(np.bincount(owner, common, len(texts)) >= SIMILARITY * sizes - 1e-9):
        if (part == part[0]).all():
            break
        own = slice(first[i], first[i + 1])
        met = np.bincount(np.concatenate([owners[starts[c] : starts[c + 1]] for c in codes[own][common[own]]]), minlength=len(texts))
        enough = (met >= share * (sizes[i] + sizes) - 1e-9) & (part != part[i])
        for j in np.flatnonzero(enough[i + 1 :]) + i + 1:
            if part[j] != part[i] and alignment(texts[i], texts[j]) >= SIMILARITY - 1e-9:
                links.append((i, j))
                part[part == part[j]] = part[i]
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links a, b within each group of rows with the same sketch and lot, which follow each other."""
    nodes, texts, parts, last = [], [], [], None

    def compared() -> pa.RecordBatch:
        links = alike(texts, np.array(parts)) if len(texts) > 1 else []
        return pa.record_batch([pa.array([nodes[x[side]] for x in links], pa.int64()) for side in (0, 1)], ["a", "b"])

    for batch in slices(batches):
        keys = zip(*(batch.column(c).to_pylist() for c in ("sketch", "lot")))
        for key, node, root, words in zip(keys, batch.column("node").to_pylist(), batch.column("root").to_pylist(), word_arrays(batch.column("text"))):
            if key != last:
                yield compared()
                nodes, texts, parts, last = [], [], [], key
            nodes.append(node)
            parts.append(root)
            texts.append(labelled_shingles(words))
    yield compared()


def links_within(lots: DataFrame, members: DataFrame) -> DataFrame:
    """Links between the alike texts of each lot. lots: sketch, lot, node, root."""
    told = lots.join(members, "node").repartition("sketch", "lot").sortWithinPartitions("sketch", "lot", "node")
    return told.select("sketch", "lot", "node", "root", "text").mapInArrow(_links, "a long, b long")


def across_lots(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Lots in which every two texts of a large group meet, unless they are in one class: sketch, lot, node, root.

    A class that fills half a lot or more is dealt into chunks of its own, which never meet each other. So a large
    class of copies only meets the texts that are not yet part of it.
    """
    classed = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    half = LOAD // 2
    sizes = classed.groupBy("sketch", "root").agg(F.sum("load").alias("load"))
    mixed = sizes.groupBy("sketch").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1").select("sketch")
    kinds = sizes.join(mixed, "sketch").withColumn("kind", F.when(F.col("load") >= half, F.col("root")).otherwise(-1))
    chunks = kinds.groupBy("sketch", "kind").agg(F.ceil(F.sum("load") / half).alias("chunks"))
    every = chunks.select("sketch", "kind", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    a, b = every.toDF("sketch", "kind_a", "chunk_a"), every.toDF("sketch", "kind_b", "chunk_b")
    order = "(kind_a < kind_b or (kind_a = kind_b and kind_a = -1 and chunk_a <= chunk_b))"
    met = a.join(b, "sketch").where(order).withColumn("lot", F.xxhash64("kind_a", "chunk_a", "kind_b", "chunk_b"))
    sides = [met.select("sketch", "lot", F.col(f"kind_{x}").alias("kind"), F.col(f"chunk_{x}").alias("chunk")) for x in "ab"]
    dealt = classed.join(kinds.select("sketch", "root", "kind"), ["sketch", "root"]).join(chunks, ["sketch", "kind"])
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")))
    return dealt.join(sides[0].union(sides[1]).distinct(), ["sketch", "kind", "chunk"]).select("sketch", "lot", "node", "root")


def components(links: DataFrame, store: Store) -> DataFrame:
    """The least node that each linked node is connected to over any number of links: node, root.

    Every round, each node takes the least root among its neighbours' and then that root's root, so long chains halve.
    It ends when no root changes.
    """
    both = store.keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = store.keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        least = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        passed = roots.join(least, roots.node == least.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("_of"), F.col("root").alias("_far"))
        after = store.keep(passed.join(jump, passed.root == jump._of, "left").select("node", "old", F.least("root", "_far").alias("root")))
        roots = after.select("node", "root")
        if after.where("root < old").isEmpty():
            return roots


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, class_id (the least id of its group of near copies) and kept (one row per group).

    See classes().
    """
    return classes(docs, id_col, text_col).select(F.col("id").alias(id_col), "class_id", "kept")


def classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the digests h1 and h2 of its text, class_id and kept.

    Texts are alike if they share at least SIMILARITY of their five-word shingles in the same order, letter case
    aside. All texts with a common sketch are compared, and links make classes. Groups too large for a task are first
    dealt into lots at random, differently for each sketch, which joins most of a large class. Then the lots meet
    each other, but for what is in one class already. A null text equals an empty one, and texts without words are
    copies of each other. A null id comes last in its group. Of repeated rows, one is kept.
    """
    store = Store(docs.sparkSession, "near_duplicates")
    keep = store.keep
    text = F.coalesce(docs[text_col], F.lit(""))
    source = docs.select(docs[id_col].alias("id"), text.alias("text"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(7), text).alias("h2"))
    kind = source.schema["id"].dataType.simpleString()
    sketched = source.mapInArrow(_sketched, f"id {kind}, h1 long, h2 long, load long, sketches array<long>")
    rows = keep(sketched.withColumn("_row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "_row")).alias("first")
    texts = rows.groupBy("h1", "h2").agg(first, F.first("load").alias("load"), F.first("sketches").alias("sketches"))
    texts = keep(texts.withColumn("node", F.monotonically_increasing_id()))

    keys = texts.select("node", "load", F.explode(F.array_distinct("sketches")).alias("sketch"))
    crowded = keys.groupBy("sketch").agg(F.count(F.lit(1)).alias("n"), F.sum("load").alias("total"), F.bit_xor(F.xxhash64("node")).alias("who")).where("n > 1")
    # Sketches that the same texts share are one group.
    crowded = crowded.groupBy("n", "who").agg(F.min("sketch").alias("sketch"), F.first("total").alias("total"))
    groups = keep(keys.join(crowded.select("sketch", F.ceil(F.col("total") / LOAD).alias("lots")), "sketch"))

    # Only texts that share a sketch are read again: the row with the least id of each, reduced further where it is repeated.
    chosen = texts.join(groups.select("node").distinct(), "node").select(F.col("first.id").alias("_id"), F.col("h1").alias("g1"), F.col("h2").alias("g2"), "node")
    is_chosen = source.id.eqNullSafe(chosen._id) & (source.h1 == chosen.g1) & (source.h2 == chosen.g2)
    members = keep(source.join(chosen, is_chosen).select("node", "text").dropDuplicates(["node"]))

    dealt = groups.select("sketch", F.pmod(F.xxhash64("node", "sketch"), F.col("lots")).alias("lot"), "node", F.col("node").alias("root"))
    links = keep(links_within(dealt, members))
    roots = components(links, store)
    large = groups.where("lots > 1").select("sketch", "node", "load")
    if not large.isEmpty():
        links = links.union(keep(links_within(across_lots(large, roots), members)))
        roots = components(links, store)
    roots = texts.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))

    least = texts.join(roots, "node").select("h1", "h2", "root", "first")
    groups_of = least.groupBy("root").agg(F.min("first").alias("best"))
    named = least.join(groups_of, "root").select("h1", "h2", "best")
    return rows.join(named, ["h1", "h2"]).select("id", "h1", "h2", F.col("best.id").alias("class_id"), (F.col("_row") == F.col("best._row")).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies of a kept one, with the columns of docs. Of repeated rows one stays."""
    stay = classes(docs).where("kept").select(F.col("id").alias("_id"), F.col("h1").alias("_h1"), F.col("h2").alias("_h2"))
    text = F.coalesce(docs.text, F.lit(""))
    keyed = docs.select(F.struct(*docs.columns).alias("_doc"), docs.doc_id.alias("_of"), F.xxhash64(text).alias("_g1"), F.xxhash64(F.lit(7), text).alias("_g2"))
    same = keyed._of.eqNullSafe(stay._id) & (keyed._g1 == stay._h1) & (keyed._g2 == stay._h2)
    return keyed.join(stay, same, "left_semi").dropDuplicates(["_of", "_g1", "_g2"]).select(*(F.col("_doc").getField(c).alias(c) for c in docs.columns))
