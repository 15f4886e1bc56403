"""Scoring texts with a byte model by context-tree weighting.

Each byte is eight binary decisions. In every context of 0 to DEPTH preceding bytes, each decision has a
Krichevsky-Trofimov estimate from the training texts, and context-tree weighting mixes the estimates of all depths.
The model is one probability per byte and context, so a text's code length is a sum of lookups.

Texts are grouped in blocks. A block asks once for each distinct context and word that it holds, and the tables are
split by key: neither the counts nor the model is ever gathered in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.llm.text_arrays import SLICE_BYTES, lower, mix, raw, word_bounds, word_hashes
from trestle.session import run_folder

DEPTH = 5
#: Text bytes of a block. A larger block asks for fewer entries per byte and takes more memory.
BLOCK = 48 << 20
#: Blocks whose requests for one part of the tables are answered in one task.
BLOCKS_PER_PART = 2
#: The token that ends every text, among the word hashes.
END = np.uint64(1)
_ONE = np.uint64(1)


def held_out(id_col: Column) -> Column:
    """Documents that the model does not learn from: one in seven by the checksum of their id. A null id is learnt from."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 7 == 2, F.lit(False))


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text behind its DEPTH preceding bytes as one number, with a zero byte that ends the text.

    Contexts that reach back past the start of a text are filled with zeros. Also returns where each text starts.
    """
    sizes = np.diff(offsets)
    starts = offsets + np.arange(len(offsets)) * (DEPTH + 1)
    padded = np.zeros(len(data) + len(sizes) * (DEPTH + 1) + DEPTH, np.uint8)
    inside = np.arange(len(data)) + np.repeat(starts[:-1] + DEPTH - offsets[:-1], sizes)
    padded[inside] = data
    n = len(padded) - DEPTH
    grams = np.zeros(n, np.uint64)
    for k in range(DEPTH + 1):
        grams = (grams << np.uint64(8)) | padded[k : k + n]
    real = np.ones(n, bool)
    for k in range(1, DEPTH + 1):
        # The DEPTH places that lead up to each text's first byte hold padding.
        real[starts[1:] - k] = False
    return grams[real[: starts[-1]].nonzero()[0]] if len(sizes) else grams[:0], offsets + np.arange(len(offsets))


def _slices(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The table in slices of about SLICE_BYTES with the bytes and offsets of their texts in lower case."""
    table = table.combine_chunks()
    _, ends = raw(table.column("text"))
    start = 0
    while start < table.num_rows:
        end = min(max(int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1, start + 1), table.num_rows)
        part = table.slice(start, end - start)
        data, offsets = raw(part.column("text"))
        yield part, lower(data), offsets
        start = end


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def _count(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))
    return values[first], np.diff(np.append(first, len(values)))


class Lookup:
    """Places of known keys in a hash table with open addressing; made and asked for whole arrays."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, (2 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), np.uint64((1 << bits) - 1)
        self.keys = np.full(1 << bits, 2**64 - 1, np.uint64)
        self.index = np.full(1 << bits, -1, np.int64)
        left, at = np.arange(len(keys)), self._home(keys)
        while len(left):
            free = self.index[at] < 0
            self.index[at[free]] = left[free]
            placed = self.index[at] == left
            left, at = left[~placed], (at[~placed] + np.uint64(1)) & self.last
        used = self.index >= 0
        self.keys[used] = keys[self.index[used]]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def slots(self, asked: np.ndarray) -> np.ndarray:
        at = self._home(asked)
        left = np.flatnonzero(self.keys[at] != asked)
        while len(left):
            at[left] = (at[left] + np.uint64(1)) & self.last
            left = left[self.keys[at[left]] != asked[left]]
        return at

    def spread(self, values: np.ndarray) -> np.ndarray:
        """The values of the keys by slot."""
        return np.where(self.index >= 0, np.append(values, 0)[self.index], 0)


def _pairs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per kind of key, words and contexts: the keys of all texts, and where each text's keys start."""
    starts, ends, first = word_bounds(data, offsets)
    hashes = np.full(len(starts) + len(offsets) - 1, END)
    hashes[np.arange(len(starts)) + np.repeat(np.arange(len(offsets) - 1), np.diff(first))] = word_hashes(data, starts, ends) | np.uint64(2)
    yield hashes, first + np.arange(len(offsets))
    yield contexts(data, offsets)


def _summary(parts: int):
    """For a block: its distinct words and contexts by part of the tables, with their counts in training texts."""

    def summary(table: pa.Table) -> pa.Table:
        keys, counts = ([], []), ([], [])
        for part, data, offsets in _slices(table):
            learnt = part.column("learnt").to_numpy()
            for kind, (values, first) in enumerate(_pairs(data, offsets)):
                known = np.repeat(learnt, np.diff(first))
                found, times = _count(values[known])
                other, _ = _count(values[~known])
                keys[kind].extend([found, other])
                counts[kind].extend([times, np.zeros(len(other), np.int64)])
                if len(keys[kind]) >= 16:
                    keys[kind][:], counts[kind][:] = ([x] for x in _merge(keys[kind], counts[kind]))
        rows = []
        for kind in (0, 1):
            distinct, total = _merge(keys[kind], counts[kind])
            part = mix(distinct) % np.uint64(parts)
            for p in range(parts):
                mine = part == p
                rows.append((kind, p, distinct[mine].tobytes(), total[mine].tobytes()))
        block = table.column("block")[0].as_py()
        kind, part, blobs, totals = zip(*rows)
        return pa.table({"block": pa.array([block] * len(rows), pa.int64()), "kind": pa.array(kind, pa.int32()), "part": pa.array(part, pa.int32()), "keys": pa.array(blobs, pa.binary()), "counts": pa.array(totals, pa.binary())})

    return summary


def _unpack(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _totals(table: pa.Table) -> pa.Table:
    """The distinct keys of one part with their counts."""
    keys, counts = _merge(_unpack(table.column("keys"), np.uint64), _unpack(table.column("counts"), np.int64))
    return pa.table({"part": pa.array(np.full(len(keys), table.column("part")[0].as_py(), np.int32)), "key": keys.view(np.int64), "n": counts})


def _answer(requests: pa.Table, known: pa.Table) -> pa.Table:
    """The values of the keys that each block asked one part for."""
    keys, values = known.column("key").to_numpy().view(np.uint64), known.column("value").to_numpy()
    order = np.argsort(keys)
    keys, values = keys[order], values[order].astype(np.float32)
    found = [values[np.searchsorted(keys, asked)].tobytes() for asked in _unpack(requests.column("keys"), np.uint64)]
    return requests.select(["block", "kind", "keys"]).append_column("values", pa.array(found, pa.binary()))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x of at least 0.5, by Stirling's series from x + 6 on."""
    shift = np.zeros_like(x)
    for k in range(6):
        shift += np.log(x + k)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


#: Contexts shorter than this are weighed on the Spark driver: there are at most 257 of them, with 255 decisions each.
TOP = 2


class Subtree:
    """The decisions number k of all bytes that follow contexts with one ending, at every depth from TOP to DEPTH."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, k: int):
        byte = grams & np.uint64(255)
        self.decision = (_ONE << np.uint64(k)) | (byte >> np.uint64(8 - k))
        self.bit = ((byte >> np.uint64(7 - k)) & _ONE).astype(bool)
        self.levels = []
        below = weighted = None
        for depth in range(DEPTH, TOP - 1, -1):
            context = (grams >> np.uint64(8)) & np.uint64((1 << (8 * depth)) - 1)
            _, first, node = np.unique((context << np.uint64(8)) | self.decision, return_index=True, return_inverse=True)
            ones = np.bincount(node, counts * self.bit, len(first))
            zeros = np.bincount(node, counts, len(first)) - ones
            own = _block_probability(zeros, ones)
            split = own if below is None else np.bincount(node[below], weighted, len(first))
            self.levels.append((node, zeros, ones, own - split if below is not None else None))
            below, weighted = first, own if below is None else np.logaddexp(own, split) - np.log(2)
        self.first, self.weighted = below, weighted

    def probability(self) -> np.ndarray:
        """The mixed probability of each gram's own decision."""
        mixed = None
        for node, zeros, ones, ahead in self.levels:
            zeros, ones = zeros[node], ones[node]
            estimate = (np.where(self.bit, ones, zeros) + 0.5) / (zeros + ones + 1)
            mixed = estimate if mixed is None else blend(estimate, mixed, ahead[node], below > 0)
            below = zeros + ones
        return mixed


def blend(estimate: np.ndarray, deeper: np.ndarray, ahead: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """A context's own estimate mixed with that of the longer context, by how well each has coded the training texts.

    ahead: log of the first one's lead. A longer context that training never saw has nothing to say.
    """
    own = 1 / (1 + np.exp(-np.clip(ahead, -700, 700)))
    return np.where(seen, own * estimate + (1 - own) * deeper, estimate)


def _tops(table: pa.Table) -> pa.Table:
    """Sums over the contexts of TOP bytes with one ending: what the shorter contexts need."""
    grams, counts = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()
    out = []
    for k in range(8):
        tree = Subtree(grams, counts, k)
        node, zeros, ones, _ = tree.levels[-1]
        out.append((((grams[tree.first] >> np.uint64(8)) & np.uint64(255)) << np.uint64(8) | tree.decision[tree.first], zeros, ones, tree.weighted))
    node, zeros, ones, weighted = (np.concatenate(x) for x in zip(*out))
    return pa.table({"node": node.astype(np.int64), "zeros": zeros, "ones": ones, "weighted": weighted})


def _short_contexts(rows: list) -> np.ndarray:
    """Zeros, ones and lead of each decision after one byte, then after none: 2 x 65536 x 3."""
    out = np.zeros((2, 1 << 16, 3))
    nodes = np.array([r.node for r in rows], np.int64)
    zeros, ones, split = (np.array([getattr(r, c) for r in rows], float) for c in ("zeros", "ones", "weighted"))
    for level in (0, 1):
        own = _block_probability(zeros, ones)
        out[level, nodes] = np.stack([zeros, ones, own - split], 1)
        weighted = np.logaddexp(own, split) - np.log(2)
        nodes, place = np.unique(nodes & 255, return_inverse=True)
        zeros, ones, split = (np.bincount(place, x, len(nodes)) for x in (zeros, ones, weighted))
    return out


def _model(short: np.ndarray):
    """log10 of the probability of each byte in its context."""

    def model(table: pa.Table) -> pa.Table:
        grams, counts = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()
        total = np.zeros(len(grams))
        for k in range(8):
            tree = Subtree(grams, counts, k)
            mixed = tree.probability()
            node, zeros, ones, _ = tree.levels[-1]
            below = (zeros + ones)[node]
            ending = ((grams >> np.uint64(8)) & np.uint64(255)) << np.uint64(8)
            for level, nodes in ((0, ending | tree.decision), (1, tree.decision)):
                zeros, ones, ahead = short[level, nodes.astype(np.int64)].T
                mixed = blend((np.where(tree.bit, ones, zeros) + 0.5) / (zeros + ones + 1), mixed, ahead, below > 0)
                below = zeros + ones
            total += np.log10(mixed)
        return pa.table({"part": table.column("part"), "key": table.column("key"), "value": total})

    return model


def _score(n_tokens: int, n_distinct: int, id_type: pa.DataType):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tables = []
        for kind in (0, 1):
            mine = answers.filter(pc.equal(answers.column("kind"), kind))
            keys = np.concatenate([np.zeros(0, np.uint64), *_unpack(mine.column("keys"), np.uint64)])
            values = np.concatenate([np.zeros(0, np.float32), *_unpack(mine.column("values"), np.float32)])
            table = Lookup(keys)
            values = table.spread(values.astype(float))
            tables.append((table, values, np.log10((np.maximum(values, 0) + 1) / (n_tokens + n_distinct + 1))))
        out = []
        for part, data, offsets in _slices(texts):
            columns = []
            for kind, (values, first) in enumerate(_pairs(data, offsets)):
                table, found, base = tables[kind]
                slots = table.slots(values)
                if kind == 0:
                    columns += [np.diff(first), np.add.reduceat((found > 0).astype(np.int64)[slots], first[:-1]), np.add.reduceat(base[slots], first[:-1])]
                else:
                    columns.append(np.add.reduceat(found[slots], first[:-1]))
            out.append(pa.table([part.column("id").cast(id_type), pc.invert(part.column("learnt")), *map(pa.array, columns)], ["id", "held_out", "n_tokens", "n_known", "base_score", "score"]))
        return pa.concat_tables(out)

    return score


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Code length of every text: id_col, held_out, n_tokens, n_known, train_tokens, base_score, score.

    score is the model's log10 probability of the text in lower case and its end; base_score that of its words under
    their smoothed frequencies. A null or empty text has one token, its end. Repeated rows are scored, and learnt
    from, one by one. No documents give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = max(1, -(-size // block))
    parts = max(8, -(-blocks // BLOCKS_PER_PART))
    dealt = texts.select("id", "text", (~held_out(F.col("id"))).alias("learnt"), F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block"))

    folder = run_folder(spark, "context_tree")
    asked = dealt.groupBy("block").applyInArrow(_summary(parts), "block long, kind int, part int, keys binary, counts binary")
    asked.write.option("compression", "zstd").parquet(f"{folder}/requests")
    asked = spark.read.parquet(f"{folder}/requests")

    totals = lambda kind: asked.where(F.col("kind") == kind).groupBy("part").applyInArrow(_totals, "part int, key long, n long")
    totals(0).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    n_tokens, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()

    totals(1).write.parquet(f"{folder}/contexts")
    ending = F.col("key").bitwiseAND(((1 << (8 * TOP)) - 1) << 8)
    seen = spark.read.parquet(f"{folder}/contexts").groupBy(ending.alias("ending"))
    tops = seen.applyInArrow(_tops, "node long, zeros double, ones double, weighted double")
    short = _short_contexts(tops.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted"))).collect())
    model = seen.applyInArrow(_model(short), "part int, key long, value double")

    found = "block long, kind int, keys binary, values binary"
    answer = lambda kind, known: asked.where(F.col("kind") == kind).groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_answer, found)
    answers = answer(0, words.select("part", "key", F.col("n").cast("double").alias("value"))).union(answer(1, model))
    id_type = docs.schema[id_col].dataType.simpleString()
    from pyspark.sql.pandas.types import to_arrow_type

    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(n_tokens, n_distinct, to_arrow_type(docs.schema[id_col].dataType)), f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
