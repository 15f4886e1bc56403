"""Stretches of text that repeat a phrase over and over, found by recursive frequency splitting.

A run of period q and at least LEAST_TURNS turns holds each of its words LEAST_TURNS times or more. So a word that is
rarer than that within a segment lies in no run there, and splits the segment in two. Splitting goes on until no segment
holds a rare word. Ordinary prose vanishes in a few passes, and only what is left is compared with itself at a lag.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.text_arrays import mix, raw, slices

#: A run has at least so many words, and at least so many turns of its period.
LEAST_WORDS = 6
LEAST_TURNS = 4
RUN_COLUMNS = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string, collapsed string"


def segments(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """The places of all stretches of one text in which every word occurs often enough to be part of a run.

    words holds a number for each word, text the number of the text that it stands in.
    """
    places = np.arange(len(words))
    segment = text
    while len(places):
        key = segment * (int(words.max()) + 1) + words[places]
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        stay = times[which] >= LEAST_TURNS
        places, segment = places[stay], segment[stay]
        if not len(places):
            break
        opens = np.concatenate([[True], (np.diff(places) > 1) | (np.diff(segment) != 0)])
        segment = np.cumsum(opens) - 1
        long = np.bincount(segment)[segment] >= LEAST_WORDS
        if stay.all() and long.all():
            return np.split(places, np.flatnonzero(opens)[1:])
        places, segment = places[long], segment[long]
    return []


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def lags(words: np.ndarray) -> list[int]:
    """The periods that runs among words can have.

    Windows of W words, W/2 < q <= W, that lie in a run of smallest period q first occur again q words later. A run is
    long enough for q + 1 such windows in a row. So one sort for each doubling of W finds all periods.
    """
    found: set[int] = set()
    width, hashes = 1, mix(words.astype(np.uint64), 1)
    while len(hashes) > width:
        order = np.argsort(hashes, kind="stable")
        again = np.zeros(len(hashes), np.int64)
        again[order[:-1]] = np.where(hashes[order[1:]] == hashes[order[:-1]], order[1:] - order[:-1], 0)
        cuts = np.flatnonzero(np.diff(again)) + 1
        starts = np.concatenate([[0], cuts])
        periods, times = again[starts], np.diff(np.concatenate([starts, [len(again)]]))
        found.update(periods[(periods > width // 2) & (periods <= width) & (times > periods)].tolist())
        hashes = mix(hashes[:-width] ^ mix(hashes[width:], 7), width)
        width *= 2
    return sorted(found)


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run: no neighbouring word extends it, and no smaller period fits it."""
    found: list[tuple[int, int, int]] = []
    for lag in lags(words):
        starts, ends = _stretches(words[:-lag] == words[lag:])
        enough = ends - starts + lag >= max(LEAST_WORDS, LEAST_TURNS * lag)
        for start, end in zip(starts[enough].tolist(), ends[enough].tolist()):
            length = end - start + lag
            if not any(lag % q == 0 and s <= start and start + length <= s + n for s, n, q in found):
                found.append((start, length, lag))
    return found


def _describe(words: list[bytes], found: list[tuple[int, int, int]]) -> tuple:
    found.sort(key=lambda r: (r[0], r[2]))
    best = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    if found:
        keep = np.ones(len(words), bool)
        for start, length, period in found:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    listed = "".join(f"{s},{n},{q}\n" for s, n, q in found).encode()
    collapsed = b" ".join(words)
    top = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return len(found), top[0], top[1], top[2], top[3], hashlib.sha256(listed).hexdigest(), hashlib.sha256(collapsed).hexdigest(), collapsed.decode()


def _run_rows(with_text: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 5 + [pa.string()] * 3
        for batch in slices(batches):
            data, offsets = raw(batch.column("text"))
            data = data.tobytes()
            texts = [data[a:b].split() for a, b in zip(offsets[:-1], offsets[1:])]
            sizes = np.array([len(t) for t in texts])
            words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
            first = np.concatenate([[0], np.cumsum(sizes)])
            found: list[list] = [[] for _ in texts]
            for places in segments(words, np.repeat(np.arange(len(texts)), sizes)):
                text = int(np.searchsorted(first, places[0], "right")) - 1
                found[text] += [(int(places[0] - first[text]) + s, n, q) for s, n, q in runs(words[places])]
            told = list(zip(*(_describe(t, f) for t, f in zip(texts, found))))[: 8 if with_text else 7]
            names = [c.split()[0] for c in RUN_COLUMNS.split(", ")]
            yield pa.record_batch([batch.column("id"), *(pa.array(x, k) for x, k in zip(told, kinds))], ["id", *names[: len(told)]])

    return rows


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """One row per document: n_runs, its strongest run, and digests of all runs and of the text without their repetitions.

    A run is a stretch of words that repeats with a smallest period, at least LEAST_TURNS times and over LEAST_WORDS
    words, as far as it goes. start (the first word's number from 0), length, period and exponent_milli (a thousand times
    length by period) describe the run with the most turns; of equals the first, then that with the smaller period. They are
    null in a text without runs. runs_sha256 digests a line "start,length,period" for each run, and collapsed_sha256 the
    words left when each run keeps only its first period, joined by single spaces; with_text adds them as collapsed.

    White space is that of ASCII. A null or empty text has no words and no runs. Repeated rows and null ids stay as they are.
    """
    told = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    columns = RUN_COLUMNS if with_text else RUN_COLUMNS.rsplit(", ", 1)[0]
    return told.mapInArrow(_run_rows(with_text), f"id {docs.schema[id_col].dataType.simpleString()}, {columns}").withColumnRenamed("id", id_col)
