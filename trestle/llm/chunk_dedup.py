"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the bytes of each text. A chunk ends where that hash is the largest nearby, so the same
passage is cut in the same places wherever it stands, whatever was inserted before it. Stretches of several chunks are
compared by digest, so that phrases from different documents do not add up to a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trestle.llm.text_arrays import SPACES, mix, raw, slices, word_hashes

#: A chunk ends at the largest hash within so many bytes on either side, so chunks have at least one byte more.
REACH = 16
#: Shorter repetitions are figures of speech: about 20 words.
LEAST_BYTES = 110
#: A border moves so many bytes at most to spare a word; longer runs without white space are cut between characters.
WORD_BYTES = 64
#: One random number for each byte.
GEAR = mix(np.arange(256, dtype=np.uint64), 0x5851F42D4C957F2D)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of the 16 bytes that end at each byte: each byte's number shifted once for every byte after it."""
    rolled = GEAR[data]
    for step in (1, 2, 4, 8):
        shifted = rolled.copy()
        shifted[step:] += rolled[:-step] << np.uint64(step)
        rolled = shifted
    return rolled * np.uint64(0x9E3779B97F4A7C15)


def cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks end: after each byte whose hash is above the REACH before it and at least that of the REACH after."""
    rolled = gear_hashes(data)
    most = rolled.copy()
    for step in (1, 2, 4, 8):
        most[step:] = np.maximum(most[step:], most[:-step])
    # most: the largest of the 16 hashes that end here.
    before = np.zeros_like(rolled)
    before[1:] = most[:-1]
    after = np.zeros_like(rolled)
    after[:-REACH] = most[REACH:]
    return np.flatnonzero((rolled > before) & (rolled >= after)) + 1


def stretches(ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the shortest runs of whole chunks with LEAST_BYTES, from each chunk on and back from each.

    ends are the ends of all chunks, and offsets those of the texts. No run leaves its text.
    """
    borders = np.concatenate([[0], ends])
    text = np.searchsorted(offsets, borders[:-1], "right") - 1
    on = np.searchsorted(borders, borders[:-1] + LEAST_BYTES)
    fits = on < len(borders)
    fits[fits] = borders[on[fits]] <= offsets[text[fits] + 1]
    back = np.searchsorted(borders, borders[1:] - LEAST_BYTES, "right") - 1
    held = back >= 0
    held[held] = borders[back[held]] >= offsets[text[held]]
    places = np.arange(len(ends))
    runs = np.unique(np.concatenate([places[fits] * len(borders) + on[fits], back[held] * len(borders) + places[held] + 1]))
    return borders[runs // len(borders)], borders[runs % len(borders)]


def stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each text: its columns but the text, then digest, start and end in bytes of UTF-8."""
    for batch in slices(batches):
        data, offsets = raw(batch.column("text"))
        ends = np.unique(np.concatenate([cuts(data), offsets[1:]])) if len(data) else offsets[:0]
        starts, ends = stretches(ends[ends > 0], offsets)
        text = np.searchsorted(offsets, starts, "right") - 1
        digests = word_hashes(data, starts, ends)
        columns = {n: batch.column(n).take(pa.array(text)) for n in batch.schema.names if n != "text"}
        columns |= {"digest": pa.array(digests.view(np.int64))}
        columns |= {"start": pa.array((starts - offsets[text]).astype(np.int32)), "end": pa.array((ends - offsets[text]).astype(np.int32))}
        yield pa.record_batch(columns)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that a document with a lesser id has as well: id_col, text_hash, start, end, first_id.

    start and end count bytes of UTF-8; first_id is the least document that has the passage's stretches of LEAST_BYTES.
    Where that document changes, another passage starts, which may overlap the one before.
    Repetition within a document is left alone, and so are rows repeated with their id. A null id counts as the last.
    Null and empty texts have no passages.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"), docs[text_col].alias("text"))
    where = "digest long, start int, end int"
    found = texts.select("id", "text").mapInArrow(stretch_rows, f"id {kind}, {where}")
    seen = found.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("_last"), F.max(F.col("id").isNull().cast("int")).alias("_null"))
    shared = seen.where((F.col("first_id") != F.col("_last")) | (F.col("first_id").isNotNull() & (F.col("_null") == 1))).select("digest", "first_id")

    later = texts.mapInArrow(stretch_rows, f"id {kind}, text_hash long, {where}").join(shared, "digest")
    later = later.where(F.col("id").isNull() | (F.col("id") != F.col("first_id"))).groupBy("id", "text_hash", "start", "end").agg(F.min("first_id").alias("first_id"))
    by_first = Window.partitionBy("id", "text_hash", "first_id").orderBy("start", "end")
    reached = F.max("end").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("_opens", (reached.isNull() | (F.col("start") >= reached)).cast("int")).withColumn("_run", F.sum("_opens").over(by_first))
    runs = runs.groupBy("id", "text_hash", "first_id", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.select(F.col("id").alias(id_col), "text_hash", "start", "end", "first_id")


def _whole_words(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without the words that it cuts in two, or without the cut characters where no white space is near."""
    first = next((i for i in range(start, min(start + WORD_BYTES, end)) if i == 0 or SPACES[data[i - 1]]), None)
    last = next((i for i in range(end, max(end - WORD_BYTES, start), -1) if i == len(data) or SPACES[data[i]]), None)
    while first is None and start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while last is None and start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start if first is None else first, end if last is None else last


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            if spans:
                data, parts, at = text.encode(), [], 0
                joined: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(end, joined[-1][1])
                    else:
                        joined.append([start, end])
                for start, end in joined:
                    start, end = _whole_words(data, start, end)
                    parts.append(data[at:start])
                    at = end
                text = b"".join([*parts, data[at:]]).decode().strip()
            texts.append(text)
        yield pa.record_batch([batch.column("doc"), pa.array(texts, pa.string())], ["doc", "text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the passages that an earlier document has, with n_chars brought up to date.

    Every column of docs stays. A document of which nothing is left goes.
    """
    spans = repeated_passages(docs).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans")
    rest = F.struct(*(c for c in docs.columns if c != "text"))
    keyed = docs.select(rest.alias("doc"), docs.text.alias("text"), docs.doc_id.alias("_of"), F.xxhash64(docs.text).alias("_g"))
    told = keyed.join(spans, keyed._of.eqNullSafe(spans._id) & (keyed._g == spans._hash), "left").select("doc", "text", "spans")
    clean = told.mapInArrow(_without, f"doc {told.schema['doc'].dataType.simpleString()}, text string")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    left = clean.where(F.col("text").isNull() | (F.col("text") != ""))
    return left.select(*(new[c].alias(c) if c in new else F.col("doc").getField(c).alias(c) for c in docs.columns))
