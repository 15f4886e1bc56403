"""Packing documents into training sequences of one length, with little padding.

Documents are tokenized where they are read and cut into whole sequences and a rest. Only the pieces' sizes and
checksums are shuffled. First-fit decreasing then packs the pieces in independent random groups.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from string import ascii_lowercase as LETTERS

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.text_arrays import SPACES, lower, raw, slices
from trestle.session import checkpoint_root

SEQUENCE = 2048
#: Pieces packed together: enough to leave little padding, few enough for one task.
GROUP = 20_000
#: Distinct words whose ids a task remembers.
REMEMBERED = 500_000
#: Words that the tokenizer encodes in one call.
ASKED = 10_000
#: Kinds of bytes.
SPACE, LETTER, CUT_OFF = 1, 2, 3
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


class WordIds:
    """Token ids of texts, for tokenizers that drop white space and never join words across it.

    Each distinct word is encoded once; a text's ids are those of its words in a row. Where the tokenizer ignores case
    and always cuts between a letter and, say, a comma, so do we: "The", "the," and "the" are then one word to encode.
    """

    #: Whether the tokenizer ignores case and hands words of ASCII letters to its model as they are.
    plain = False
    #: Each byte's kind: white space, ASCII letter, or what the tokenizer always cuts off from a letter before it.
    kinds = bytes(SPACE if space else 0 for space in SPACES)
    #: Texts that are one token wherever they occur, in lower case.
    added: tuple[bytes, ...] = ()

    def __init__(self, tokenizer_file: str):
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.normalized or t.content.isalpha() for t in added) or self.parts(LETTERS) != [LETTERS] or self.parts(LETTERS.upper()) != [LETTERS]:
            return
        self.plain, self.added = True, tuple(t.content.lower().encode() for t in added)
        kinds = bytearray(self.kinds)
        for c in map(chr, range(128)):
            if c.isalpha():
                kinds[ord(c)] = LETTER
            elif not SPACES[ord(c)] and self.parts(f"a{c}a")[0] == "a":
                kinds[ord(c)] = CUT_OFF
        self.kinds = bytes(kinds)

    def parts(self, text: str) -> list[str]:
        """What the tokenizer's model gets to see of a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def learn(self, words: list[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        if self.plain:
            # The steps before the model leave these words alone.
            model = self.tokenizer.model
            small = [w for w in new if w.isalpha() and w.islower()]
            self.known.update((w, array("I", [t.id for t in model.tokenize(w.decode())]).tobytes()) for w in small)
            new = [w for w in new if w not in self.known]
        # A tokenizer's answer holds far more than the ids, so few words are asked for at once.
        for i in range(0, len(new), ASKED):
            some = new[i : i + ASKED]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self.known.update((w, array("I", x.ids).tobytes()) for w, x in zip(some, found))

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all words in a row, where each word starts, and each text's first word (one more at the end)."""
        kinds = np.frombuffer(data.tobytes().translate(self.kinds), np.uint8)
        inside = kinds != SPACE
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        small = lower(data)
        text = small.tobytes()
        if self.plain and not any(token in text for token in self.added):
            starts[1:] |= (kinds[1:] == CUT_OFF) & (kinds[:-1] == LETTER)
            # A letter may form one character with an accent after it, and not every such pair exists in both cases.
            np.copyto(small[:-1], data[:-1], where=data[1:] >= 128)
            data = small
        begin = offsets[offsets < len(data)]
        starts[begin] = inside[begin]
        words = data[inside]
        return words, np.append(np.flatnonzero(starts[inside]), len(words)), np.searchsorted(np.flatnonzero(starts), offsets)

    def of(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text, then end_id."""
        data, offsets = raw(texts)
        end = np.array([end_id], np.uint32)
        if not len(data):
            yield from [end] * len(texts)
            return
        data, starts, first = self.cut(data, offsets)
        # Arrow finds the distinct words without copies.
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.learn(words)
        ids, places = raw(pa.array([self.known[w] for w in words], pa.large_binary()).take(coded.indices))
        bounds = places[first].tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield np.concatenate([ids[a:b].view(np.uint32), end])


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE, end_id: int = 1) -> DataFrame:
    """Each document's ids and end_id, cut every `sequence` ids: one row per piece with its checksum.

    A null or empty text is one piece that holds only end_id. Repeated rows give repeated pieces.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(tokenizer_file)
        for batch in slices(batches):
            source, rows = [], []
            for i, ids in enumerate(encoder.of(batch.column("text"), end_id)):
                ids = ids.astype("<u4")
                for start in range(0, len(ids), sequence):
                    piece = ids[start : start + sequence]
                    source.append(i)
                    rows.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
            yield pa.record_batch([batch.column("id").take(pa.array(source)), *columns], ["id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(cut, f"id {kind}, {PIECES}")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: the longest first, each into the first bin with room.

    A tournament tree holds the most room in any bin below each node, so finding the first bin that fits takes one
    walk from the root. Ties keep their order.
    """
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [0] * n, [0] * n
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = sizes[i], 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def pack(pieces: DataFrame, sequence: int = SEQUENCE, group: int = GROUP, seed: int = 11) -> DataFrame:
    """Adds sequence_id and offset to pieces that have a length of 1 to `sequence`.

    Whole sequences stand alone. The others are dealt to random groups of about `group` rows by a number that each
    row gets when the pieces are written, so repeated rows spread like any others. No pieces: no rows.
    """
    checkpoint_root(pieces.sparkSession)
    stored = pieces.checkpoint().withColumn("_row", F.monotonically_increasing_id())
    groups = max(1, -(-stored.where(F.col("length") < sequence).count() // group))
    names = pieces.columns
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64())])

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by("_row")
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), sequence)
        ids = bins * groups + table.column("_group")[0].as_py()
        packed = table.select(names)
        for field, values in zip(schema, (ids, offsets)):
            packed = packed.append_column(field, pa.array(values))
        return packed

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    rest = stored.where(F.col("length") < sequence).withColumn("_group", F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(groups)))
    packed = rest.groupBy("_group").applyInArrow(fill, f"{kinds}, sequence_id long, offset long")
    whole = stored.where(F.col("length") >= sequence).select(*names, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(whole)


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document goes: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    return pack(token_pieces(docs, tokenizer_file, id_col, text_col, sequence), sequence).withColumnRenamed("id", id_col)
