"""Line-first cleaning: judge each line, drop the failing ones, reject documents that lose too much.

Lines that only a fixed width or a verse has broken are judged together, as the one line that they are.

Everything is a built-in expression over one document, so the work is a single pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x09-\x0D ]+"
#: Characters that mark tables, markup and decorated spam.
SYMBOLS = "#*$%&|<>"
#: What ends a sentence, with closing quotes or brackets after it.
SENTENCE_END = r"[.!?…:;。！？؟।][\"'”’»)\]]*\s*$"
#: Phrases of page furniture: one of them in a short line makes the line boilerplate.
BOILERPLATE = (
    r"(?i:\b(cookies?|javascript|privacy policy|terms of (use|service)|all rights reserved|copyright|"
    r"log ?in|sign (in|up)|subscribe|newsletter|click here|read more|share (this|on)|licensed under|lorem ipsum)\b)"
)
#: Where a line really ends: before white space, after fewer than 25 characters or a sentence, and after boilerplate
#: unless the next line goes on in lower case. At any other line feed the text was only wrapped.
LINE_END = (
    r"\n(?:(?!\S)|(?<![^\n]{25}\n)|(?<=[.!?…:;。！？؟।][\"'”’»)\]]{0,3}[ \t\r]{0,3}\n)"
    rf"|(?=\P{{Ll}})(?<={BOILERPLATE}[^\n]{{0,150}}\n))"
)
#: An item of a list: a bullet or number and three words. It needs no full stop.
LIST_ITEM = r"^\s*([-–•*]|\d{1,3}[.)])(\s+[^\s|]*\p{L}[^\s|]*){3}"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Longer lines are prose: they may mention a cookie or break off without a full stop.
FURNITURE_CHARS = 150
#: Share of its characters that a document may lose.
MAX_LOST = 0.5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, boilerplate, decoration or a short fragment without an end."""
    size = F.length(line)
    # The first character may be a bullet.
    n_symbols = size - F.length(F.regexp_replace(line, f"(?!^)[{SYMBOLS}]+", ""))
    short = size <= FURNITURE_CHARS
    # Long menus are wrapped lines too, but without any punctuation.
    fragment = short | (line.contains("\n") & ~line.rlike(r"[.,;:!?…]\s"))
    return (
        (fragment & ~F.right(line, F.lit(12)).rlike(SENTENCE_END) & ~line.rlike(LIST_ITEM))
        | ~line.rlike(r"\p{Ll}|\p{Lo}")
        | (n_symbols * 20 > size)
        | (short & line.rlike(BOILERPLATE))
    )


def _near(x: Column, y: Column) -> Column:
    """Whether two packed windows have the same hash bits."""
    return (x.bitwiseXOR(y) <= F.col("_mask")) & (x.bitwiseXOR(y) >= 0)


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Word, symbol and repetition counts of every document, the verdict, and the text without failing lines.

    Returns id_col, the columns named in keep (under `_row`), and n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, n_lines, n_lines_removed, lost_share, kept and cleaned. A null or empty text has
    no words and fails. Repeated rows are judged one by one; lines of white space are neither counted nor judged.
    Lines are counted as they stand; wrapped ones stay or go together.
    """
    row = F.struct(*(docs[c] for c in keep)) if keep else F.lit(None)
    text = F.coalesce(docs[text_col], F.lit(""))
    filled = lambda lines: F.filter(lines, lambda x: x.rlike(r"[^\x09-\x0D ]"))
    split = docs.select(
        docs[id_col].alias("_id"),
        row.alias("_row"),
        text.alias("_text"),
        _words(text).alias("_words"),
        filled(F.split(text, "\n")).alias("_lines"),
        filled(F.split(text, LINE_END)).alias("_whole"),
    )
    n = F.size("_words")
    at = lambda i: F.get(F.col("_words"), i)
    windows = F.slice(F.transform("_words", lambda w, i: F.xxhash64(w, at(i + 1), at(i + 2))), 1, F.greatest(n - 2, F.lit(0)))
    hashed = split.select(
        "*",
        windows.alias("_windows"),
        (F.pow(F.lit(2.0), F.ceil(F.log2(n + 2))) - 1).cast("long").alias("_mask"),
        F.filter("_whole", lambda x: ~line_fails(x)).alias("_good"),
    )
    # The position of each window in the low bits and its hash above them: sorted, equal windows are neighbours.
    # Each step is a column of its own, because a lambda would compute what it captures again for every element.
    packed = F.transform("_windows", lambda h, i: h.bitwiseOR(F.col("_mask")) - F.col("_mask") + i)
    ordered = hashed.select("*", F.sort_array(packed).alias("_order"))
    follows = lambda a, i, x: _near(x, F.get(a, i + 1)) | _near(x, F.get(a, i - 1))
    likely = ordered.select("*", F.filter("_order", lambda x, i: follows(F.col("_order"), i, x)).alias("_likely"))
    window = lambda x: F.get("_windows", x.bitwiseAND(F.col("_mask")).cast("int"))
    at_likely = lambda i: window(F.get("_likely", i))
    found = F.filter("_likely", lambda x, i: (window(x) == at_likely(i + 1)) | (window(x) == at_likely(i - 1)))
    placed = likely.select("*", F.sort_array(F.transform(found, lambda x: x.bitwiseAND(F.col("_mask")))).alias("_places"))

    length = F.length("_text")
    covered = F.aggregate(
        F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get(F.col("_places"), i + 1) - p, F.lit(3))).cast("int")),
        F.lit(0),
        lambda total, x: total + x,
    )
    chars = lambda lines: F.aggregate(lines, F.lit(0), lambda total, x: total + F.length(x))
    measured = placed.select(
        F.col("_id").alias(id_col),
        "_row",
        n.cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", SPACE, "")).cast("long").alias("word_chars"),
        (length - F.length(F.regexp_replace("_text", f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(filled(F.split(F.array_join("_good", "\n"), "\n")))).cast("long").alias("n_lines_removed"),
        F.coalesce(F.try_divide(chars(F.col("_whole")) - chars(F.col("_good")), chars(F.col("_whole"))), F.lit(0.0)).alias("lost_share"),
        F.array_join("_good", "\n").alias("cleaned"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # A generator stands between the measures and any filter on them. A filter pushed below them would carry their
    # expressions into the lambdas above, which would then compute whole arrays again for every element.
    fixed = measured.select(F.inline(F.array(F.struct(*measured.columns))))
    judged = fixed.withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST))


def keep_good_lines(docs: DataFrame) -> DataFrame:
    """The accepted documents with their failing lines removed and n_chars brought up to date.

    Every column of docs stays. Rejected documents go.
    """
    judged = line_quality(docs, keep=docs.columns).where("kept")
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return judged.select(*(new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns))
