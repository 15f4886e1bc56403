"""Conversations rebuilt from the quotations in messages, without thread headers.

Each line's quote marks give its level. Quoted passages are joined, by a hash of their normalised text, to the latest
earlier message that wrote them. The message that wrote most of what is quoted, by length and rarity, is the one replied
to, and those links make conversations. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trestle.session import checkpoint_root

MARKS = r"^((?:[ \t]*>)+)"
#: A line that only introduces a quotation.
WROTE = r"(?i)^\s*(on .*wrote|le .*écrit|am .*schrieb|el .*escribió)\s*:\s*$"
#: Messages, in order of sending, among which a passage's author is looked up row by row.
CELL = 50_000


def _normal(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def passages(messages: DataFrame) -> DataFrame:
    """id, sent, own (the text without quotations) and runs: level, hash and length of each run of lines with one level.

    A blank line ends a run, and so does a change of level. Runs without text are left out. What a message says and
    what it answers to make one run more, which tells it from others that say the same.
    """
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", ""))
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, MARKS, "").alias("line")))
    leveled = messages.select("id", "sent", F.filter(lines, lambda x: ~x["line"].rlike(WROTE)).alias("lines"))
    # Runs are joined with their level in front and cut apart again, which takes one pass over the lines. The two
    # characters that mark them may not come from the text.
    blank = lambda x: F.trim(x["line"]) == ""
    before = lambda i: F.get("lines", i - 1)
    opens = lambda x, i: ~blank(x) & ((i == 0) | blank(before(i)) | (before(i)["level"] != x["level"]))
    mark = lambda x, i: F.when(opens(x, i), F.concat(F.lit("\u0001"), x["level"].cast("string"), F.lit("\u0002"))).otherwise("")
    marked = F.transform("lines", lambda x, i: F.concat(mark(x, i), F.translate(x["line"], "\u0001\u0002", "  ")))
    own = F.btrim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n"), F.lit(" \t\r\n"))
    cut = leveled.select("id", "sent", own.alias("own"), F.split(F.array_join(marked, "\n"), "\u0001").alias("parts"))
    runs = F.transform(
        F.filter("parts", lambda r: r.contains("\u0002")),
        lambda r: F.struct(F.substring_index(r, "\u0002", 1).cast("int").alias("level"), _normal(F.substring_index(r, "\u0002", -1)).alias("text")),
    )
    told = cut.select("id", "sent", "own", F.filter(runs, lambda r: r["text"] != "").alias("runs"))
    hashed = F.transform("runs", lambda r: F.struct(r["level"].alias("level"), F.xxhash64(r["text"]).alias("passage"), F.length(r["text"]).alias("length")))
    return told.select("id", "sent", "own", F.concat(hashed, _with_context(0), _with_context(1)).alias("runs"))


def _with_context(level: int) -> Column:
    """All runs of a level and of the next one as one more run of that level; none if the level has no run."""
    texts = F.transform(F.filter("runs", lambda r: r["level"].isin(level, level + 1)), lambda r: F.concat((r["level"] - level).cast("string"), r["text"]))
    whole = F.struct(F.lit(level).alias("level"), F.xxhash64(F.lit("whole"), F.array_join(texts, "\n")).alias("passage"), F.length(F.array_join(texts, "")).alias("length"))
    return F.when(F.exists("runs", lambda r: r["level"] == level), F.array(whole)).otherwise(F.array().cast("array<struct<level:int,passage:bigint,length:int>>"))


def authors(parsed: DataFrame) -> DataFrame:
    """The latest earlier author of each quoted passage: id, level, author, and weight: its length, divided by its authors.

    A passage that very many messages hold is looked up in two steps: among the messages sent about the same time, and
    then in the last such group before with an author. So its rows are spread over many tasks.
    """
    runs = parsed.select("id", "sent", F.explode("runs").alias("run")).select("id", "sent", "run.*").distinct()
    quoted = runs.where("level > 0").select("passage").distinct()
    runs = runs.join(quoted, "passage", "left_semi")
    low, high, n = parsed.agg(F.min("sent"), F.max("sent"), F.count(F.lit(1))).first()
    width = max(1, ((high or 0) - (low or 0)) * CELL // max(n, 1))
    written = F.when(F.col("level") == 0, F.struct("sent", "id"))
    rows = runs.withColumn("cell", F.floor((F.col("sent") - F.lit(low or 0)) / width)).withColumn("written", written)
    last = F.last("written", ignorenulls=True)
    # A message's quotations come before its own words, so one that repeats what it quotes is not its own author.
    earlier = Window.partitionBy("passage", "cell").orderBy("sent", "id", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, -1)
    near = last.over(earlier)
    before = Window.partitionBy("passage").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("passage", "cell").agg(F.max("written").alias("written"), F.count("written").alias("n"))
    cells = cells.select("passage", "cell", last.over(before).alias("far"), F.sum("n").over(Window.partitionBy("passage")).alias("n"))
    found = rows.withColumn("near", near).where("level > 0").join(cells, ["passage", "cell"])
    return found.withColumn("author", F.coalesce("near", "far")).where("author is not null").select("id", "level", "author", (F.col("length") / F.col("n")).alias("weight"))


def parents(found: DataFrame) -> DataFrame:
    """The message that each one replies to: id, parent.

    It wrote most of what is quoted at the shallowest level. Levels where only common phrases are quoted, with less than
    one character for each of their authors, come after all others.
    """
    weighed = found.groupBy("id", "level", "author").agg(F.sum("weight").alias("weight"))
    best = F.max(F.struct(F.col("weight") >= 1, -F.col("level"), "weight", "author"))
    return weighed.groupBy("id").agg(best.alias("best")).select("id", F.col("best.author.id").alias("parent"))


def conversations(messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent", text_col: str = "text") -> DataFrame:
    """One row per message in reply order: conversation_id, depth, message_id, parent_id, sent, text without quotations.

    A conversation is named by its first message. sent is a whole number that grows with time; a null counts as 0.
    A message whose quotations nobody wrote earlier starts a conversation. Rows repeated with their id count once,
    and rows without an id are left out, because nothing could refer to them.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select(messages[id_col].alias("id"), F.coalesce(messages[sent_col].cast("long"), F.lit(0)).alias("sent"), messages[text_col].alias("text"))
    rows = rows.where("id is not null").groupBy("id").agg(F.min(F.struct("sent", "text")).alias("m")).select("id", "m.sent", "m.text")
    parsed = passages(rows).checkpoint()
    links = parents(authors(parsed)).checkpoint()
    # Each message knows an ancestor and the steps to it; asking that ancestor for its own doubles the steps. Messages
    # that know their conversation's first one are settled and only answer.
    start = parsed.select("id").join(links, "id", "left")
    paths = start.select("id", F.coalesce("parent", "id").alias("root"), F.col("parent").isNotNull().cast("int").alias("depth"), F.col("parent").isNull().alias("settled")).checkpoint()
    while not paths.where("not settled").isEmpty():
        above = paths.select(F.col("id").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_depth"), F.col("settled").alias("_settled"))
        moved = paths.where("not settled").join(above, "root").select("id", F.col("_root").alias("root"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_settled").alias("settled"))
        paths = paths.where("settled").unionByName(moved).checkpoint()
    paths = paths.drop("settled")
    told = parsed.join(links, "id", "left").join(paths, "id")
    return told.select(F.col("root").alias("conversation_id"), "depth", F.col("id").alias("message_id"), F.col("parent").alias("parent_id"), "sent", F.col("own").alias("text")).orderBy("conversation_id", "depth", "sent", "message_id")
