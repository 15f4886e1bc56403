"""Mixing sources to target weights without repeating any source too often.

Targets come from water-filling: every source gets its weight's share until it reaches its cap, and what it cannot
take goes to the others by weight. A source's target is then met by whole repetitions of all its documents and one
repetition of a seeded sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trestle.session import checkpoint_root

MAX_EPOCHS = 3
#: The weights of the sources in order of their names, again and again.
WEIGHTS = (5, 2, 1)
#: Ranges of the sampling order per level; two levels place the cut within a few documents.
CELLS = 4096
WORDS = r"[\x09-\x0D ]+"


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WORDS), "")).cast("long")


def water_fill(sources: DataFrame, max_epochs: int = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds target to one row per source with its source_size.

    The level is the amount per weight at which the targets add up to all sizes: sources in order of the level at
    which they are full, the first that is not full at the level left for it and those after it sets the level.
    There are as many rows as sources, so one task holds them.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("_full", "_weight", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    levels = (
        sources.withColumn("_weight", weight.cast("double"))
        .withColumn("_cap", F.col("source_size").cast("double") * max_epochs)
        .withColumn("_full", F.col("_cap") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(after))
        .withColumn("_place", F.row_number().over(filled))
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full") * (1 + 1e-12), F.struct("_place", "_level"))).over(everything)["_level"])
    )
    return levels.select("source", "source_size", F.least(F.col("_cap"), F.col("_level") * F.col("_weight")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", keep: list[str] | None = None, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: id_col, `_row` with the columns in keep, source, size, source_size, target, repeats, taken.

    Sizes are words; a null text has none, and a null source is a source of its own, the last. The sampling order is
    a seeded hash of id and text, cut where the sizes before it add up to the sampled part: first by sums per range
    of hashes, then by sums per hash inside the range that holds the cut. Nothing grows with a source but those sums.
    Repeated rows are taken together. The same input gives the same mix; no documents give no rows.
    """
    row = F.struct(*(docs[c] for c in keep)) if keep else F.lit(None)
    spot = F.pmod(F.xxhash64(docs[id_col], docs[text_col], F.lit(seed)), F.lit(CELLS * CELLS))
    sized = docs.select(docs[id_col].alias("_id"), row.alias("_row"), docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"), spot.alias("_spot"))
    checkpoint_root(docs.sparkSession)
    sizes = sized.select(F.col("source").alias("_source"), "_spot", "size").checkpoint()

    def cut(parts: DataFrame, by: Column) -> DataFrame:
        """The first range, in order, whose sizes reach past the sampled part, and what is left of that part there."""
        sums = parts.groupBy("_source", "_part", by.alias("_cell")).agg(F.sum("size").alias("_in"))
        before = F.sum("_in").over(Window.partitionBy("_source").orderBy("_cell")) - F.col("_in")
        reached = sums.withColumn("_before", before).where("_before <= _part and _before + _in > _part")
        return reached.select("_source", "_cell", "_in", (F.col("_part") - F.col("_before")).alias("_part"))

    targets = water_fill(sizes.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = targets.withColumn("_whole", F.floor(rate + 1e-12)).withColumn("_part", F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("source_size")))
    checkpointed = targets.checkpoint()
    parts = checkpointed.select(F.col("source").alias("_name"), "_part")
    same = F.col("_name").eqNullSafe(F.col("_source"))
    coarse = cut(sizes.join(parts, same), F.floor(F.col("_spot") / CELLS)).withColumnRenamed("_source", "_name").drop("_in")
    inside = sizes.join(coarse, same & (F.floor(F.col("_spot") / CELLS) == F.col("_cell"))).drop("_cell")
    fine = cut(inside, F.col("_spot")).select(F.col("_source").alias("_name"), (F.col("_cell") + (2 * F.col("_part") > F.col("_in")).cast("int")).alias("_cut"))

    plan = checkpointed.withColumnRenamed("source", "_source").join(fine, same, "left").drop("_name", "_part")
    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    repeats = F.col("_whole") + F.coalesce(F.col("_spot") < F.col("_cut"), F.lit(False)).cast("long")
    return dealt.select(
        F.col("_id").alias(id_col), "_row", "source", "size", "source_size", "target", repeats.alias("repeats"), (repeats * F.col("size")).alias("taken")
    )


def repeat_to_weights(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with the columns of docs."""
    mixed = mix_sources(docs, keep=docs.columns).where("repeats > 0")
    taken = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
    return taken.select(*(F.col("_row").getField(c).alias(c) for c in docs.columns))
