"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trestle.session import checkpoint_root


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def money(x: Column, precision: int = 18, scale: int = 2) -> Column:
    """Round half away from zero to the scale, then fix the type."""
    return F.round(x, scale).cast(f"decimal({precision},{scale})")


def line_total(quantity: Column, price: Column) -> Column:
    """quantity x price, exact, rounded once to cents (generated-column rule)."""
    return money(quantity * price)


def stable_id(*parts: Column) -> Column:
    """A UUID-shaped id derived from its inputs, so retries and both ends of a link agree."""
    h = F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def global_position(df, order: list[Column], name: str = "position"):
    """Add a 1-based position over a total order without funnelling rows into one task.

    The frame is range-partitioned by the sort; each row's position is its
    index inside its partition plus the row count of all earlier partitions.
    Only the per-partition counts (one row per partition) are joined back.
    The sorted rows are stored once with their partition and index, and both
    the counts and the result are read from that copy: a second sort could cut
    the partitions elsewhere. End the order with a unique key, or ties are
    numbered arbitrarily.
    """
    sorted_df = df.orderBy(*order)
    checkpoint_root(df.sparkSession)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql.window import Window

    # One row per partition, so this small window is bounded by the partition count.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def position_within(df, group: list[str], order: list[Column], name: str = "position"):
    """Add a 1-based position inside each group without putting a whole group in one task.

    A window partitioned by the group would sort a hot group in a single
    task. Here the rows are numbered over one global range-partitioned sort
    of (group, order), which splits any group across partitions, and each
    row's position is its global number minus its group's first number.
    Only one row per group (its first number) is aggregated and joined back.
    """
    key = [F.col(g) for g in group]
    numbered = global_position(df, key + list(order), "_g")
    firsts = numbered.groupBy(*[F.col(g).alias(f"_k_{g}") for g in group]).agg(F.min("_g").alias("_g0"))
    # Null-safe, so a null group is a group of its own rather than dropped.
    cond = [numbered[g].eqNullSafe(firsts[f"_k_{g}"]) for g in group]
    return (
        numbered.join(firsts, cond)
        .withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast("int"))
        .drop("_g", "_g0", *[f"_k_{g}" for g in group])
    )
