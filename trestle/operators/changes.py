"""Shared machinery of the write operators.

A write operator takes stored tables and a batch of requests and returns
what applying the requests one by one in ``seq`` order would produce:
the accepted rows, the rejected requests with one reason each, and any
other changed tables. The ordering is rebuilt with keyed aggregates and,
only where acceptance depends on a running value, with an ordered fold
over key-sorted partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trestle.functions import body as B
from trestle.schema import ACTION_FIELDS
from trestle.session import checkpoint_root
from trestle.sources.commands import authorization, distinct_requests

REJECT_COLUMNS = ["seq", "action", "reason_code", "reason"]


@dataclass
class WriteResult:
    """Outcome of a batch of requests."""

    accepted: DataFrame
    rejected: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def checked_requests(commands: DataFrame) -> DataFrame:
    """The log with one row per seq, and the caller check and body violations of every request.

    Jobs that apply many actions store this once: their operators then read the checks instead of planning them again.
    """
    branches = " ".join(f"WHEN action = '{act}' THEN {B.violations_sql('v', f)}" for act, f in ACTION_FIELDS.items())
    c = distinct_requests(commands).withColumn("auth", authorization(F.col("action"), F.col("actor_id"), F.col("actor_role")))
    return c.withColumn("violations", F.expr(f"CASE {branches} END")).drop("v")


def requests(commands: DataFrame, action: str, body_rules: bool = True, once: bool = True) -> DataFrame:
    """One row per seq for an action, with the caller check and body violations.

    Adds ``v`` (parsed body), ``auth`` ('401', '403' or 'allowed') and
    ``violations`` (array of field/rule structs; empty when the body passes or
    when body_rules is False). Takes the raw log or ``checked_requests``.
    Without ``once``, repeated deliveries stay, for callers that drop them by another key.
    """
    if "violations" in commands.columns:
        c = commands.where(F.col("action") == action).withColumn("v", B.parse(F.col("body")))
        return c if body_rules else c.withColumn("violations", F.array())
    if once:
        c = distinct_requests(commands, [action])
    else:
        c = commands.where(F.col("action") == action).withColumn("v", B.parse(F.col("body")))
    auth = authorization(F.col("action"), F.col("actor_id"), F.col("actor_role"))
    viol = B.violations("v", ACTION_FIELDS[action]) if body_rules else F.array()
    return c.withColumn("auth", auth).withColumn("violations", viol)


def standard_checks() -> list[tuple[str, str, Column]]:
    """Caller, role and body checks, first in the rejection precedence."""
    return [
        ("401", "no caller", F.col("auth") == "401"),
        ("403", "role not allowed", F.col("auth") == "403"),
        (
            "400",
            "invalid body",
            F.size("violations") > 0,
        ),
    ]


def decide(df: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Add ``reason_code`` and ``reason`` from the first failing check; null when all pass."""
    code = None
    text = None
    for c, label, bad in checks:
        bad = F.coalesce(bad, F.lit(False))
        code = F.when(bad, F.lit(c)) if code is None else code.when(bad, F.lit(c))
        text = F.when(bad, F.lit(label)) if text is None else text.when(bad, F.lit(label))
    return df.withColumn("reason_code", code).withColumn("reason", text)


def passed(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason_code").isNull())


def failed(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason_code").isNotNull()).select(*REJECT_COLUMNS)


SINCE = "_since_seq"


def with_since(stored: DataFrame, created: DataFrame | None = None) -> DataFrame:
    """A table extended with rows created by accepted requests, each marked with its creating seq.

    Stored rows carry a null mark. ``flag_present`` and ``lookup`` then let a
    request see a created row only when the row's seq is lower than its own.
    """
    base = stored.withColumn(SINCE, F.lit(None).cast("bigint"))
    if created is None:
        return base
    return base.unionByName(created.withColumnRenamed("seq", SINCE), allowMissingColumns=True)


def _visible(df_seq: F.Column, since: F.Column) -> F.Column:
    return since.isNull() | (since < df_seq)


def flag_present(df: DataFrame, left_on: str | Column, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether the value under ``left_on`` is among ``keys[key]``.

    The key side is reduced to one row per distinct value first, so the
    lookup never multiplies rows and its size is bounded by the number of
    keys. Keys marked with a creating seq count only for later requests.
    """
    tmp = f"_{flag}_k"
    left = df.withColumn(f"_{flag}_l", left_on if isinstance(left_on, Column) else F.col(left_on))
    if SINCE in keys.columns:
        k = (
            keys.select(F.col(key).alias(tmp), F.col(SINCE))
            .where(F.col(tmp).isNotNull())
            .groupBy(tmp)
            .agg(F.max(F.col(SINCE).isNull()).alias(f"_{flag}_st"), F.min(SINCE).alias(f"_{flag}_sn"))
        )
        out = left.join(k, left[f"_{flag}_l"] == k[tmp], "left")
        seen = F.col(f"_{flag}_st") | (F.col(f"_{flag}_sn") < F.col("seq"))
        return out.withColumn(flag, F.coalesce(seen, F.lit(False))).drop(
            tmp, f"_{flag}_l", f"_{flag}_st", f"_{flag}_sn"
        )
    k = keys.select(F.col(key).alias(tmp)).where(F.col(tmp).isNotNull()).distinct().withColumn(flag, F.lit(True))
    out = left.join(k, left[f"_{flag}_l"] == k[tmp], "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(tmp, f"_{flag}_l")


def lookup(df: DataFrame, left_on: str | Column, table: DataFrame, key: str, cols: dict[str, str]) -> DataFrame:
    """Left join selected columns of a keyed table (key unique) under new names.

    Rows marked with a creating seq are visible only to later requests.
    """
    tmp = "_lk_key"
    extra = [F.col(SINCE).alias("_lk_since")] if SINCE in table.columns else []
    right = table.select(F.col(key).alias(tmp), *extra, *[F.col(c).alias(n) for c, n in cols.items()])
    left = df.withColumn("_lk_left", left_on if isinstance(left_on, Column) else F.col(left_on))
    cond = left["_lk_left"] == right[tmp]
    if extra:
        cond = cond & _visible(left["seq"], right["_lk_since"])
    return left.join(right, cond, "left").drop(tmp, "_lk_left", *(["_lk_since"] if extra else []))


def first_per_key(df: DataFrame, key: Column | str, code: str = "409", label: str = "duplicate") -> DataFrame:
    """Among rows that passed so far, keep the lowest seq per key; reject the others.

    Rows still holding a reason are untouched. The minimum per key is a
    partial aggregate, so a hot key is combined map-side before the shuffle.
    """
    kcol = key if isinstance(key, Column) else F.col(key)
    d = df.withColumn("_fk", kcol)
    live = d.where(F.col("reason_code").isNull() & F.col("_fk").isNotNull())
    mins = live.groupBy("_fk").agg(F.min("seq").alias("_first"))
    out = d.join(mins, "_fk", "left")
    dup = F.col("reason_code").isNull() & F.col("_first").isNotNull() & (F.col("seq") != F.col("_first"))
    return (
        out.withColumn("reason", F.when(dup, F.lit(label)).otherwise(F.col("reason")))
        .withColumn("reason_code", F.when(dup, F.lit(code)).otherwise(F.col("reason_code")))
        .drop("_fk", "_first")
    )


def first_per_keys_in_order(df: DataFrame, keys: list[tuple[str, str, str]]) -> DataFrame:
    """Accept, in seq order, each pending row that no earlier accepted row shares a key with.

    ``keys`` is a list of (column, reason code, reason). A row that is the
    lowest pending seq under all its keys is certainly accepted, and pending
    rows sharing a key with it are refused; repeating this reaches the
    sequential result. Each round settles at least the lowest pending seq, and
    in practice all non-conflicting rows at once; it goes on until none is left.
    """
    spark = df.sparkSession
    pending = df.where(F.col("reason_code").isNull()).select("seq", *[k for k, _, _ in keys])
    # When at most one key repeats among pending rows, one pass over that key is exact.
    repeats = pending.agg(*[(F.count(k) - F.count_distinct(k)).alias(k) for k, _, _ in keys]).first()
    repeating = [(k, code, label) for k, code, label in keys if repeats[k] > 0]
    if len(repeating) <= 1:
        out = df
        for k, code, label in repeating:
            out = first_per_key(out, k, code, label)
        return out
    refused_parts: list[DataFrame] = []
    while True:
        cur = pending
        winners = cur
        for k, _, _ in keys:
            mins = cur.where(F.col(k).isNotNull()).groupBy(k).agg(F.min("seq").alias("_m"))
            winners = winners.join(mins, k, "left").where(F.col("_m").isNull() | (F.col("_m") == F.col("seq"))).drop("_m")
        winners = _cut(winners.select("seq", *[k for k, _, _ in keys]))
        if winners.isEmpty():
            break
        rest = cur.join(winners.select("seq"), "seq", "left_anti")
        lost = None
        for k, code, label in keys:
            hit = rest.join(winners.select(k).where(F.col(k).isNotNull()).distinct(), k, "left_semi").select(
                "seq", F.lit(code).alias("_c"), F.lit(label).alias("_r")
            )
            lost = hit if lost is None else lost.unionByName(hit)
        lost = lost.groupBy("seq").agg(F.min("_c").alias("_c"), F.first("_r").alias("_r"))
        lost = _cut(lost)
        refused_parts.append(lost)
        pending = _cut(rest.join(lost.select("seq"), "seq", "left_anti"))
        if pending.isEmpty():
            break
    refused = reduce(DataFrame.unionByName, refused_parts) if refused_parts else spark.createDataFrame(
        [], "seq bigint, _c string, _r string"
    )
    out = df.join(refused, "seq", "left")
    return (
        out.withColumn("reason_code", F.coalesce(F.col("reason_code"), F.col("_c")))
        .withColumn("reason", F.coalesce(F.col("reason"), F.col("_r")))
        .drop("_c", "_r")
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint under the cluster's checkpoint folder, for frames read more than once."""
    return _cut(df)


def _cut(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fold_sorted(
    df: DataFrame,
    key: str,
    order: list[str],
    step: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: StructType | str,
    partitions: int | None = None,
) -> DataFrame:
    """Run an ordered fold per key without collecting any key's rows.

    Rows are hash-partitioned by key and sorted by (key, order) inside each
    partition; ``step`` receives the partition as a stream of Arrow batches
    in that order and carries its running state across batch boundaries.
    A hot key stays in one task, as its rows must be taken in order, but it
    streams through the sort (which spills) instead of being held in memory.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartition(n, key).sortWithinPartitions(key, *order)
    return parted.mapInPandas(step, schema)
