"""Rules that must hold whatever the number of rows, partitions or conflicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import table, uid
from trestle.functions.columns import position_within
from trestle.operators import boq, changes

T0 = dt.datetime(2024, 1, 1)


def test_long_conflict_chain_equals_sequential_run(spark):
    # Row n shares its first key with the row before and its second with the row after, so every second row wins.
    n = 24
    rows = [(i, f"a{i // 2}", f"b{(i + 1) // 2}") for i in range(n)]
    df = spark.createDataFrame(rows, "seq bigint, a string, b string").withColumns(
        {"reason": F.lit(None).cast("string"), "reason_code": F.lit(None).cast("string")}
    )
    out = changes.first_per_keys_in_order(df, [("a", "409", "a"), ("b", "409", "b")])
    taken, expected = set(), []
    for seq, a, b in rows:
        if a not in taken and b not in taken:
            taken |= {a, b}
            expected.append(seq)
    assert sorted(r.seq for r in out.where("reason_code is null").collect()) == expected


def test_positions_stay_complete_over_many_rows(spark):
    # The sort's partition bounds come from a sample, which differs between runs once there are enough rows.
    n = 300_000
    df = spark.range(n).select("id", (F.col("id") % 7).alias("g"), F.xxhash64("id").alias("o"))
    out = position_within(df, ["g"], [F.col("o"), F.col("id")])
    got = out.groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("position").alias("d"), F.max("position").alias("m")).collect()
    assert sum(r.n for r in got) == n
    assert all(r.n == r.d == r.m for r in got)


def test_estimate_document_keeps_empty_sections_and_drops_deleted_rows(spark):
    b = table(spark, "boqs", [{"boq_id": uid(1), "project_id": uid(9), "version": 1, "status": "draft", "created_at": T0, "updated_at": T0}])
    s = table(spark, "boq_sections", [
        {"section_id": uid(11), "boq_id": uid(1), "section_name": "Second", "sort_order": 1, "created_at": T0},
        {"section_id": uid(12), "boq_id": uid(1), "section_name": "First", "sort_order": 0, "created_at": T0},
        {"section_id": uid(13), "boq_id": uid(1), "section_name": "Gone", "sort_order": 2, "created_at": T0, "deleted_at": T0},
    ])
    line = lambda n, order, **kw: {"item_id": uid(n), "section_id": uid(11), "description": f"line {n}", "item_order": order, "created_at": T0} | kw
    i = table(spark, "boq_items", [line(21, 1), line(22, 0), line(23, 2, deleted_at=T0)])
    (doc,) = boq.boq_document(b, s, i).collect()
    assert [(x.section_name, [y.description for y in x["items"]]) for x in doc.sections] == [("First", []), ("Second", ["line 22", "line 21"])]
