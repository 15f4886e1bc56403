"""Project control: estimates against purchasing, deliveries, suppliers and time.

Children are reduced to one row per key before they are joined, so no order or receipt is counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.functions.columns import line_total, utc_date

#: The stages of a project, from first contact to first money.
STAGES = ["intake", "estimate", "request", "purchase", "delivery", "execution", "billing", "payment"]


def live(table: DataFrame) -> DataFrame:
    return table.where(F.col("deleted_at").isNull())


def placed_orders(pos: DataFrame) -> DataFrame:
    """Live orders that bind the firm: neither drafts nor cancelled."""
    return live(pos).where(~F.col("status").isin("draft", "cancelled"))


def current_estimates(boqs: DataFrame) -> DataFrame:
    """The estimate that each project is built to: its highest live version that is approved or sent."""
    agreed = live(boqs).where(F.col("status").isin("approved", "sent"))
    latest = F.max_by(F.struct("boq_id", "total_cost"), F.struct("version", "boq_id"))
    return agreed.groupBy("project_id").agg(latest.alias("_b")).select("project_id", "_b.boq_id", "_b.total_cost")


def budget_vs_commitments(projects: DataFrame, boqs: DataFrame, pos: DataFrame, grn: DataFrame) -> DataFrame:
    """Per live project: estimated cost, value ordered, value received, and what remains of the budget.

    budget and remaining are null without an approved or sent estimate; remaining is negative when overspent.
    """
    orders = placed_orders(pos).select("po_id", "project_id", "quantity_ordered", "unit_price")
    committed = orders.groupBy("project_id").agg(F.sum(line_total(F.col("quantity_ordered"), F.col("unit_price"))).alias("committed"))
    kept = live(grn).where(F.col("status") != "rejected").select("po_id", "quantity_received").join(orders, "po_id")
    received = kept.groupBy("project_id").agg(F.sum(line_total(F.col("quantity_received"), F.col("unit_price"))).alias("received"))
    budget = current_estimates(boqs).select("project_id", F.col("total_cost").alias("budget"))
    x = live(projects).select("project_id", "project_name").join(budget, "project_id", "left")
    x = x.join(committed, "project_id", "left").join(received, "project_id", "left")
    committed, received = (F.coalesce(c, F.lit(0)).cast("decimal(28,2)") for c in ("committed", "received"))
    return x.select(
        "project_id", "project_name", "budget", committed.alias("committed"), received.alias("received"),
        (F.col("budget") - committed).cast("decimal(28,2)").alias("remaining"),
    )


def material_requirements(
    projects: DataFrame, boqs: DataFrame, sections: DataFrame, items: DataFrame, prs: DataFrame, pos: DataFrame, grn: DataFrame
) -> DataFrame:
    """Per live line of each live project's current estimate: required, ordered and received, and what is still to do."""
    estimates = current_estimates(boqs).join(live(projects).select("project_id"), "project_id", "left_semi")
    lines = (
        live(items).select("item_id", "section_id", F.col("quantity").alias("required"))
        .join(live(sections).select("section_id", "boq_id"), "section_id")
        .join(estimates.select("boq_id", "project_id"), "boq_id")
    )
    arrived = live(grn).where(F.col("status") != "rejected").groupBy("po_id").agg(F.sum("quantity_received").alias("received"))
    bought = (
        placed_orders(pos).select("po_id", "pr_id", "quantity_ordered")
        .join(arrived, "po_id", "left")
        .join(live(prs).select("pr_id", F.col("boq_item_id").alias("item_id")), "pr_id")
        .groupBy("item_id")
        .agg(F.sum("quantity_ordered").alias("ordered"), F.sum("received").alias("received"))
    )
    ordered, received = (F.coalesce(c, F.lit(0)).cast("decimal(24,3)") for c in ("ordered", "received"))
    left = lambda x: F.greatest(x, F.lit(0)).cast("decimal(24,3)")
    return lines.join(bought, "item_id", "left").select(
        "item_id", "project_id", "required", ordered.alias("ordered"), received.alias("received"),
        left(F.col("required") - ordered).alias("to_order"), left(ordered - received).alias("to_receive"),
    )


def supplier_scorecard(pos: DataFrame, grn: DataFrame, as_of: dt.date) -> DataFrame:
    """Per supplier with a placed order: orders delivered, on time, late and overdue; receipts inspected and rejected.

    An order is judged by its first receipt. Without an expected date it is never on time, late or overdue.
    """
    receipts = live(grn).groupBy("po_id").agg(
        utc_date(F.min("received_at")).alias("first"),
        F.count_if(F.col("status") != "pending_inspection").alias("inspected"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    x = placed_orders(pos).select("po_id", "supplier_id", F.col("expected_delivery_date").alias("due")).join(receipts, "po_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return x.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("first").alias("delivered"),
        F.count_if(F.col("first") <= F.col("due")).alias("on_time"),
        F.count_if(F.col("first") > F.col("due")).alias("late"),
        F.count_if(F.col("first").isNull() & (F.col("due") < F.lit(as_of))).alias("overdue"),
        total("inspected"),
        total("rejected"),
    )


def boq_version_changes(boqs: DataFrame, sections: DataFrame, items: DataFrame) -> DataFrame:
    """Lines that a live estimate adds to, removes from or alters against the version it replaces.

    Lines correspond by section name, description and unit; equal ones within a version are added up. Both versions
    go into one aggregate, so a null unit meets a null unit and no outer join is needed.
    """
    line = ["section_name", "description", "unit"]
    figures = ["quantity", "cost", "selling"]
    priced = (
        live(items)
        .select(
            "section_id", "description", "unit", "quantity",
            line_total(F.col("quantity"), F.col("unit_cost")).alias("cost"),
            line_total(F.col("quantity"), F.col("selling_price")).alias("selling"),
        )
        .join(live(sections).select("section_id", "section_name", F.col("boq_id").alias("_version")), "section_id")
    )
    replaced = boqs.select(F.col("boq_id").alias("parent_boq_id"))
    pairs = live(boqs).select("boq_id", "parent_boq_id").join(replaced, "parent_boq_id", "left_semi")

    def side(version: str, name: str) -> DataFrame:
        lines = priced.join(pairs.select("boq_id", F.col(version).alias("_of")), F.col("_version") == F.col("_of"))
        return lines.select("boq_id", *line, *[F.col(c).alias(f"{name}_{c}") for c in figures])

    both = side("parent_boq_id", "old").unionByName(side("boq_id", "new"), allowMissingColumns=True)
    sums = [F.sum(f"{side}_{c}").alias(f"{side}_{c}") for c in figures for side in ("old", "new")]
    told = both.groupBy("boq_id", *line).agg(*sums)
    change = (
        F.when(F.col("old_quantity").isNull(), "added")
        .when(F.col("new_quantity").isNull(), "removed")
        .when((F.col("old_quantity") != F.col("new_quantity")) | (F.col("old_cost") != F.col("new_cost"))
              | (F.col("old_selling") != F.col("new_selling")), "changed")
    )
    told = told.withColumn("change", change).where(F.col("change").isNotNull())
    types = {"quantity": "decimal(24,3)", "cost": "decimal(28,2)", "selling": "decimal(28,2)"}
    values = [F.coalesce(f"{s}_{c}", F.lit(0)).cast(types[c]).alias(f"{s}_{c}") for c in figures for s in ("old", "new")]
    return told.select("boq_id", *line, "change", *values)


def project_lifecycle(
    projects: DataFrame, boqs: DataFrame, prs: DataFrame, pos: DataFrame, grn: DataFrame, phases: DataFrame,
    invoices: DataFrame, payments: DataFrame,
) -> DataFrame:
    """Per live project: the day it first reached each stage, the last stage reached, and days from intake to payment.

    All events go into one aggregate per project, so a busy project is reduced before the shuffle.
    """
    bills = live(invoices).where(F.col("status") != "cancelled").select("invoice_id", "project_id", "issued_date")
    delivered = live(grn).select("po_id", "received_at").join(live(pos).select("po_id", "project_id"), "po_id")
    paid = payments.select("invoice_id", "paid_at").join(bills, "invoice_id")

    def reached(stage: str, table: DataFrame, day: Column) -> DataFrame:
        return table.select("project_id", day.alias(stage))

    events = reached("estimate", live(boqs), utc_date(F.col("created_at")))
    for more in (
        reached("request", live(prs), utc_date(F.col("created_at"))),
        reached("purchase", live(pos), utc_date(F.col("created_at"))),
        reached("delivery", delivered, utc_date(F.col("received_at"))),
        reached("execution", live(phases), F.col("actual_start")),
        reached("billing", bills, F.col("issued_date")),
        reached("payment", paid, F.col("paid_at")),
    ):
        events = events.unionByName(more, allowMissingColumns=True)
    first = events.groupBy("project_id").agg(*[F.min(s).alias(s) for s in STAGES[1:]])
    x = live(projects).select("project_id", utc_date(F.col("created_at")).alias("intake")).join(first, "project_id", "left")
    last = F.coalesce(*[F.when(F.col(s).isNotNull(), F.lit(s)) for s in reversed(STAGES)])
    return x.select("project_id", *STAGES, last.alias("stage"), F.datediff("payment", "intake").alias("days_to_payment"))


# ---------------------------------------------------------------- check SQL (DuckDB, tables as views): the expected result of each report

BUDGET_VS_COMMITMENTS_SQL = """
SELECT p.project_id, p.project_name, b.total_cost AS budget, c.v AS committed, r.v AS received, b.total_cost - c.v AS remaining
FROM projects p
LEFT JOIN LATERAL (
    SELECT total_cost FROM boqs WHERE project_id = p.project_id AND deleted_at IS NULL AND status IN ('approved', 'sent')
    ORDER BY version DESC, boq_id DESC LIMIT 1) b ON true,
LATERAL (
    SELECT COALESCE(SUM(round(quantity_ordered * unit_price, 2)), 0) AS v FROM purchase_orders
    WHERE project_id = p.project_id AND deleted_at IS NULL AND status NOT IN ('draft', 'cancelled')) c,
LATERAL (
    SELECT COALESCE(SUM(round(g.quantity_received * o.unit_price, 2)), 0) AS v
    FROM purchase_orders o JOIN grn g ON g.po_id = o.po_id
    WHERE o.project_id = p.project_id AND o.deleted_at IS NULL AND o.status NOT IN ('draft', 'cancelled')
      AND g.deleted_at IS NULL AND g.status <> 'rejected') r
WHERE p.deleted_at IS NULL
"""

SUPPLIER_SCORECARD_SQL = """
WITH o AS (
    SELECT *, (SELECT CAST(MIN(received_at) AS DATE) FROM grn g WHERE g.po_id = p.po_id AND g.deleted_at IS NULL) AS first
    FROM purchase_orders p WHERE deleted_at IS NULL AND status NOT IN ('draft', 'cancelled')),
g AS (
    SELECT o.supplier_id, COUNT(*) FILTER (g.status <> 'pending_inspection') AS inspected,
           COUNT(*) FILTER (g.status = 'rejected') AS rejected
    FROM o JOIN grn g ON g.po_id = o.po_id WHERE g.deleted_at IS NULL GROUP BY 1)
SELECT o.supplier_id, COUNT(*) AS orders, COUNT(first) AS delivered,
       COUNT(*) FILTER (first <= expected_delivery_date) AS on_time,
       COUNT(*) FILTER (first > expected_delivery_date) AS late,
       COUNT(*) FILTER (first IS NULL AND expected_delivery_date < DATE '2026-07-01') AS overdue,
       COALESCE(ANY_VALUE(g.inspected), 0) AS inspected, COALESCE(ANY_VALUE(g.rejected), 0) AS rejected
FROM o LEFT JOIN g ON g.supplier_id = o.supplier_id
GROUP BY o.supplier_id
"""
