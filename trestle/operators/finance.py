"""Finance: per-project financials, invoice balances, cash flow, and the billing writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trestle.functions import body as B
from trestle.functions.columns import utc_date
from trestle.operators.changes import (
    WriteResult,
    decide,
    failed,
    first_per_key,
    flag_present,
    passed,
    requests,
    standard_checks,
)

D28 = "decimal(28,2)"
D38 = "decimal(38,2)"


def _zero(col: str, dtype: str = D28):
    return F.coalesce(F.col(col), F.lit(0)).cast(dtype)


def _payments_per_invoice(payments: DataFrame) -> DataFrame:
    """Payment total and count per invoice: one row per invoice, so later joins stay small."""
    return payments.groupBy("invoice_id").agg(
        F.sum("amount_paid").alias("paid"), F.count(F.lit(1)).alias("n_payments")
    )


def project_financial_summary(projects: DataFrame, boqs: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved estimate value, invoiced, collected and outstanding per project, each row counted once.

    Every child is aggregated to one row per project before it meets the
    project table, so no join fans out and hot projects are combined
    map-side. Soft-deleted projects are kept; payments on cancelled live
    invoices count as collected, so outstanding may be negative.
    """
    approved = (
        boqs.where(F.col("deleted_at").isNull() & (F.col("status") == "approved"))
        .groupBy("project_id")
        .agg(F.sum("total_selling").alias("approved_boq_value"))
    )
    live_inv = invoices.where(F.col("deleted_at").isNull()).select("invoice_id", "project_id", "amount", "status")
    invoiced = (
        live_inv.where(F.col("status") != "cancelled").groupBy("project_id").agg(F.sum("amount").alias("total_invoiced"))
    )
    collected = (
        live_inv.join(_payments_per_invoice(payments), "invoice_id")
        .groupBy("project_id")
        .agg(F.sum("paid").alias("total_collected"))
    )
    out = (
        projects.select("project_id", "project_code", "project_name", "status")
        .join(approved, "project_id", "left")
        .join(invoiced, "project_id", "left")
        .join(collected, "project_id", "left")
    )
    return out.select(
        "project_id",
        "project_code",
        "project_name",
        "status",
        _zero("approved_boq_value").alias("approved_boq_value"),
        _zero("total_invoiced").alias("total_invoiced"),
        _zero("total_collected").alias("total_collected"),
        (_zero("total_invoiced") - _zero("total_collected")).cast(D28).alias("outstanding"),
    )


def project_financial_summary_compat(
    projects: DataFrame, boqs: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """The per-project figures as the legacy report computes them, inflated by its join fan-out.

    With b = max(1, live BOQs) and n_i = max(1, payments on invoice i):
    invoiced = b x sum(amount_i x n_i) over live non-cancelled invoices,
    collected = b x sum of payments on live invoices, and the approved value
    sums distinct totals. The fan-out is computed from counts, never
    materialised.
    """
    live_boqs = boqs.where(F.col("deleted_at").isNull())
    per_boq = live_boqs.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("b"),
        F.sum_distinct(F.when(F.col("status") == "approved", F.col("total_selling"))).alias("approved_boq_value"),
    )
    live_inv = invoices.where(F.col("deleted_at").isNull()).select("invoice_id", "project_id", "amount", "status")
    per_inv = live_inv.join(_payments_per_invoice(payments), "invoice_id", "left").select(
        "project_id",
        "status",
        "amount",
        F.greatest(F.coalesce(F.col("n_payments"), F.lit(0)), F.lit(1)).alias("n"),
        F.coalesce(F.col("paid"), F.lit(0)).alias("paid"),
    )
    per_project = per_inv.groupBy("project_id").agg(
        F.sum(F.when(F.col("status") != "cancelled", F.col("amount").cast(D38) * F.col("n"))).alias("inv"),
        F.sum(F.col("paid").cast(D38)).alias("col"),
    )
    out = projects.select("project_id").join(per_boq, "project_id", "left").join(per_project, "project_id", "left")
    b = F.greatest(F.coalesce(F.col("b"), F.lit(0)), F.lit(1))
    invoiced = (F.coalesce(F.col("inv"), F.lit(0)).cast(D38) * b).cast(D38)
    collected = (F.coalesce(F.col("col"), F.lit(0)).cast(D38) * b).cast(D38)
    return out.select(
        "project_id",
        _zero("approved_boq_value").alias("approved_boq_value"),
        invoiced.alias("total_invoiced"),
        collected.alias("total_collected"),
        (invoiced - collected).cast(D38).alias("outstanding"),
    )


def top_outstanding_projects(summary: DataFrame, n: int = 8) -> DataFrame:
    """The n projects with the largest outstanding balance (ties by project_id), numbered from 1.

    A top-k: each task keeps its own best n and only those reach the final
    merge, so the numbering window sees at most n rows.
    """
    top = summary.orderBy(F.col("outstanding").desc(), F.col("project_id").asc()).limit(n)
    w = Window.orderBy(F.col("outstanding").desc(), F.col("project_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "project_id",
        "project_name",
        "approved_boq_value",
        "total_invoiced",
        "total_collected",
        "outstanding",
    )


def monthly_totals(payments: DataFrame) -> DataFrame:
    """Collected amount and payment count per calendar month of paid_at, every month kept."""
    return payments.groupBy(F.trunc("paid_at", "month").alias("month")).agg(
        F.sum("amount_paid").cast(D28).alias("collected"), F.count(F.lit(1)).alias("payments")
    )


def monthly_cash_flow(payments: DataFrame, n: int = 12) -> DataFrame:
    """Collections for the latest n months that have payments, numbered oldest first.

    Months without payments are not filled in.
    """
    latest = monthly_totals(payments).orderBy(F.col("month").desc()).limit(n)
    w = Window.orderBy(F.col("month").asc())
    return latest.select("month", "collected", F.row_number().over(w).cast("int").alias("position"))


def invoice_balances(invoices: DataFrame, payments: DataFrame, project_id: str | None = None) -> DataFrame:
    """Live invoices with the total paid against each (0 when none), newest first."""
    inv = invoices.where(F.col("deleted_at").isNull())
    if project_id:
        inv = inv.where(F.col("project_id") == project_id)
    paid = payments.groupBy("invoice_id").agg(F.sum("amount_paid").alias("amount_paid"))
    return (
        inv.join(paid, "invoice_id", "left")
        .select(
            "invoice_id",
            "invoice_code",
            "project_id",
            "amount",
            "status",
            "issued_date",
            "due_date",
            "created_at",
            _zero("amount_paid").alias("amount_paid"),
        )
        .orderBy(F.col("created_at").desc(), F.col("invoice_id"))
    )


def approved_estimate_totals(boqs: DataFrame) -> DataFrame:
    """One row: selling total and profit of live approved estimates; nulls when none qualify."""
    ok = boqs.where(F.col("deleted_at").isNull() & (F.col("status") == "approved"))
    return ok.agg(
        F.sum("total_selling").cast(D28).alias("total_revenue"), F.sum("profit").cast(D28).alias("total_profit")
    )


def management_kpis(boqs: DataFrame, phases: DataFrame, projects: DataFrame, as_of: dt.date) -> DataFrame:
    """One row of headline figures: approved revenue and profit, delayed phases, live projects."""
    money = boqs.where(F.col("deleted_at").isNull() & (F.col("status") == "approved")).agg(
        F.coalesce(F.sum("total_selling"), F.lit(0)).cast(D28).alias("revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast(D28).alias("profit"),
    )
    late = (
        phases.where(
            F.col("deleted_at").isNull()
            & (F.col("status") != "completed")
            & (F.col("planned_end") < F.lit(as_of))
        )
        .join(projects.select("project_id").distinct(), "project_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("delayed_phases"))
    )
    active = projects.where(F.col("deleted_at").isNull()).agg(F.count(F.lit(1)).alias("active_projects"))
    # Each side is a one-row global aggregate, so this cross join is one row by one row.
    return money.crossJoin(late).crossJoin(active)


def overdue_invoices(invoices: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Live, uncancelled invoices past their due date that payments do not yet cover.

    The schema declares an 'overdue' status that no write sets; this derives
    it from due dates and payments instead. Payments are summed per invoice
    before the join.
    """
    inv = invoices.where(
        F.col("deleted_at").isNull() & (F.col("status") != "cancelled") & (F.col("due_date") < F.lit(as_of))
    )
    paid = payments.groupBy("invoice_id").agg(F.sum("amount_paid").alias("amount_paid"))
    j = inv.join(paid, "invoice_id", "left").withColumn("amount_paid", _zero("amount_paid"))
    return j.where(F.col("amount_paid") < F.col("amount")).select(
        "invoice_id",
        "invoice_code",
        "project_id",
        "amount",
        "amount_paid",
        (F.col("amount") - F.col("amount_paid")).cast(D28).alias("balance"),
        "due_date",
        F.datediff(F.lit(as_of), F.col("due_date")).cast("int").alias("days_overdue"),
    )


# ---------------------------------------------------------------- writes


def define_payment_schedules(commands: DataFrame, projects: DataFrame) -> WriteResult:
    """Accept payment plans whose percentages add up to at most 100.01, one row per milestone.

    The check is per plan; an earlier plan of the same project does not count.
    """
    c = requests(commands, "define_schedule")
    v = F.col("v")
    c = flag_present(c, B.str_field(v, "projectId"), projects, "project_id", "project_known")
    ms = F.coalesce(F.variant_get(B.member(v, "milestones"), "$", "array<variant>"), F.array())
    total = F.aggregate(
        ms,
        F.lit(0).cast("decimal(38,18)"),
        lambda acc, m: (acc + F.coalesce(B.as_exact(B.member(m, "percentage")), F.lit(0))).cast("decimal(38,18)"),
    )
    c = c.withColumn("_total", F.when(B.is_object(v), total))
    c = decide(
        c,
        standard_checks()
        + [
            ("404", "unknown project", ~F.col("project_known")),
            ("400", "percentages over 100.01", F.col("_total") > F.lit(100.01).cast("decimal(38,18)")),
        ],
    )
    ok = passed(c)
    rows = ok.select(
        "seq",
        B.str_field(v, "projectId").alias("project_id"),
        F.posexplode(F.variant_get(B.member(v, "milestones"), "$", "array<variant>")).alias("pos", "m"),
    ).select(
        "seq",
        "project_id",
        F.col("pos").cast("int").alias("sort_order"),
        B.str_field(F.col("m"), "milestoneName").alias("milestone_name"),
        B.dec_field(F.col("m"), "percentage", 5, 2).alias("percentage"),
        B.date_field(F.col("m"), "dueDate").alias("due_date"),
    )
    return WriteResult(rows, failed(c))


def payment_schedule(milestones: DataFrame, project_id: str | None = None) -> DataFrame:
    """Milestones of each project in plan order (sort_order, then the plan's seq), numbered per project."""
    m = milestones if not project_id else milestones.where(F.col("project_id") == project_id)
    w = Window.partitionBy("project_id").orderBy("sort_order", "seq")
    return m.select(
        "project_id",
        "seq",
        "sort_order",
        "milestone_name",
        "percentage",
        "due_date",
        F.row_number().over(w).cast("int").alias("position"),
    )


def raise_invoices(commands: DataFrame, projects: DataFrame, invoices: DataFrame) -> WriteResult:
    """Issue invoices dated on the request day; codes unique against stored and earlier accepted ones."""
    c = requests(commands, "raise_invoice")
    v = F.col("v")
    c = flag_present(c, B.str_field(v, "projectId"), projects, "project_id", "project_known")
    c = flag_present(c, B.str_field(v, "invoiceCode"), invoices, "invoice_code", "code_stored")
    c = decide(
        c,
        standard_checks()
        + [
            ("404", "unknown project", ~F.col("project_known")),
            ("409", "invoice code exists", F.col("code_stored")),
        ],
    )
    c = first_per_key(c, B.str_field(v, "invoiceCode"), "409", "invoice code taken earlier")
    ok = passed(c)
    rows = ok.select(
        "seq",
        F.col("new_id").alias("invoice_id"),
        B.str_field(v, "invoiceCode").alias("invoice_code"),
        B.str_field(v, "projectId").alias("project_id"),
        B.str_field(v, "scheduleId").alias("schedule_id"),
        B.dec_field(v, "amount", 18, 2).alias("amount"),
        F.lit("issued").alias("status"),
        utc_date(F.col("ts")).alias("issued_date"),
        B.date_field(v, "dueDate").alias("due_date"),
        F.col("actor_id").alias("created_by"),
    )
    return WriteResult(rows, failed(c))


def accepted_payments(commands: DataFrame, invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payment rows of accepted record_payment requests, and the rejected requests."""
    c = requests(commands, "record_payment")
    v = F.col("v")
    c = flag_present(c, B.str_field(v, "invoiceId"), invoices, "invoice_id", "invoice_known")
    c = decide(c, standard_checks() + [("404", "unknown invoice", ~F.col("invoice_known"))])
    ok = passed(c)
    pays = ok.select(
        "seq",
        F.col("new_id").alias("payment_id"),
        B.str_field(v, "invoiceId").alias("invoice_id"),
        B.dec_field(v, "amountPaid", 18, 2).alias("amount_paid"),
        F.coalesce(B.date_field(v, "paidAt"), utc_date(F.col("ts"))).alias("paid_at"),
        B.str_field(v, "paymentMethod").alias("payment_method"),
        B.str_field(v, "referenceNo").alias("reference_no"),
        F.col("actor_id").alias("recorded_by"),
        F.col("ts").alias("created_at"),
    )
    return pays, failed(c)


def settlement(invoices: DataFrame, payments: DataFrame, new_payments: DataFrame) -> DataFrame:
    """Paid total and status of every invoice touched by a new payment.

    Only touched invoices are re-summed: stored payments are reduced to the
    touched invoice ids by a semi-join before aggregation.
    """
    touched = new_payments.groupBy("invoice_id").agg(
        F.sum("amount_paid").alias("new_paid"), F.count(F.lit(1)).alias("new_payments")
    )
    stored = (
        payments.join(touched.select("invoice_id"), "invoice_id", "left_semi")
        .groupBy("invoice_id")
        .agg(F.sum("amount_paid").alias("old_paid"))
    )
    inv = invoices.select("invoice_id", "amount").dropDuplicates(["invoice_id"])
    out = touched.join(inv, "invoice_id").join(stored, "invoice_id", "left")
    paid = (F.coalesce(F.col("old_paid"), F.lit(0)) + F.col("new_paid")).cast(D28)
    return out.select(
        "invoice_id",
        "amount",
        paid.alias("amount_paid"),
        F.col("new_payments").cast("bigint"),
        F.when(paid >= F.col("amount"), F.lit("paid")).otherwise(F.lit("partially_paid")).alias("status"),
    )


def settle_payments(commands: DataFrame, invoices: DataFrame, payments: DataFrame) -> WriteResult:
    """Record payments and set each touched invoice paid or partially paid; overpayment allowed."""
    pays, rejected = accepted_payments(commands, invoices)
    return WriteResult(settlement(invoices, payments, pays), rejected, {"payments": pays})


# ---------------------------------------------------------------- check SQL (DuckDB, tables as views): the expected result of each report

PROJECT_FINANCIAL_SUMMARY_SQL = """
WITH approved AS (
    SELECT project_id, SUM(total_selling) AS v FROM boqs
    WHERE deleted_at IS NULL AND status = 'approved' GROUP BY project_id),
invoiced AS (
    SELECT project_id, SUM(amount) AS v FROM invoices
    WHERE deleted_at IS NULL AND status <> 'cancelled' GROUP BY project_id),
collected AS (
    SELECT i.project_id, SUM(p.amount_paid) AS v
    FROM payments p JOIN invoices i ON p.invoice_id = i.invoice_id
    WHERE i.deleted_at IS NULL GROUP BY i.project_id)
SELECT p.project_id, p.project_code, p.project_name, p.status,
       CAST(COALESCE(a.v, 0) AS DECIMAL(28,2)) AS approved_boq_value,
       CAST(COALESCE(i.v, 0) AS DECIMAL(28,2)) AS total_invoiced,
       CAST(COALESCE(c.v, 0) AS DECIMAL(28,2)) AS total_collected,
       CAST(COALESCE(i.v, 0) - COALESCE(c.v, 0) AS DECIMAL(28,2)) AS outstanding
FROM projects p
LEFT JOIN approved a ON a.project_id = p.project_id
LEFT JOIN invoiced i ON i.project_id = p.project_id
LEFT JOIN collected c ON c.project_id = p.project_id
"""

TOP_OUTSTANDING_PROJECTS_SQL = (
    "WITH summary AS (" + PROJECT_FINANCIAL_SUMMARY_SQL + """),
top AS (SELECT * FROM summary ORDER BY outstanding DESC, project_id LIMIT 8)
SELECT CAST(row_number() OVER (ORDER BY outstanding DESC, project_id) AS INTEGER) AS position,
       project_id, project_name, approved_boq_value, total_invoiced, total_collected, outstanding
FROM top
"""
)

INVOICE_BALANCES_SQL = """
SELECT i.invoice_id, i.invoice_code, i.project_id, i.amount, i.status, i.issued_date, i.due_date, i.created_at,
       CAST(COALESCE((SELECT SUM(p.amount_paid) FROM payments p WHERE p.invoice_id = i.invoice_id), 0)
            AS DECIMAL(28,2)) AS amount_paid
FROM invoices i
WHERE i.deleted_at IS NULL
"""

APPROVED_ESTIMATE_TOTALS_SQL = """
SELECT CAST(SUM(total_selling) AS DECIMAL(28,2)) AS total_revenue, CAST(SUM(profit) AS DECIMAL(28,2)) AS total_profit
FROM boqs WHERE status = 'approved' AND deleted_at IS NULL
"""

MANAGEMENT_KPIS_SQL = """
SELECT
  (SELECT CAST(COALESCE(SUM(total_selling), 0) AS DECIMAL(28,2)) FROM boqs
    WHERE deleted_at IS NULL AND status = 'approved') AS revenue,
  (SELECT CAST(COALESCE(SUM(profit), 0) AS DECIMAL(28,2)) FROM boqs
    WHERE deleted_at IS NULL AND status = 'approved') AS profit,
  (SELECT COUNT(*) FROM execution_phases e
    WHERE e.deleted_at IS NULL AND e.status <> 'completed' AND e.planned_end < DATE '2026-07-01'
      AND EXISTS (SELECT 1 FROM projects p WHERE p.project_id = e.project_id)) AS delayed_phases,
  (SELECT COUNT(*) FROM projects WHERE deleted_at IS NULL) AS active_projects
"""

OVERDUE_INVOICES_SQL = """
WITH paid AS (SELECT invoice_id, SUM(amount_paid) AS paid FROM payments GROUP BY invoice_id)
SELECT i.invoice_id, i.invoice_code, i.project_id, i.amount,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(28,2)) AS amount_paid,
       CAST(i.amount - COALESCE(p.paid, 0) AS DECIMAL(28,2)) AS balance,
       i.due_date, CAST(DATE '2026-07-01' - i.due_date AS INTEGER) AS days_overdue
FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.invoice_id
WHERE i.deleted_at IS NULL AND i.status <> 'cancelled' AND i.due_date < DATE '2026-07-01'
  AND COALESCE(p.paid, 0) < i.amount
"""
