"""Finance jobs: each takes a session and the folder of exported tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trestle.operators import finance as fin
from trestle.sources.tables import Tables

AS_OF = dt.date(2026, 7, 1)


def project_financial_summary(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return fin.project_financial_summary(t["projects"], t["boqs"], t["invoices"], t["payments"])


def project_financial_summary_compat(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return fin.project_financial_summary_compat(t["projects"], t["boqs"], t["invoices"], t["payments"])


def top_outstanding_projects(spark: SparkSession, path: str) -> DataFrame:
    return fin.top_outstanding_projects(project_financial_summary(spark, path))


def monthly_cash_flow(spark: SparkSession, path: str) -> DataFrame:
    return fin.monthly_cash_flow(Tables(spark, path)["payments"])


def invoice_balances(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return fin.invoice_balances(t["invoices"], t["payments"])


def approved_estimate_totals(spark: SparkSession, path: str) -> DataFrame:
    return fin.approved_estimate_totals(Tables(spark, path)["boqs"])


def management_kpis(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, path)
    return fin.management_kpis(t["boqs"], t["execution_phases"], t["projects"], as_of)


def define_payment_schedules(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return fin.define_payment_schedules(t["commands"], t["projects"]).accepted


def payment_schedule(spark: SparkSession, path: str) -> DataFrame:
    return fin.payment_schedule(define_payment_schedules(spark, path))


def raise_invoices(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return fin.raise_invoices(t["commands"], t["projects"], t["invoices"]).accepted


def settle_payments(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return fin.settle_payments(t["commands"], t["invoices"], t["payments"]).accepted


def overdue_invoices(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, path)
    return fin.overdue_invoices(t["invoices"], t["payments"], as_of)
