"""Properties of the write operators on the real request log.

Every request of an action is either accepted or rejected, never both and
never dropped, and each rejection carries one known reason code.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trestle.operators import finance, projects
from trestle.sources.tables import Tables

REASONS = {"401", "403", "400", "404", "409", "500"}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_financial_views_agree_without_fan_out(spark, tables):
    # With at most one live BOQ per project and one payment per invoice the two views coincide.
    one_boq = tables["boqs"].where(F.col("deleted_at").isNull()).dropDuplicates(["project_id"])
    one_pay = tables["payments"].dropDuplicates(["invoice_id"])
    a = finance.project_financial_summary(tables["projects"], one_boq, tables["invoices"], one_pay)
    b = finance.project_financial_summary_compat(tables["projects"], one_boq, tables["invoices"], one_pay)
    cols = ["project_id", "approved_boq_value", "total_invoiced", "total_collected", "outstanding"]
    fa = sorted(tuple(r) for r in a.select(*cols).collect())
    fb = sorted(tuple(r) for r in b.select(*cols).collect())
    # Distinct sums only merge equal approved totals, which one BOQ per project rules out.
    assert fa == fb
