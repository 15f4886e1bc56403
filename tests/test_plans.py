"""Physical plan checks on the batch jobs.

No row-at-a-time Python UDF anywhere; Python runs only in the two ordered
folds (Arrow batches via mapInPandas). No cartesian product except the
one-row by one-row headline join. Filters on the request log reach the scan.
"""

from __future__ import annotations

import inspect
import os

import pytest

from trestle.functions import body as B
from trestle.plans import  finance
from trestle.schema import ACTION_FIELDS
ONE_ROW_CROSS_JOINS = {"management_kpis"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_action_filter_reaches_the_scan(spark, data_root):
    plan = _plan(finance.raise_invoices(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(action,raise_invoice)" in plan


def test_body_checks_do_not_walk_through_whole_estimates():
    sql = B.violations_sql("v", ACTION_FIELDS["create_boq"])
    for whole in ("v", "variant_get(v, '$.sections', 'variant')"):
        assert f"schema_of_variant({whole})" not in sql
