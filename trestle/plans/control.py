"""Project control jobs: each takes a session and the folder of exported tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trestle.operators import control
from trestle.plans.execution import AS_OF
from trestle.sources.tables import Tables


def budget_vs_commitments(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return control.budget_vs_commitments(t["projects"], t["boqs"], t["purchase_orders"], t["grn"])


def material_requirements(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return control.material_requirements(
        t["projects"], t["boqs"], t["boq_sections"], t["boq_items"], t["purchase_requests"], t["purchase_orders"], t["grn"]
    )


def supplier_scorecard(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, path)
    return control.supplier_scorecard(t["purchase_orders"], t["grn"], as_of)


def boq_version_changes(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return control.boq_version_changes(t["boqs"], t["boq_sections"], t["boq_items"])


def project_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return control.project_lifecycle(
        t["projects"], t["boqs"], t["purchase_requests"], t["purchase_orders"], t["grn"], t["execution_phases"],
        t["invoices"], t["payments"],
    )
