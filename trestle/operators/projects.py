"""Projects: search, status counts, the nested project document, and project writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.functions import body as B
from trestle.operators.changes import (
    WriteResult,
    decide,
    failed,
    first_per_key,
    flag_present,
    lookup,
    passed,
    requests,
    standard_checks,
    with_since,
)


def like_pattern(search: str) -> str:
    """A contains-pattern for LIKE: '%' and '_' in the text stay wildcards, backslashes are literal."""
    return "%" + search.replace("\\", "\\\\") + "%"


def project_search(
    projects: DataFrame, status: str | None = None, customer_id: str | None = None, search: str | None = None
) -> DataFrame:
    """Live projects matching optional status, customer and text (name or code, case-insensitive).

    Equality filters reach the Parquet scan; the text match runs after it.
    An empty value means no filter.
    """
    p = projects.where(F.col("deleted_at").isNull())
    if status:
        p = p.where(F.col("status") == status)
    if customer_id:
        p = p.where(F.col("customer_id") == customer_id)
    if search:
        pat = like_pattern(search)
        p = p.where(F.col("project_name").ilike(pat) | F.col("project_code").ilike(pat))
    return p.select("project_id", "project_code", "project_name", "customer_id", "status", "created_at").orderBy(
        F.col("created_at").desc(), F.col("project_id")
    )


def project_status_counts(projects: DataFrame) -> DataFrame:
    return (
        projects.where(F.col("deleted_at").isNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("project_count"))
    )


def project_detail(projects: DataFrame, boqs: DataFrame, phases: DataFrame, project_id: str | None = None) -> DataFrame:
    """One document per live project with its live BOQ versions and live phases as ordered arrays.

    Each child is grouped to one array per project first, then joined, so a
    project's arrays are built once and no join multiplies rows. Projects
    without children get empty arrays.
    """
    p = projects.where(F.col("deleted_at").isNull())
    b = boqs.where(F.col("deleted_at").isNull())
    ph = phases.where(F.col("deleted_at").isNull())
    if project_id:
        p, b, ph = (x.where(F.col("project_id") == project_id) for x in (p, b, ph))
    versions = b.groupBy("project_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.col("version")).alias("_k"),
                    F.col("boq_id").alias("_t"),
                    "boq_id",
                    "version",
                    "status",
                    "total_cost",
                    "total_selling",
                    "profit",
                )
            )
        ).alias("_v")
    )
    steps = ph.groupBy("project_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("sort_order").alias("_k"),
                    F.col("phase_id").alias("_t"),
                    "phase_id",
                    "phase_name",
                    "sort_order",
                    "status",
                    "progress_percent",
                    "planned_start",
                    "planned_end",
                )
            )
        ).alias("_p")
    )
    out = p.select("project_id", "project_code", "project_name", "status").join(versions, "project_id", "left").join(
        steps, "project_id", "left"
    )
    boq_fields = ["boq_id", "version", "status", "total_cost", "total_selling", "profit"]
    phase_fields = ["phase_id", "phase_name", "sort_order", "status", "progress_percent", "planned_start", "planned_end"]
    return out.select(
        "project_id",
        "project_code",
        "project_name",
        "status",
        F.coalesce(
            F.transform("_v", lambda s: F.struct(*[s[f].alias(f) for f in boq_fields])),
            F.array().cast(
                "array<struct<boq_id:string,version:int,status:string,total_cost:decimal(18,2),"
                "total_selling:decimal(18,2),profit:decimal(18,2)>>"
            ),
        ).alias("boq_versions"),
        F.coalesce(
            F.transform("_p", lambda s: F.struct(*[s[f].alias(f) for f in phase_fields])),
            F.array().cast(
                "array<struct<phase_id:string,phase_name:string,sort_order:int,status:string,"
                "progress_percent:decimal(5,2),planned_start:date,planned_end:date>>"
            ),
        ).alias("phases"),
    )


# ---------------------------------------------------------------- writes

PATCHABLE = {
    "projectName": ("project_name", "string"),
    "beneficiary": ("beneficiary", "string"),
    "contactInfo": ("contact_info", "string"),
    "description": ("description", "string"),
    "status": ("status", "string"),
    "projectManagerId": ("project_manager_id", "string"),
    "projectControllerId": ("project_controller_id", "string"),
    "exchangeRate": ("exchange_rate", "decimal(14,6)"),
    "contractValue": ("contract_value", "decimal(18,2)"),
}


def _patch_value(v, key: str, dtype: str):
    if dtype == "string":
        return B.str_field(v, key)
    p, s = dtype[len("decimal(") : -1].split(",")
    return B.dec_field(v, key, int(p), int(s))


def project_rows(c: DataFrame) -> DataFrame:
    """Full project rows from accepted create_project requests."""
    v = F.col("v")
    return c.select(
        "seq",
        F.col("new_id").alias("project_id"),
        B.str_field(v, "projectCode").alias("project_code"),
        B.str_field(v, "projectName").alias("project_name"),
        B.str_field(v, "customerId").alias("customer_id"),
        F.lit(None).cast("string").alias("beneficiary"),
        F.lit(None).cast("string").alias("contact_info"),
        B.date_field(v, "receivedDate").alias("received_date"),
        B.str_field(v, "description").alias("description"),
        F.lit("intake").alias("status"),
        B.str_field(v, "projectManagerId").alias("project_manager_id"),
        B.str_field(v, "projectControllerId").alias("project_controller_id"),
        F.lit(None).cast("string").alias("department_manager_id"),
        F.coalesce(B.dec_field(v, "exchangeRate", 14, 6), F.lit(1).cast("decimal(14,6)")).alias("exchange_rate"),
        F.coalesce(B.str_field(v, "currency"), F.lit("USD")).alias("currency"),
        B.dec_field(v, "contractValue", 18, 2).alias("contract_value"),
        F.col("actor_id").alias("created_by"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
    )


def create_project_requests(commands: DataFrame, projects: DataFrame, taken_codes: DataFrame | None = None) -> DataFrame:
    """create_project requests with their decision: codes unique against stored and earlier accepted ones.

    ``taken_codes`` (a project_code column) adds codes taken outside this batch.
    """
    c = requests(commands, "create_project")
    v = F.col("v")
    codes = projects.select("project_code")
    if taken_codes is not None:
        codes = codes.unionByName(taken_codes.select("project_code"))
    c = flag_present(c, B.str_field(v, "projectCode"), codes, "project_code", "code_stored")
    c = decide(c, standard_checks() + [("409", "project code exists", F.col("code_stored"))])
    return first_per_key(c, B.str_field(v, "projectCode"), "409", "project code taken earlier")


def create_projects(commands: DataFrame, projects: DataFrame) -> WriteResult:
    """New projects in intake from valid, authorised requests with unique codes."""
    c = create_project_requests(commands, projects)
    rows = project_rows(passed(c))
    accepted = rows.select(
        "seq", "project_id", "project_code", "project_name", "customer_id", "status", "exchange_rate", "currency",
        "contract_value", "created_by", "created_at",
    )
    return WriteResult(accepted, failed(c), {"projects": rows.drop("seq")})


def known_projects(projects: DataFrame, creates: DataFrame) -> DataFrame:
    """Stored projects, and those that accepted create_project requests add for later requests."""
    return with_since(projects, project_rows(creates))


def first_deletes(deletes: DataFrame) -> DataFrame:
    """The seq from which each project is deleted, given the accepted delete_project requests."""
    return deletes.groupBy(F.col("target_id").alias("project_id")).agg(F.min("seq").alias("deleted_seq"))


def patch_requests(commands: DataFrame, projects: DataFrame, deleted: DataFrame) -> DataFrame:
    """patch_project requests with their decision. ``deleted`` holds project_id and deleted_seq of deletes in the log."""
    c = requests(commands, "patch_project")
    v = F.col("v")
    c = flag_present(c, F.col("target_id"), projects, "project_id", "target_known")
    c = flag_present(c, F.col("target_id"), projects.where(F.col("deleted_at").isNull()), "project_id", "target_live")
    c = lookup(c, "target_id", deleted, "project_id", {"deleted_seq": "_deleted_seq"})
    has_field = F.lit(False)
    for key in PATCHABLE:
        x = B.member(v, key)
        has_field = has_field | (x.isNotNull() & ~F.is_variant_null(x))
    return decide(
        c,
        standard_checks()
        + [
            ("400", "no updatable field", ~has_field),
            ("404", "unknown project", ~F.col("target_known")),
            ("409", "project is deleted", ~F.col("target_live") | (F.col("_deleted_seq") < F.col("seq"))),
        ],
    ).drop("_deleted_seq")


def patch_projects(commands: DataFrame, projects: DataFrame) -> WriteResult:
    """Per-column last supplied value from accepted patches of live projects.

    Creates and deletes in the log count in seq order: a project can be patched from its creation to its deletion.
    Each column takes ``max_by(value, seq)`` over the patches that supplied
    it, a partial aggregate, so a hot project is combined map-side.
    """
    known = known_projects(projects, passed(create_project_requests(commands, projects)))
    c = patch_requests(commands, known, first_deletes(passed(delete_requests(commands, known))))
    ok = passed(c)
    v = F.col("v")
    aggs = []
    for key, (col, dtype) in PATCHABLE.items():
        val = _patch_value(v, key, dtype)
        aggs.append(F.max_by(val, F.when(val.isNotNull(), F.col("seq"))).alias(f"_new_{col}"))
    per = ok.groupBy(F.col("target_id").alias("project_id")).agg(
        F.max_by("ts", "seq").alias("updated_at"), F.count(F.lit(1)).alias("_n"), *aggs
    )
    cur = known.select("project_id", *[c for c, _ in PATCHABLE.values()]).dropDuplicates(["project_id"])
    out = per.join(cur, "project_id")
    accepted = out.select(
        "project_id",
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c, _ in PATCHABLE.values()],
        "updated_at",
    )
    return WriteResult(accepted, failed(c))


def delete_requests(commands: DataFrame, projects: DataFrame) -> DataFrame:
    c = requests(commands, "delete_project", body_rules=False)
    body = F.col("body")
    empty = F.trim(body) == ""
    c = c.withColumn("violations", F.when(B.is_object(F.col("v")) | empty, F.array()).otherwise(
        F.array(F.struct(F.lit("").alias("field"), F.lit("malformed").alias("rule")))
    ))
    c = flag_present(c, F.col("target_id"), projects, "project_id", "target_known")
    return decide(c, standard_checks() + [("404", "unknown project", ~F.col("target_known"))])


def soft_delete_projects(commands: DataFrame, projects: DataFrame) -> WriteResult:
    """Mark projects cancelled and stamp deleted_at from the last accepted request; children untouched."""
    c = delete_requests(commands, projects)
    ok = passed(c)
    accepted = ok.groupBy(F.col("target_id").alias("project_id")).agg(F.max_by("ts", "seq").alias("deleted_at"))
    accepted = accepted.select("project_id", F.lit("cancelled").alias("status"), "deleted_at")
    return WriteResult(accepted, failed(c))


# ---------------------------------------------------------------- check SQL (DuckDB, tables as views): the expected result of each report

PROJECT_SEARCH_SQL = """
SELECT project_id, project_code, project_name, customer_id, status, created_at
FROM projects
WHERE deleted_at IS NULL AND (project_name ILIKE '%station%' OR project_code ILIKE '%station%')
"""

PROJECT_STATUS_COUNTS_SQL = """
SELECT status, COUNT(*) AS project_count FROM projects WHERE deleted_at IS NULL GROUP BY status
"""
