"""The raw request log: one request per seq, parsed bodies, and typed rows.

Requests may be delivered more than once; copies share their ``seq`` and
are equal, so every consumer starts from one row per seq.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.functions import body as B
from trestle.schema import ACTION_FIELDS, ROLE_MATRIX


def distinct_requests(commands: DataFrame, actions: list[str] | None = None) -> DataFrame:
    """One row per seq, optionally only for some actions, with the body parsed as ``v``.

    The action filter sits below the de-duplication so it reaches the scan.
    """
    c = commands if actions is None else commands.where(F.col("action").isin(actions))
    return c.dropDuplicates(["seq"]).withColumn("v", B.parse(F.col("body")))


def authorization(action: Column, actor_id: Column, actor_role: Column) -> Column:
    """'401' without a caller, 'allowed' for admin or a listed role, else '403'."""
    listed = F.lit(False)
    for act, roles in ROLE_MATRIX.items():
        listed = listed | ((action == act) & actor_role.isin(roles))
    return (
        F.when(actor_id.isNull() | actor_role.isNull(), F.lit("401"))
        .when((actor_role == "admin") | listed, F.lit("allowed"))
        .otherwise(F.lit("403"))
    )


def _per_action(action: Column, build) -> Column:
    """CASE over the actions, each branch built from that action's field spec."""
    expr = None
    for act, fields in ACTION_FIELDS.items():
        branch = build(fields)
        expr = F.when(action == act, branch) if expr is None else expr.when(action == act, branch)
    return expr


def ingest_commands(commands: DataFrame) -> DataFrame:
    """Typed per-request rows: parse status, count of documented keys and the kept keys as JSON.

    Keys must match a documented camelCase field exactly; they are renamed to
    snake_case and their values kept unchanged (a number sent as a string
    stays a string).
    """
    c = distinct_requests(commands)
    ok = B.is_object(F.col("v"))
    v = F.col("v")
    action = F.col("action")

    def count(fields):
        kept = B.documented_keys(v, fields)
        if not kept:
            return F.lit(0)
        return sum((F.when(x.isNotNull(), 1).otherwise(0) for _, x in kept), F.lit(0))

    def kept_json(fields):
        kept = B.documented_keys(v, fields)
        if not kept:
            return F.lit("{}")
        return F.to_json(F.struct(*[x.alias(n) for n, x in kept]))

    return c.select(
        "seq",
        "ts",
        "action",
        "actor_id",
        "target_id",
        "new_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("malformed")).alias("parse_status"),
        F.when(ok, F.coalesce(_per_action(action, count), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("field_count"),
        F.when(ok, F.coalesce(_per_action(action, kept_json), F.lit("{}"))).alias("fields"),
    )


def quarantine(commands: DataFrame) -> DataFrame:
    """Requests whose body is not a JSON object, with their raw text."""
    c = distinct_requests(commands)
    return c.where(~B.is_object(F.col("v"))).select("seq", "ts", "action", "actor_id", "target_id", "new_id", "body")


def write_ingested(ingested: DataFrame, target: str) -> None:
    """One typed folder per action (Hive-style ``action=...`` partitions)."""
    ingested.write.mode("errorifexists").partitionBy("action").parquet(target)


def apply_defaults(commands: DataFrame) -> DataFrame:
    """Complete project rows from parsed project-creation requests (no validation).

    Fills the id from ``new_id``, times from ``ts``, status 'intake', rate 1 and
    currency 'USD' when not given, and rounds numbers half away from zero to
    column scale. A number sent as a string, or a null, counts as absent.
    """
    c = distinct_requests(commands, ["create_project"]).where(B.is_object(F.col("v")))
    v = F.col("v")
    rate = B.dec_field(v, "exchangeRate", 14, 6)
    value = B.dec_field(v, "contractValue", 18, 2)
    return c.select(
        "seq",
        F.col("new_id").alias("project_id"),
        B.str_field(v, "projectCode").alias("project_code"),
        B.str_field(v, "projectName").alias("project_name"),
        B.str_field(v, "customerId").alias("customer_id"),
        B.str_field(v, "receivedDate").try_cast("date").alias("received_date"),
        B.str_field(v, "description").alias("description"),
        F.lit("intake").alias("status"),
        F.coalesce(rate, F.lit(1).cast("decimal(14,6)")).alias("exchange_rate"),
        F.coalesce(B.str_field(v, "currency"), F.lit("USD")).alias("currency"),
        value.alias("contract_value"),
        F.col("actor_id").alias("created_by"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
    )


def insert_if_absent(projects: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge candidate projects into the table, skipping codes already taken.

    Existing rows, live or soft-deleted, keep their code. Among candidates
    sharing a new code only the lowest seq is inserted. Returns every stored
    project (origin 'existing') plus the inserted ones (origin 'inserted').
    """
    cand = candidates.where(F.col("project_code").isNotNull() & (F.length("project_code") > 0))
    taken = projects.select("project_code").distinct()
    fresh = cand.join(taken, "project_code", "left_anti")
    first = fresh.groupBy("project_code").agg(F.min("seq").alias("seq"))
    inserted = fresh.join(first, ["project_code", "seq"], "left_semi")
    existing = projects.select(
        "project_id", "project_code", F.lit("existing").alias("origin"), F.lit(None).cast("bigint").alias("seq")
    )
    return existing.unionByName(
        inserted.select("project_id", "project_code", F.lit("inserted").alias("origin"), "seq")
    )


def merged_projects(projects: DataFrame, candidates: DataFrame) -> DataFrame:
    """The full project snapshot after insert_if_absent: stored rows plus inserted rows."""
    keep = insert_if_absent(projects, candidates).where(F.col("origin") == "inserted").select("seq")
    new_rows = candidates.join(keep, "seq", "left_semi").drop("seq")
    return projects.unionByName(new_rows, allowMissingColumns=True)


__all__ = [
    "distinct_requests",
    "authorization",
    "ingest_commands",
    "quarantine",
    "write_ingested",
    "apply_defaults",
    "insert_if_absent",
    "merged_projects",
]
