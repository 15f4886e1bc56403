"""Bills of quantities: versions, pricing, totals, nested requests, and the approval workflow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trestle.functions import body as B
from trestle.functions import folds
from trestle.functions.columns import stable_id
from trestle.operators.changes import (
    SINCE,
    WriteResult,
    checkpointed,
    decide,
    failed,
    first_per_key,
    flag_present,
    fold_sorted,
    lookup,
    passed,
    requests,
    standard_checks,
)
from trestle.sources.commands import authorization, distinct_requests

EXACT = "decimal(38,7)"


def boq_versions(boqs: DataFrame, project_id: str | None = None) -> DataFrame:
    """Live BOQ versions per project with stored totals, highest version first."""
    b = boqs.where(F.col("deleted_at").isNull())
    if project_id:
        b = b.where(F.col("project_id") == project_id)
    return b.select(
        "project_id", "boq_id", "version", "status", "change_type", "total_cost", "total_selling", "profit", "created_at"
    ).orderBy("project_id", F.col("version").desc())


def recent_boq_changes(boqs: DataFrame, projects: DataFrame, n: int = 20) -> DataFrame:
    """The n newest live BOQ versions whose project exists, with project name; null change type is 'initial'.

    Existence is a semi-join, the top-n keeps n rows per task, and the
    project name is looked up for those n rows only.
    """
    known = projects.select("project_id").distinct()
    b = boqs.where(F.col("deleted_at").isNull()).join(known, "project_id", "left_semi")
    top = b.orderBy(F.col("created_at").desc(), F.col("boq_id")).limit(n)
    names = projects.select("project_id", "project_name").dropDuplicates(["project_id"])
    w = Window.orderBy(F.col("created_at").desc(), F.col("boq_id"))
    return top.join(names, "project_id", "left").select(
        F.row_number().over(w).cast("int").alias("position"),
        "boq_id",
        "project_id",
        "project_name",
        "version",
        "status",
        F.coalesce(F.col("change_type"), F.lit("initial")).alias("change_type"),
        "total_selling",
        "created_at",
    )


def margin(unit_cost: Column, selling_price: Column) -> Column:
    """Profit margin on price in percent, rounded half away from zero to 3 places; 0 when price is 0."""
    raw = ((selling_price - unit_cost) * 100) / selling_price
    return F.when(selling_price == 0, F.lit(0).cast("decimal(38,3)")).otherwise(F.round(raw, 3))


def margin_overflows(unit_cost: Column, selling_price: Column) -> Column:
    return F.abs(margin(unit_cost, selling_price)) >= 10000


def price_boq_lines(items: DataFrame) -> DataFrame:
    """Line totals (quantity x price, exact, rounded once to cents) and margin on price for every item."""
    m = margin(F.col("unit_cost"), F.col("selling_price"))
    over = F.abs(m) >= 10000
    return items.select(
        "item_id",
        F.round(F.col("quantity") * F.col("unit_cost"), 2).try_cast("decimal(18,2)").alias("line_total_cost"),
        F.round(F.col("quantity") * F.col("selling_price"), 2).try_cast("decimal(18,2)").alias("line_total_selling"),
        F.when(over, F.lit(None)).otherwise(m).cast("decimal(7,3)").alias("profit_percent"),
        over.alias("overflow"),
    )


def boq_totals(boqs: DataFrame, sections: DataFrame, items: DataFrame) -> DataFrame:
    """Header totals recomputed from live lines in live sections, rounded once, against the stored header.

    Lines are summed per section before the section join, and sections per
    BOQ before the header join, so each join sees one row per key.
    """
    per_section = (
        items.where(F.col("deleted_at").isNull())
        .groupBy("section_id")
        .agg(
            F.sum(F.col("quantity") * F.col("unit_cost")).alias("c"),
            F.sum(F.col("quantity") * F.col("selling_price")).alias("s"),
        )
    )
    per_boq = (
        sections.where(F.col("deleted_at").isNull())
        .select("section_id", "boq_id")
        .join(per_section, "section_id")
        .groupBy("boq_id")
        .agg(F.sum("c").alias("c"), F.sum("s").alias("s"))
    )
    out = boqs.select("boq_id", F.col("total_cost").alias("_tc"), F.col("total_selling").alias("_ts")).join(
        per_boq, "boq_id", "left"
    )
    cost = F.round(F.coalesce(F.col("c"), F.lit(0)), 2).cast("decimal(18,2)")
    sell = F.round(F.coalesce(F.col("s"), F.lit(0)), 2).cast("decimal(18,2)")
    return out.select(
        "boq_id",
        cost.alias("total_cost"),
        sell.alias("total_selling"),
        (sell - cost).cast("decimal(18,2)").alias("profit"),
        F.coalesce((cost == F.col("_tc")) & (sell == F.col("_ts")), F.lit(False)).alias("stored_matches"),
    )


# ---------------------------------------------------------------- nested requests


def _sections(v: Column) -> Column:
    return F.variant_get(B.member(v, "sections"), "$", "array<variant>")


def _items(s: Column) -> Column:
    return B.elements(B.member(s, "items"))


def boq_document(boqs: DataFrame, sections: DataFrame, items: DataFrame) -> DataFrame:
    """One document per live estimate with its live sections and their live lines, both in order.

    Lines are grouped to one array per section and sections to one array per
    estimate before they are joined, so no join multiplies rows. An empty
    section has an empty array of lines, an estimate without sections none.
    """

    def nested(rows: DataFrame, key: str, name: str, order: list[str], drop: set[str]) -> DataFrame:
        fields = [c for c in rows.columns if c not in drop | {key, "deleted_at"}]
        entry = F.struct(*[F.col(c).alias(f"_{k}") for k, c in enumerate(order)], F.struct(*fields).alias("row"))
        return rows.groupBy(key).agg(F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["row"]).alias(name))

    def attached(parents: DataFrame, children: DataFrame, key: str, name: str) -> DataFrame:
        joined = parents.join(children, key, "left")
        return joined.withColumn(name, F.coalesce(name, F.array().cast(children.schema[name].dataType)))

    live = [x.where(F.col("deleted_at").isNull()) for x in (boqs, sections, items)]
    lines = nested(live[2], "section_id", "items", ["item_order", "item_id"], set())
    parts = nested(attached(live[1], lines, "section_id", "items"), "boq_id", "sections", ["sort_order", "section_id"], set())
    return attached(live[0], parts, "boq_id", "sections").drop("deleted_at")


def flatten_boq(commands: DataFrame) -> DataFrame:
    """Unnest the sections and lines of create and revise requests into flat rows.

    A section without items gives one row with null item fields. Numbers are
    rounded half away from zero to column scale; an empty unit becomes null.
    """
    c = distinct_requests(commands, ["create_boq", "revise_boq"])
    c = c.where(B.is_object(F.col("v")) & B.elements(B.member(F.col("v"), "sections")).isNotNull())
    secs = c.select("seq", F.posexplode(_sections(F.col("v"))).alias("section_order", "s"))
    rows = secs.select(
        "seq",
        "section_order",
        "s",
        F.posexplode_outer(F.coalesce(_items(F.col("s")), F.array().cast("array<variant>"))).alias("item_order", "i"),
    )
    i = F.col("i")
    unit = B.str_field(i, "unit")
    return rows.select(
        "seq",
        F.col("section_order").cast("int"),
        B.str_field(F.col("s"), "sectionName").alias("section_name"),
        F.col("item_order").cast("int"),
        B.str_field(i, "description").alias("description"),
        F.when(unit != "", unit).alias("unit"),
        B.dec_field(i, "quantity", 14, 3).alias("quantity"),
        B.dec_field(i, "unitCost", 18, 4).alias("unit_cost"),
        B.dec_field(i, "sellingPrice", 18, 4).alias("selling_price"),
        F.when(i.isNotNull(), F.lit("pending")).alias("status"),
    )


def _line_sum(v: Column, price: str) -> Column:
    """Exact sum over all lines of quantity x price, as decimal(38,7)."""

    def section_sum(s):
        return F.aggregate(
            F.coalesce(_items(s), F.array().cast("array<variant>")),
            F.lit(0).cast(EXACT),
            lambda a, i: (
                a + F.coalesce(B.dec_field(i, "quantity", 14, 3) * B.dec_field(i, price, 18, 4), F.lit(0))
            ).cast(EXACT),
        )

    return F.aggregate(
        F.coalesce(_sections(v), F.array().cast("array<variant>")),
        F.lit(0).cast(EXACT),
        lambda a, s: (a + section_sum(s)).cast(EXACT),
    )


def _any_margin_overflow(v: Column) -> Column:
    def line_bad(i):
        return F.coalesce(
            margin_overflows(B.dec_field(i, "unitCost", 18, 4), B.dec_field(i, "sellingPrice", 18, 4)), F.lit(False)
        )

    return F.exists(
        F.coalesce(_sections(v), F.array().cast("array<variant>")),
        lambda s: F.exists(F.coalesce(_items(s), F.array().cast("array<variant>")), line_bad),
    )


def _priced(c: DataFrame) -> DataFrame:
    v = F.col("v")
    cost = F.round(_line_sum(v, "unitCost"), 2).try_cast("decimal(18,2)")
    sell = F.round(_line_sum(v, "sellingPrice"), 2).try_cast("decimal(18,2)")
    return c.withColumn("_cost", cost).withColumn("_sell", sell)


def new_lines(accepted: DataFrame, flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Section and item rows for accepted BOQ requests, with ids derived from seq and position; items carry their seq."""
    f = flat.join(accepted.select("seq", "boq_id", "ts"), "seq")
    sid = stable_id(F.lit("section"), F.col("seq"), F.col("section_order"))
    sections = f.select(
        sid.alias("section_id"), "boq_id", "section_name", F.col("section_order").alias("sort_order"),
        F.col("ts").alias("created_at"), F.lit(None).cast("timestamp").alias("deleted_at"),
    ).dropDuplicates(["section_id"])
    items = f.where(F.col("status").isNotNull()).select(
        stable_id(F.lit("item"), F.col("seq"), F.col("section_order"), F.col("item_order")).alias("item_id"),
        sid.alias("section_id"),
        "description",
        "unit",
        "quantity",
        "unit_cost",
        "selling_price",
        "status",
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
        "item_order",
        "seq",
    )
    return sections, items


def create_boqs(commands: DataFrame, projects: DataFrame, boqs: DataFrame) -> WriteResult:
    """First estimate versions from requests, priced from their lines.

    Refused when the project is unknown, already has any BOQ (even a
    deleted one), had an earlier accepted request, or a line's margin
    overflows decimal(7,3).
    """
    c = requests(commands, "create_boq")
    v = F.col("v")
    pid = B.str_field(v, "projectId")
    c = flag_present(c, pid, projects, "project_id", "project_known")
    c = flag_present(c, pid, boqs, "project_id", "has_boq")
    c = _priced(c)
    c = decide(
        c,
        standard_checks()
        + [
            ("404", "unknown project", ~F.col("project_known")),
            ("409", "project already has a BOQ", F.col("has_boq")),
            ("400", "margin overflows", _any_margin_overflow(v) | F.col("_cost").isNull() | F.col("_sell").isNull()),
        ],
    )
    c = first_per_key(c, pid, "409", "project got a BOQ earlier")
    ok = passed(c)
    accepted = ok.select(
        "seq",
        F.col("new_id").alias("boq_id"),
        pid.alias("project_id"),
        F.lit(1).alias("version"),
        F.lit("draft").alias("status"),
        F.coalesce(B.dec_field(v, "exchangeRate", 14, 6), F.lit(1).cast("decimal(14,6)")).alias("exchange_rate"),
        F.col("_cost").alias("total_cost"),
        F.col("_sell").alias("total_selling"),
        (F.col("_sell") - F.col("_cost")).cast("decimal(18,2)").alias("profit"),
        F.col("actor_id").alias("created_by"),
        F.col("ts").alias("created_at"),
    )
    sections, items = new_lines(ok.select("seq", F.col("new_id").alias("boq_id"), "ts"), flatten_boq(commands))
    return WriteResult(accepted, failed(c), {"boq_sections": sections, "boq_items": items})


def revise_boqs(commands: DataFrame, boqs: DataFrame) -> WriteResult:
    """New draft versions from revision requests; each accepted parent becomes superseded.

    The child takes parent version + 1 and the parent's project and rate.
    (project, version) must be new against stored BOQs and earlier
    accepted revisions, so only the newest version can be revised.
    """
    c = requests(commands, "revise_boq")
    v = F.col("v")
    c = lookup(
        c, "target_id", boqs.dropDuplicates(["boq_id"]), "boq_id",
        {"boq_id": "_parent", "project_id": "_p_project", "version": "_p_version", "exchange_rate": "_p_rate"},
    )
    taken = boqs.withColumn("pv", F.concat_ws("|", "project_id", F.col("version").cast("string")))
    c = c.withColumn("_pv", F.concat_ws("|", "_p_project", (F.col("_p_version") + 1).cast("string")))
    c = flag_present(c, "_pv", taken, "pv", "version_taken")
    c = _priced(c)
    c = decide(
        c,
        standard_checks()
        + [
            ("404", "unknown BOQ", F.col("_parent").isNull()),
            ("409", "version exists", F.col("version_taken")),
            ("400", "margin overflows", _any_margin_overflow(v) | F.col("_cost").isNull() | F.col("_sell").isNull()),
        ],
    )
    c = first_per_key(c, "_pv", "409", "version created earlier")
    ok = passed(c)
    accepted = ok.select(
        "seq",
        F.col("new_id").alias("boq_id"),
        F.col("target_id").alias("parent_boq_id"),
        F.col("_p_project").alias("project_id"),
        (F.col("_p_version") + 1).cast("int").alias("version"),
        F.lit("draft").alias("status"),
        B.str_field(v, "changeType").alias("change_type"),
        B.str_field(v, "reasonForVersion").alias("reason_for_version"),
        F.col("_p_rate").alias("exchange_rate"),
        F.col("_cost").alias("total_cost"),
        F.col("_sell").alias("total_selling"),
        (F.col("_sell") - F.col("_cost")).cast("decimal(18,2)").alias("profit"),
    )
    superseded = ok.groupBy(F.col("target_id").alias("boq_id")).agg(F.max_by("ts", "seq").alias("updated_at"))
    superseded = superseded.select("boq_id", F.lit("superseded").alias("status"), "updated_at")
    sections, items = new_lines(ok.select("seq", F.col("new_id").alias("boq_id"), "ts"), flatten_boq(commands))
    return WriteResult(
        accepted, failed(c), {"superseded": superseded, "boq_sections": sections, "boq_items": items}
    )


def revise_in_turn(commands: DataFrame, boqs: DataFrame) -> WriteResult:
    """Revisions that may themselves be revised later in the log.

    Versions are decided one generation at a time: each pass lets requests see what the pass before created, until
    no version is added. Passes are as many as the longest chain of revisions of one estimate in the log.
    """
    done = 0
    known = boqs
    while True:
        result = revise_boqs(commands, known)
        accepted = checkpointed(result.accepted)
        n = accepted.count()
        if n == done:
            return result
        done = n
        known = boqs.unionByName(accepted.withColumnRenamed("seq", SINCE), allowMissingColumns=True)


def _guarded_status(commands: DataFrame, boqs: DataFrame, action: str, needs: str, guard_code: str) -> DataFrame:
    """Requests that move a BOQ out of one status: the first valid one per BOQ in that status wins."""
    c = requests(commands, action, body_rules=False)
    c = lookup(c, "target_id", boqs.dropDuplicates(["boq_id"]), "boq_id", {"status": "_status"})
    c = decide(
        c,
        standard_checks()
        + [
            ("404", "unknown BOQ", F.col("_status").isNull()),
            (guard_code, f"BOQ is not {needs}", F.col("_status") != needs),
        ],
    )
    return first_per_key(c, "target_id", guard_code, f"BOQ is no longer {needs}")


def submit_boqs(commands: DataFrame, boqs: DataFrame) -> WriteResult:
    """draft -> review, opening a two-step approval; anything not in draft is refused."""
    c = _guarded_status(commands, boqs, "submit_boq", "draft", "409")
    ok = passed(c)
    accepted = ok.select(
        "seq",
        F.col("target_id").alias("boq_id"),
        F.lit("review").alias("status"),
        F.lit("boq").alias("entity_type"),
        F.col("actor_id").alias("requested_by"),
        F.col("ts").alias("requested_at"),
        F.lit("pending").alias("review_status"),
        F.lit("pending").alias("final_status"),
    )
    return WriteResult(accepted, failed(c))


def send_boqs(commands: DataFrame, boqs: DataFrame) -> WriteResult:
    """approved -> sent; any other status is refused (403)."""
    c = _guarded_status(commands, boqs, "send_boq", "approved", "403")
    ok = passed(c)
    accepted = ok.select("seq", F.col("target_id").alias("boq_id"), F.lit("sent").alias("status"), F.col("ts").alias("sent_at"))
    return WriteResult(accepted, failed(c))


def approve_boqs(commands: DataFrame, boqs: DataFrame) -> WriteResult:
    """Final decisions: each accepted one sets the status, so the highest seq wins per BOQ."""
    c = requests(commands, "approve_boq")
    c = flag_present(c, "target_id", boqs, "boq_id", "boq_known")
    c = decide(c, standard_checks() + [("404", "unknown BOQ", ~F.col("boq_known"))])
    ok = passed(c).withColumn("decision", B.str_field(F.col("v"), "decision"))
    accepted = ok.groupBy(F.col("target_id").alias("boq_id")).agg(
        F.max_by("decision", "seq").alias("status"),
        F.max_by("actor_id", "seq").alias("decided_by"),
        F.max_by("ts", "seq").alias("decided_at"),
        F.count(F.lit(1)).alias("decisions"),
    )
    return WriteResult(accepted, failed(c))


# ---------------------------------------------------------------- workflow replay

WORKFLOW_ACTIONS = ["submit_boq", "review_boq", "approve_boq", "send_boq"]

def workflow_outcomes(commands: DataFrame, boqs: DataFrame, revised: DataFrame | None = None) -> DataFrame:
    """The outcome of each workflow request on a known BOQ and the BOQ's state right after it.

    Requests are folded per BOQ in seq order over key-sorted partitions
    (state: status, review and final step); nothing per BOQ is collected.
    ``revised`` (boq_id, seq) holds accepted revisions, which supersede the estimate at that point.
    """
    c = distinct_requests(commands, WORKFLOW_ACTIONS)
    auth = authorization(F.col("action"), F.col("actor_id"), F.col("actor_role"))
    decision = B.str_field(F.col("v"), "decision")
    rows = c.select(
        F.col("target_id").alias("boq_id"), "seq", "action", "actor_id", "ts", decision.alias("decision"),
        ((auth == "allowed") & ~_no_decision(decision)).alias("valid"),
    )
    if revised is not None:
        events = revised.select("boq_id", "seq", F.lit("revise_boq").alias("action"), F.lit(True).alias("valid"))
        rows = rows.unionByName(events, allowMissingColumns=True)
    stored = boqs.withColumnRenamed("status", "stored_status").dropDuplicates(["boq_id"])
    since = [SINCE] if SINCE in boqs.columns else []
    rows = rows.join(stored.select("boq_id", "stored_status", *since), "boq_id")
    if since:
        rows = rows.where(F.col(SINCE).isNull() | (F.col(SINCE) < F.col("seq"))).drop(SINCE)
    out = fold_sorted(rows, "boq_id", ["seq"], folds.workflow_step, folds.OUTCOME_SCHEMA)
    return out if revised is None else out.where(F.col("action") != "revise_boq")


def _no_decision(decision: Column) -> Column:
    """Whether a review or approval lacks a decision."""
    given = F.coalesce(decision.isin("approved", "rejected"), F.lit(False))
    return F.col("action").isin("review_boq", "approve_boq") & ~given


def workflow_requests(commands: DataFrame, boqs: DataFrame, revised: DataFrame | None = None) -> WriteResult:
    """Submits, reviews, approvals and sends decided together in seq order, with a reason for each refusal."""
    outcomes = checkpointed(workflow_outcomes(commands, boqs, revised))
    c = distinct_requests(commands, WORKFLOW_ACTIONS)
    c = c.withColumn("auth", authorization(F.col("action"), F.col("actor_id"), F.col("actor_role")))
    c = c.join(outcomes.select("seq", "outcome"), "seq", "left")
    refused = F.col("outcome") == "refused"
    c = decide(
        c,
        standard_checks()[:2]
        + [
            ("400", "invalid body", _no_decision(B.str_field(F.col("v"), "decision"))),
            ("404", "unknown BOQ", F.col("outcome").isNull()),
            ("403", "BOQ is not approved", refused & (F.col("action") == "send_boq")),
            ("409", "BOQ is not draft", refused),
        ],
    )
    return WriteResult(outcomes.where(F.col("outcome") == "accepted"), failed(c))


def replay_boq_workflow(commands: DataFrame, boqs: DataFrame) -> DataFrame:
    """Final status and approval state per targeted stored BOQ, with accepted and refused counts."""
    o = workflow_outcomes(commands, boqs)
    return o.groupBy("boq_id").agg(
        F.max_by("status", "seq").alias("status"),
        F.max_by("review_status", "seq").alias("review_status"),
        F.max_by("final_status", "seq").alias("final_status"),
        F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("outcome") == "refused", 1)).alias("refused"),
    )


def approvals(commands: DataFrame, boqs: DataFrame) -> DataFrame:
    """Approval rows left by the workflow: one per BOQ that was submitted."""
    o = workflow_outcomes(commands, boqs).where(F.col("final_status").isNotNull())
    last = o.groupBy("boq_id").agg(F.max_by(F.struct(*[c for c in o.columns if c != "boq_id"]), "seq").alias("s"))
    return last.select(
        "boq_id",
        F.lit("boq").alias("entity_type"),
        "s.requested_by",
        "s.requested_at",
        "s.review_status",
        "s.reviewed_by",
        "s.reviewed_at",
        "s.final_status",
        "s.approved_by",
        "s.approved_at",
    )


def pending_approvals(approval_rows: DataFrame, user_id: str | None = None) -> DataFrame:
    """Approvals whose final step is pending, per requester, newest first."""
    a = approval_rows.where(F.col("final_status") == "pending")
    if user_id:
        a = a.where(F.col("requested_by") == user_id)
    return a.select("boq_id", "requested_by", "requested_at", "review_status").orderBy(
        "requested_by", F.col("requested_at").desc(), "boq_id"
    )


def review_boqs(commands: DataFrame, boqs: DataFrame) -> DataFrame:
    """Each accepted review: its decision, whether it settled a pending review, and the estimate's status right after.

    Submits, reviews, approvals and sends are applied together in seq order. A rejection marks the estimate
    rejected even where no review was pending.
    """
    o = workflow_outcomes(commands, boqs).where((F.col("action") == "review_boq") & (F.col("outcome") == "accepted"))
    return o.select(
        "seq", "boq_id", "decision", "recorded", "status", F.col("actor_id").alias("reviewed_by"), F.col("ts").alias("reviewed_at")
    )


# ---------------------------------------------------------------- check SQL (DuckDB, tables as views): the expected result of each report

BOQ_VERSIONS_SQL = """
SELECT project_id, boq_id, version, status, change_type, total_cost, total_selling, profit, created_at
FROM boqs WHERE deleted_at IS NULL
"""

RECENT_BOQ_CHANGES_SQL = """
WITH top AS (
    SELECT b.* FROM boqs b
    WHERE b.deleted_at IS NULL AND EXISTS (SELECT 1 FROM projects p WHERE p.project_id = b.project_id)
    ORDER BY b.created_at DESC, b.boq_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY t.created_at DESC, t.boq_id) AS INTEGER) AS position,
       t.boq_id, t.project_id,
       (SELECT MIN(p.project_name) FROM projects p WHERE p.project_id = t.project_id) AS project_name,
       t.version, t.status, COALESCE(t.change_type, 'initial') AS change_type, t.total_selling, t.created_at
FROM top t
"""

# Margin in exact integer arithmetic: prices have 4 decimals, so in units of 1e-4
# the percent x 1000 is (price - cost) * 100000 / price, rounded half away from zero.
PRICE_BOQ_LINES_SQL = """
WITH u AS (
    SELECT item_id, quantity, unit_cost, selling_price,
           CAST(round((selling_price - unit_cost) * 10000) AS HUGEINT) AS d,
           CAST(round(selling_price * 10000) AS HUGEINT) AS s
    FROM boq_items),
m AS (
    SELECT *, CASE WHEN s = 0 THEN CAST(0 AS HUGEINT)
                   ELSE sign(d) * sign(s) * ((abs(d) * 200000 + abs(s)) // (2 * abs(s))) END AS milli
    FROM u)
SELECT item_id,
       CAST(round(quantity * unit_cost, 2) AS DECIMAL(18,2)) AS line_total_cost,
       CAST(round(quantity * selling_price, 2) AS DECIMAL(18,2)) AS line_total_selling,
       CASE WHEN abs(milli) >= 10000000 THEN NULL ELSE CAST(milli AS DECIMAL(38,0)) / 1000 END::DECIMAL(7,3)
           AS profit_percent,
       abs(milli) >= 10000000 AS overflow
FROM m
"""

BOQ_TOTALS_SQL = """
WITH lines AS (
    SELECT s.boq_id, SUM(i.quantity * i.unit_cost) AS c, SUM(i.quantity * i.selling_price) AS s
    FROM boq_items i JOIN boq_sections s ON i.section_id = s.section_id
    WHERE i.deleted_at IS NULL AND s.deleted_at IS NULL
    GROUP BY s.boq_id)
SELECT b.boq_id,
       CAST(round(COALESCE(l.c, 0), 2) AS DECIMAL(18,2)) AS total_cost,
       CAST(round(COALESCE(l.s, 0), 2) AS DECIMAL(18,2)) AS total_selling,
       CAST(round(COALESCE(l.s, 0), 2) - round(COALESCE(l.c, 0), 2) AS DECIMAL(18,2)) AS profit,
       COALESCE(CAST(round(COALESCE(l.c, 0), 2) AS DECIMAL(18,2)) = b.total_cost
            AND CAST(round(COALESCE(l.s, 0), 2) AS DECIMAL(18,2)) = b.total_selling, false) AS stored_matches
FROM boqs b LEFT JOIN lines l ON l.boq_id = b.boq_id
"""
