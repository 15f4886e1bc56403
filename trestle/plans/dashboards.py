"""Jobs spanning modules: the management dashboard, rejection reasons, exports and the log replay."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.operators import audit, boq, execution, finance, procurement, projects, quality, row_changes, staff, warehouse
from trestle.operators.changes import SINCE, WriteResult, checked_requests, with_since
from trestle.schema import EXPORTED_TABLES, struct_type
from trestle.session import run_folder
from trestle.sources.tables import Tables, write_json, write_snapshot

AS_OF = dt.date(2026, 7, 1)


def _section(df: DataFrame, name: str, position: F.Column) -> DataFrame:
    cols = [c for c in df.columns if c != "position"]
    return df.select(
        F.lit(name).alias("section"),
        position.cast("int").alias("position"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("item"),
    )


def management_dashboard(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The management dashboard as one document in long form: one row per (section, position).

    Sections: headline figures, approved pipeline, the top outstanding
    projects, monthly collections, project status counts and delayed phases.
    Each item is a JSON object with nulls kept. Lists that grow with the
    data (delayed phases) stay distributed rather than being packed into
    a single row.
    """
    t = Tables(spark, path)
    summary = finance.project_financial_summary(t["projects"], t["boqs"], t["invoices"], t["payments"])
    kpis = finance.management_kpis(t["boqs"], t["execution_phases"], t["projects"], as_of)
    pipeline = finance.approved_estimate_totals(t["boqs"])
    top = finance.top_outstanding_projects(summary)
    months = finance.monthly_cash_flow(t["payments"])
    counts = projects.project_status_counts(t["projects"])
    late = execution.delayed_phases(t["execution_phases"], t["projects"], as_of)
    return (
        _section(kpis, "headline", F.lit(1))
        .unionByName(_section(pipeline, "pipeline", F.lit(1)))
        .unionByName(_section(top, "top_outstanding", F.col("position")))
        .unionByName(_section(months, "monthly_collections", F.col("position")))
        .unionByName(_section(counts, "status_counts", F.lit(None)))
        .unionByName(_section(late, "delayed_phases", F.lit(None)))
    )


def write_results(results: dict[str, WriteResult], root: str) -> dict[str, str]:
    """Persist every changed table of a set of write results as new snapshots; returns their paths."""
    out = {}
    for name, res in results.items():
        out[f"{name}/accepted"] = write_snapshot(res.accepted, root, f"{name}/accepted")
        out[f"{name}/rejected"] = write_snapshot(res.rejected, root, f"{name}/rejected")
        for tname, df in res.tables.items():
            out[f"{name}/{tname}"] = write_snapshot(df, root, f"{name}/{tname}")
    return out


def export_results(spark: SparkSession, path: str) -> DataFrame:
    """The nested project documents rendered as JSON text with null fields kept.

    ``export_documents`` writes the same documents as JSON files.
    """
    t = Tables(spark, path)
    docs = projects.project_detail(t["projects"], t["boqs"], t["execution_phases"])
    return docs.select(
        "project_id",
        F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"}).alias("document"),
    )


def export_documents(spark: SparkSession, path: str, target: str) -> str:
    t = Tables(spark, path)
    return write_json(projects.project_detail(t["projects"], t["boqs"], t["execution_phases"]), target)


def classify_rejects(spark: SparkSession, path: str) -> DataFrame:
    """One reason code per request that the log replay refuses."""
    return _classify(chained_writes(spark, path))


def _classify(results: dict[str, WriteResult]) -> DataFrame:
    issues = results["issue_materials"].accepted.where(F.col("outcome") == "insufficient").select(
        "seq", F.lit("issue_material").alias("action"), F.lit("409").alias("reason_code"),
        F.lit("insufficient stock").alias("reason"),
    )
    return quality.classify_rejects([r.rejected for r in results.values()] + [issues])


def _stage_done(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def chained_writes(spark: SparkSession, path: str, run: str | None = None) -> dict[str, WriteResult]:
    """Every request decided as if the log were applied one request at a time in seq order.

    Whether a request is accepted depends on earlier requests of its own kind and of kinds that come before it here:
    an order needs the choice of a supplier, which needs a quotation, but no choice needs an order. So whole kinds are
    decided one after the other. Every created row and approval carries its seq and counts for later requests only.

    Each stage's new rows are written under ``run`` (a new folder under the
    checkpoint folder by default). Passing the folder of an interrupted run
    resumes it: finished stages are read back instead of recomputed.
    """
    t = Tables(spark, path)
    base = run or run_folder(spark, "replay")

    def keep(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        # Each stage's new rows are written once, so later stages plan against a table, not a lineage.
        folder = f"{base}/{name}"
        if not _stage_done(spark, folder):
            w = df.write.mode("overwrite")
            (w.partitionBy(partition_by) if partition_by else w).parquet(folder)
        return spark.read.parquet(folder)

    # Checked once, and partitioned by action so each stage reads only its own requests.
    c = keep(checked_requests(t["commands"]), "commands", "action")

    out: dict[str, WriteResult] = {}
    out["create_projects"] = projects.create_projects(c, t["projects"])
    proj = keep(with_since(t["projects"], out["create_projects"].accepted), "projects")
    out["patch_projects"] = projects.patch_projects(c, t["projects"])
    out["soft_delete_projects"] = projects.soft_delete_projects(c, proj)
    out["register_users"] = staff.register_users(c)
    out["register_suppliers"] = procurement.register_suppliers(c)
    out["create_boqs"] = boq.create_boqs(c, proj, t["boqs"])
    boqs = keep(with_since(t["boqs"], out["create_boqs"].accepted), "boqs_created")
    out["revise_boqs"] = boq.revise_in_turn(c, boqs)
    revised = keep(out["revise_boqs"].accepted, "boqs_revised")
    boqs = keep(boqs.unionByName(revised.withColumnRenamed("seq", SINCE), allowMissingColumns=True), "boqs")
    superseded = revised.select(F.col("parent_boq_id").alias("boq_id"), "seq")
    out["boq_workflow"] = boq.workflow_requests(c, boqs, superseded)
    out["create_phases"] = execution.create_phases(c, proj)
    phases = keep(with_since(t["execution_phases"], out["create_phases"].accepted), "phases")
    out["apply_progress"] = execution.apply_progress(c, phases)
    out["define_payment_schedules"] = finance.define_payment_schedules(c, proj)
    out["raise_invoices"] = finance.raise_invoices(c, proj, t["invoices"])
    invoices = keep(with_since(t["invoices"], out["raise_invoices"].accepted), "invoices")
    out["settle_payments"] = finance.settle_payments(c, invoices, t["payments"])
    out["raise_purchase_requests"] = procurement.raise_purchase_requests(
        c, proj, t["boq_items"], t["purchase_requests"]
    )
    prs = keep(with_since(t["purchase_requests"], out["raise_purchase_requests"].accepted), "purchase_requests")
    out["record_quotes"] = procurement.record_quotes(c, prs)
    quotes = keep(out["record_quotes"].accepted.withColumnRenamed("seq", SINCE), "quotes")
    out["select_suppliers"] = procurement.select_suppliers(c, prs, quotes)
    choices = keep(out["select_suppliers"].tables["choices"], "supplier_choices")
    out["issue_purchase_orders"] = procurement.issue_purchase_orders(c, prs, t["purchase_orders"], choices)
    pos = keep(with_since(t["purchase_orders"], out["issue_purchase_orders"].accepted), "purchase_orders")
    out["receive_goods"] = warehouse.receive_goods(c, pos, t["grn"])
    grn = keep(with_since(t["grn"], out["receive_goods"].tables["grn"]), "grn")
    out["inspect_receipts"] = warehouse.inspect_receipts(c, grn, pos, prs)
    lots = out["inspect_receipts"].accepted.join(
        c.select("seq", F.col("new_id").alias("stock_id")).where(F.col("action") == "inspect_receipt"), "stock_id"
    )
    out["issue_materials"] = warehouse.issue_materials(c, keep(with_since(t["stock"], lots), "stock"), proj)
    return out


def replay_command_log(spark: SparkSession, path: str, run: str | None = None) -> DataFrame:
    """The outcome of every request in the log: accepted, or rejected with one reason.

    Requests see what earlier accepted ones did (``chained_writes``);
    ``replay_tables`` returns the new rows and the audit trail as well.
    """
    run = run or run_folder(spark, "replay")
    rejected = _classify(chained_writes(spark, path, run))
    # The replay stored the log with one row per seq.
    seqs = spark.read.parquet(f"{run}/commands").select("seq", "action")
    out = seqs.join(rejected.select("seq", "reason_code", "reason"), "seq", "left")
    return out.select(
        "seq",
        "action",
        F.when(F.col("reason_code").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason_code",
        "reason",
    )


def audit_all_writes(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """The audit trail of the whole request log: who changed which row of which table, when, and the row before and after.

    Covers every row that accepted requests insert or update in ten tables, as the replay decides them. The rows are
    appended to the audit log under ``target`` (a new one of this run by default) and read back from there.
    """
    t = Tables(spark, path)
    run = run_folder(spark, "replay")
    results = chained_writes(spark, path, run)
    log = spark.read.parquet(f"{run}/commands")
    accepted = log.drop("auth", "violations").join(_classify(results).select("seq"), "seq", "left_anti")
    accepted.write.partitionBy("action").parquet(f"{run}/accepted")
    kept = ("boqs", "phases", "invoices", "purchase_requests", "purchase_orders", "grn", "stock")
    changes = row_changes.row_changes(
        spark.read.parquet(f"{run}/accepted"),
        {name: spark.read.parquet(f"{run}/{name}") for name in kept},
        results["boq_workflow"].accepted,
        t["payments"],
    )
    target = target or f"{run_folder(spark, 'audit_log')}/audit_log"

    def trail(name: str) -> DataFrame:
        if name == "projects":
            return audit.capture_changes(log, t["projects"])
        stored = t[name] if name in EXPORTED_TABLES else spark.createDataFrame([], struct_type(name))
        return audit.with_images(changes[name], stored, name)

    # The tables do not depend on each other, so their jobs run side by side.
    with ThreadPoolExecutor(5) as pool:
        trails = list(pool.map(trail, ["projects", *changes]))
    audit.write_audit_log(reduce(DataFrame.unionByName, trails), target)
    return spark.read.parquet(target).select(*audit.AUDIT_COLUMNS)


def replay_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """New and changed rows per table from the chained replay, plus the audit rows of project writes."""
    t = Tables(spark, path)
    out: dict[str, DataFrame] = {}
    for name, res in chained_writes(spark, path).items():
        out[f"{name}.accepted"] = res.accepted
        for tname, df in res.tables.items():
            out[f"{name}.{tname}"] = df
    out["audit_log"] = audit.capture_changes(t["commands"], t["projects"])
    return out
