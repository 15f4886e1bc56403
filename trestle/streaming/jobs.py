"""Structured Streaming forms of the incremental rules.

Each job reads the request log (or payments) as a stream, reuses the batch
operator's rules on every micro-batch, and writes to a sink that a restart
from the checkpoint cannot double count:

* repeated deliveries of a seq are dropped by streaming de-duplication,
  whose state lives in the checkpoint;
* running totals live in Spark's state store (streaming aggregation or
  ``applyInPandasWithState``), never in the sink;
* ``foreachBatch`` sinks write each micro-batch into its own
  ``batch_id=<n>`` folder and overwrite it on replay, so a batch replayed
  after a failure replaces its own output.

No watermark is set: requests are never dropped for arriving late, so the
state grows with the number of keys (invoices, lots, phases, months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.window import Window

from trestle.functions import folds
from trestle.operators import audit, execution, finance
from trestle.operators.changes import decide, passed
from trestle.schema import struct_type
from trestle.sources.commands import ingest_commands


def read_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = 1) -> DataFrame:
    """A table's Parquet files arriving in a folder, read as a stream with the declared schema."""
    r = spark.readStream.schema(struct_type(table))
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(folder)


def _batch_writer(sink: str, fn=None):
    """foreachBatch body: write the batch (after ``fn``) to ``sink/batch_id=<n>``, replacing a replay."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = fn(df, batch_id) if fn is not None else df
        out.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return write


def _start(df: DataFrame, checkpoint: str, sink: str, mode: str, fn=None, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink, fn))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def latest_rows(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """The current value per key from an update sink: the row of the highest batch id."""
    df = spark.read.parquet(sink)
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


# ---------------------------------------------------------------- ingestion


def start_ingest_commands(stream: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    """Continuous ingestion: one typed row per distinct seq, appended per action.

    The file sink commits each micro-batch once through its metadata log,
    and the seq de-duplication state makes a re-delivered or replayed seq
    appear once.
    """
    rows = ingest_commands(stream)
    return (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("action")
        .format("parquet")
        .option("path", sink)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- invoice settlement


def start_invoice_settlement(
    stream: DataFrame, invoices: DataFrame, payments: DataFrame, checkpoint: str, sink: str
) -> StreamingQuery:
    """Running paid total and status per invoice as payment requests arrive.

    Accepted payments are summed per invoice in streaming state; each
    micro-batch emits the touched invoices with stored payments added.
    """
    pays, _ = finance.accepted_payments(stream, invoices)
    running = pays.groupBy("invoice_id").agg(
        F.sum("amount_paid").alias("new_paid"), F.count(F.lit(1)).alias("new_payments")
    )
    inv = invoices.select("invoice_id", "amount").dropDuplicates(["invoice_id"])

    def emit(batch: DataFrame, _batch_id: int) -> DataFrame:
        stored = (
            payments.join(batch.select("invoice_id"), "invoice_id", "left_semi")
            .groupBy("invoice_id")
            .agg(F.sum("amount_paid").alias("old_paid"))
        )
        j = batch.join(inv, "invoice_id").join(stored, "invoice_id", "left")
        paid = (F.coalesce(F.col("old_paid"), F.lit(0)) + F.col("new_paid")).cast("decimal(28,2)")
        return j.select(
            "invoice_id", "amount", paid.alias("amount_paid"), F.col("new_payments").cast("bigint"),
            F.when(paid >= F.col("amount"), F.lit("paid")).otherwise(F.lit("partially_paid")).alias("status"),
        )

    return _start(running, checkpoint, sink, "update", emit)


# ---------------------------------------------------------------- phase progress


def start_phase_progress(stream: DataFrame, phases: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    """Current percent, status and actual dates per phase as readings arrive.

    The per-phase ``max_by`` / ``min_by`` state is a streaming partial
    aggregate, so the one phase that receives a tenth of all readings is
    combined before the shuffle in every micro-batch.
    """
    readings, _ = execution.progress_readings(stream, phases)
    state = execution.progress_state(readings)
    return _start(state, checkpoint, sink, "update", lambda b, _i: execution.phase_updates(b, phases))


# ---------------------------------------------------------------- monthly cash flow


def start_monthly_cash_flow(stream: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    """Collections per calendar month kept current; back-dated payments land in their own month."""
    return _start(finance.monthly_totals(stream), checkpoint, sink, "update")


# ---------------------------------------------------------------- stock issues

def start_stock_issues(stream: DataFrame, stock: DataFrame, projects: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    """Accept or refuse issue requests as they arrive, carrying each lot's balance in state.

    Validation reuses the batch rules; the first request per issue code is
    kept by streaming de-duplication, which drops repeated deliveries as
    well: they carry the same code. Each lot's requests in a micro-batch
    are folded in seq order from the balance left by earlier micro-batches.
    """
    from trestle.functions import body as B
    from trestle.operators.changes import flag_present, lookup, requests, standard_checks

    c = requests(stream, "issue_material", once=False)
    v = F.col("v")
    c = lookup(c, B.str_field(v, "stockId"), stock.dropDuplicates(["stock_id"]), "stock_id", {"quantity_available": "_opening"})
    c = flag_present(c, B.str_field(v, "projectId"), projects, "project_id", "project_known")
    c = decide(
        c,
        standard_checks()
        + [
            ("404", "unknown lot", F.col("_opening").isNull()),
            ("404", "unknown project", ~F.col("project_known")),
        ],
    )
    valid = passed(c).select(
        "seq",
        B.str_field(v, "issueCode").alias("issue_code"),
        B.str_field(v, "stockId").alias("stock_id"),
        (B.dec_field(v, "quantityIssued", 14, 3) * 1000).cast("long").alias("qty_milli"),
        (F.col("_opening") * 1000).cast("long").alias("opening_milli"),
    ).dropDuplicates(["issue_code"])
    decided = valid.groupBy("stock_id").applyInPandasWithState(
        folds.issue_state_step, folds.ISSUE_STATE_OUT, folds.ISSUE_STATE, "append", GroupStateTimeout.NoTimeout
    )
    decided = decided.select(
        "seq",
        "stock_id",
        (F.col("qty_milli").cast("decimal(18,0)") / 1000).cast("decimal(14,3)").alias("quantity_issued"),
        "outcome",
        (F.col("balance_milli").cast("decimal(18,0)") / 1000).cast("decimal(14,3)").alias("balance_after"),
    )
    return _start(decided, checkpoint, sink, "append")


# ---------------------------------------------------------------- audit capture


def start_audit_capture(stream: DataFrame, projects: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    """Append audit rows for accepted project writes, exactly once per seq across restarts.

    Each micro-batch is decided against the audit rows already in the sink
    (codes taken by accepted creates, projects deleted by accepted deletes),
    so acceptance carries across micro-batches; seqs already in the sink
    are skipped, and a replayed batch overwrites its own folder.
    """
    spark = stream.sparkSession
    actions = ["create_project", "patch_project", "delete_project"]
    base = stream.where(F.col("action").isin(actions))

    def emit(batch: DataFrame, batch_id: int) -> DataFrame:
        prior = _prior_audit(spark, sink, batch_id)
        fresh = batch.dropDuplicates(["seq"])
        if prior is not None:
            fresh = fresh.join(prior.select("seq"), "seq", "left_anti")
        rows = audit.project_writes(fresh, projects, prior)
        return rows.select(
            "seq", F.lit("projects").alias("table_name"), "record_id", "action", "changed_by", "reason", "changed_at",
            F.when(F.col("action") == "INSERT", F.col("_n_project_code")).alias("project_code"),
            ((F.col("action") == "UPDATE") & F.col("_n_deleted_at").isNotNull()).alias("is_delete"),
        )

    return _start(base, checkpoint, sink, "append", emit)


def _prior_audit(spark: SparkSession, sink: str, batch_id: int) -> DataFrame | None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sink)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None
    df = spark.read.parquet(sink)
    return df.where(F.col("batch_id") < batch_id)


def audit_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The audit log written by the audit stream, as capture_changes columns without images."""
    return spark.read.parquet(sink).select(
        "seq", "table_name", "record_id", "action", "changed_by", "reason", "changed_at"
    )


__all__ = [
    "read_stream",
    "latest_rows",
    "start_ingest_commands",
    "start_invoice_settlement",
    "start_phase_progress",
    "start_monthly_cash_flow",
    "start_stock_issues",
    "start_audit_capture",
    "audit_rows",
]
