"""Procurement and warehouse jobs: each takes a session and the folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trestle.operators import procurement as pr
from trestle.operators import warehouse as wh
from trestle.sources.tables import Tables


def purchase_request_list(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return pr.purchase_request_list(t["purchase_requests"], t["boq_items"])


def purchase_order_list(spark: SparkSession, path: str) -> DataFrame:
    return pr.purchase_order_list(Tables(spark, path)["purchase_orders"])


def po_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return pr.po_status_counts(Tables(spark, path)["purchase_orders"])


def supplier_spend(spark: SparkSession, path: str) -> DataFrame:
    return pr.supplier_spend(Tables(spark, path)["purchase_orders"])


def register_suppliers(spark: SparkSession, path: str) -> DataFrame:
    return pr.register_suppliers(Tables(spark, path)["commands"]).accepted


def supplier_directory(spark: SparkSession, path: str) -> DataFrame:
    return pr.supplier_directory(register_suppliers(spark, path))


def raise_purchase_requests(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return pr.raise_purchase_requests(t["commands"], t["projects"], t["boq_items"], t["purchase_requests"]).accepted


def record_quotes(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return pr.record_quotes(t["commands"], t["purchase_requests"]).accepted


def quote_comparison(spark: SparkSession, path: str) -> DataFrame:
    return pr.quote_comparison(record_quotes(spark, path))


def select_suppliers(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    quotes = pr.record_quotes(t["commands"], t["purchase_requests"]).accepted
    return pr.select_suppliers(t["commands"], t["purchase_requests"], quotes).accepted


def issue_purchase_orders(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return pr.issue_purchase_orders(t["commands"], t["purchase_requests"], t["purchase_orders"]).accepted


def goods_receipt_list(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return wh.goods_receipt_list(t["grn"], t["purchase_orders"])


def stock_on_hand(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return wh.stock_on_hand(t["stock"], t["boq_items"])


def item_traceability(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return wh.item_traceability(t["boq_items"], t["purchase_requests"], t["purchase_orders"], t["grn"], t["stock"])


def item_fulfilment_status(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return wh.item_fulfilment_status(t["boq_items"], t["purchase_requests"], t["purchase_orders"], t["stock"])


def procurement_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return wh.procurement_funnel(
        t["boqs"], t["boq_sections"], t["boq_items"], t["purchase_requests"], t["purchase_orders"], t["stock"]
    )


def receive_goods(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return wh.receive_goods(t["commands"], t["purchase_orders"], t["grn"]).accepted


def inspect_receipts(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return wh.inspect_receipts(t["commands"], t["grn"], t["purchase_orders"], t["purchase_requests"]).accepted


def issue_materials(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return wh.issue_materials(t["commands"], t["stock"], t["projects"]).accepted
