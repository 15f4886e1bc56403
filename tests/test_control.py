"""Project control reports on small tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tests.helpers import table, uid
from trestle.operators import control

T0 = dt.datetime(2024, 1, 1)
GONE = {"deleted_at": T0}


def _rows(spark, name, common, rows):
    return table(spark, name, [{"created_at": T0, "updated_at": T0} | common | r for r in rows])


def _tables(spark):
    """One project with estimate versions 1 and 2, two requests for its first line, and a project without anything."""
    item = {"section_id": uid(20), "unit": "m", "unit_cost": D(2), "selling_price": D(3), "status": "pending"}
    order = {"project_id": uid(1), "supplier_id": uid(80), "po_type": "local", "status": "issued", "unit_price": D("0.5")}
    return {
        "projects": _rows(spark, "projects", {"status": "execution", "customer_id": uid(9), "exchange_rate": D(1), "currency": "USD"}, [
            {"project_id": uid(1), "project_code": "P-1", "project_name": "One"},
            {"project_id": uid(2), "project_code": "P-2", "project_name": "Two"},
            {"project_id": uid(3), "project_code": "P-3", "project_name": "Three"} | GONE,
        ]),
        "boqs": _rows(spark, "boqs", {"project_id": uid(1), "total_selling": D(0), "profit": D(0), "exchange_rate": D(1)}, [
            {"boq_id": uid(10), "version": 1, "status": "superseded", "total_cost": D(50)},
            {"boq_id": uid(11), "version": 2, "status": "approved", "total_cost": D(10), "parent_boq_id": uid(10)},
            {"boq_id": uid(12), "version": 3, "status": "draft", "total_cost": D(99)},
        ]),
        "sections": _rows(spark, "boq_sections", {"section_name": "Pipes", "sort_order": 1}, [
            {"section_id": uid(20), "boq_id": uid(11)}, {"section_id": uid(21), "boq_id": uid(10)},
        ]),
        "items": _rows(spark, "boq_items", item, [
            {"item_id": uid(30), "description": "Pipe", "quantity": D(10)},
            {"item_id": uid(31), "description": "Valve", "quantity": D(1), "unit": None},
            {"item_id": uid(32), "description": "Dropped", "quantity": D(1)} | GONE,
            # The version before: the pipe in two lines of 4, the valve as now, and a pump.
            {"item_id": uid(33), "description": "Pipe", "quantity": D(4), "section_id": uid(21)},
            {"item_id": uid(34), "description": "Pipe", "quantity": D(4), "section_id": uid(21)},
            {"item_id": uid(35), "description": "Valve", "quantity": D(1), "unit": None, "section_id": uid(21)},
            {"item_id": uid(36), "description": "Pump", "quantity": D(1), "section_id": uid(21)},
        ]),
        "prs": _rows(spark, "purchase_requests", {"project_id": uid(1), "boq_item_id": uid(30), "status": "approved", "quantity_requested": D(9)}, [
            {"pr_id": uid(40), "pr_code": "R-1"}, {"pr_id": uid(41), "pr_code": "R-2"},
        ]),
        "pos": _rows(spark, "purchase_orders", order, [
            {"po_id": uid(50), "po_code": "O-1", "pr_id": uid(40), "quantity_ordered": D(6), "expected_delivery_date": dt.date(2024, 2, 1)},
            {"po_id": uid(51), "po_code": "O-2", "pr_id": uid(41), "quantity_ordered": D(3), "expected_delivery_date": dt.date(2024, 2, 1)},
            {"po_id": uid(52), "po_code": "O-3", "pr_id": uid(41), "quantity_ordered": D(99), "status": "cancelled"},
            {"po_id": uid(53), "po_code": "O-4", "pr_id": uid(41), "quantity_ordered": D(15)},
        ]),
        "grn": table(spark, "grn", [
            {"grn_id": uid(60), "grn_code": "G-1", "po_id": uid(50), "quantity_received": D(2), "status": "accepted", "received_at": dt.datetime(2024, 2, 1, 12)},
            {"grn_id": uid(61), "grn_code": "G-2", "po_id": uid(50), "quantity_received": D(1), "status": "pending_inspection", "received_at": dt.datetime(2024, 3, 1)},
            {"grn_id": uid(62), "grn_code": "G-3", "po_id": uid(50), "quantity_received": D(4), "status": "rejected", "received_at": dt.datetime(2024, 3, 1)},
        ]),
    }


def test_budget_counts_each_order_and_receipt_once(spark):
    t = _tables(spark)
    got = {r[0]: tuple(r[1:]) for r in control.budget_vs_commitments(t["projects"], t["boqs"], t["pos"], t["grn"]).collect()}
    assert got == {uid(1): ("One", 10, 12, D("1.5"), -2), uid(2): ("Two", None, 0, 0, None)}


def test_material_still_to_order_and_receive(spark):
    t = _tables(spark)
    out = control.material_requirements(*(t[n] for n in ("projects", "boqs", "sections", "items", "prs", "pos", "grn")))
    assert {r[0]: tuple(r[1:]) for r in out.collect()} == {uid(30): (uid(1), 10, 24, 3, 0, 21), uid(31): (uid(1), 1, 0, 0, 1, 0)}


def test_supplier_is_judged_by_first_receipt(spark):
    t = _tables(spark)
    out = control.supplier_scorecard(t["pos"], t["grn"], dt.date(2024, 6, 1)).collect()
    assert [tuple(r) for r in out] == [(uid(80), 3, 1, 1, 0, 1, 2, 1)]


def test_version_changes(spark):
    t = _tables(spark)
    out = control.boq_version_changes(t["boqs"], t["sections"], t["items"]).collect()
    assert {r.description: tuple(r[4:]) for r in out} == {
        "Pipe": ("changed", 8, 10, 16, 20, 24, 30), "Pump": ("removed", 1, 0, 2, 0, 3, 0),
    }


def test_lifecycle_skips_missing_stages(spark):
    t = _tables(spark)
    phases = table(spark, "execution_phases", [])
    bill = {"project_id": uid(1), "amount": D(5), "issued_date": dt.date(2024, 5, 1)}
    invoices = _rows(spark, "invoices", bill, [
        {"invoice_id": uid(70), "invoice_code": "I-1", "status": "issued"},
        {"invoice_id": uid(71), "invoice_code": "I-2", "status": "cancelled", "issued_date": dt.date(2024, 1, 5)},
    ])
    payments = _rows(spark, "payments", {"amount_paid": D(1)}, [
        {"payment_id": uid(75), "invoice_id": uid(70), "paid_at": dt.date(2024, 1, 31)},
        {"payment_id": uid(76), "invoice_id": uid(71), "paid_at": dt.date(2024, 1, 2)},
    ])
    out = control.project_lifecycle(t["projects"], t["boqs"], t["prs"], t["pos"], t["grn"], phases, invoices, payments)
    day, none = dt.date(2024, 1, 1), [None] * 7
    assert {r[0]: list(r[1:]) for r in out.collect()} == {
        uid(1): [day, day, day, day, dt.date(2024, 2, 1), None, dt.date(2024, 5, 1), dt.date(2024, 1, 31), "payment", 30],
        uid(2): [day, *none, "intake", None],
    }
