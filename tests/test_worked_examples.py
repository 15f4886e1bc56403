"""Worked examples of the business rules, on small tables built by each test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tests.helpers import commands, table, uid
from trestle.operators import boq, finance, projects
from trestle.sources.commands import ingest_commands

T0 = dt.datetime(2024, 1, 1)


def _project(n, **kw):
    row = {
        "project_id": uid(n), "project_code": f"P-{n}", "project_name": f"Project {n}", "customer_id": uid(900),
        "status": "execution", "exchange_rate": D("1"), "currency": "USD", "created_at": T0, "updated_at": T0,
    }
    row.update(kw)
    return row


def _boq(n, project, status="draft", version=1, total=D("0"), **kw):
    row = {
        "boq_id": uid(n), "project_id": uid(project), "version": version, "status": status,
        "total_cost": D("0"), "total_selling": total, "profit": total, "exchange_rate": D("1"),
        "created_at": T0, "updated_at": T0,
    }
    row.update(kw)
    return row


def test_financial_view_fan_out(spark):
    # One superseded BOQ and one approved at 1,000; an invoice of 500 with payments of 100 and 150.
    p = table(spark, "projects", [_project(1)])
    b = table(spark, "boqs", [_boq(10, 1, "superseded", total=D("900")), _boq(11, 1, "approved", 2, D("1000"))])
    i = table(spark, "invoices", [{"invoice_id": uid(20), "invoice_code": "I-1", "project_id": uid(1),
                                   "amount": D("500"), "status": "issued", "created_at": T0, "updated_at": T0}])
    pay = table(spark, "payments", [
        {"payment_id": uid(30), "invoice_id": uid(20), "amount_paid": D("100"), "paid_at": dt.date(2024, 2, 1),
         "created_at": T0},
        {"payment_id": uid(31), "invoice_id": uid(20), "amount_paid": D("150"), "paid_at": dt.date(2024, 3, 1),
         "created_at": T0},
    ])
    f6 = finance.project_financial_summary(p, b, i, pay).first()
    assert (f6.approved_boq_value, f6.total_invoiced, f6.total_collected, f6.outstanding) == (1000, 500, 250, 250)
    f7 = finance.project_financial_summary_compat(p, b, i, pay).first()
    assert (f7.approved_boq_value, f7.total_invoiced, f7.total_collected, f7.outstanding) == (1000, 2000, 500, 1500)


def test_financial_view_distinct_and_cancelled(spark):
    p = table(spark, "projects", [_project(1), _project(2)])
    b = table(spark, "boqs", [_boq(10, 1, "approved", 1, D("1000")), _boq(11, 1, "approved", 2, D("1000"))])
    i = table(spark, "invoices", [{"invoice_id": uid(20), "invoice_code": "I-1", "project_id": uid(2),
                                   "amount": D("500"), "status": "cancelled", "created_at": T0, "updated_at": T0}])
    pay = table(spark, "payments", [{"payment_id": uid(30), "invoice_id": uid(20), "amount_paid": D("100"),
                                     "paid_at": dt.date(2024, 2, 1), "created_at": T0}])
    f6 = {r.project_id: r for r in finance.project_financial_summary(p, b, i, pay).collect()}
    f7 = {r.project_id: r for r in finance.project_financial_summary_compat(p, b, i, pay).collect()}
    assert f6[uid(1)].approved_boq_value == 2000 and f7[uid(1)].approved_boq_value == 1000
    for r in (f6[uid(2)], f7[uid(2)]):
        assert (r.total_invoiced, r.total_collected, r.outstanding) == (0, 100, -100)


def test_sent_boq_leaves_the_pipeline(spark):
    b = table(spark, "boqs", [_boq(10, 1, "sent", total=D("1000"))])
    ph = table(spark, "execution_phases", [])
    p = table(spark, "projects", [_project(1)])
    assert tuple(finance.approved_estimate_totals(b).first()) == (None, None)
    k = finance.management_kpis(b, ph, p, dt.date(2026, 7, 1)).first()
    assert (k.revenue, k.profit) == (0, 0)


def test_approval_workflow_order(spark):
    b = table(spark, "boqs", [_boq(10, 1, "draft"), _boq(11, 2, "draft")])
    pm, pc, mg = "project_manager", "project_controller", "management"
    c = commands(spark, [
        (1, "send_boq", pm, uid(10), None, {}),
        (2, "submit_boq", pm, uid(10), None, {}),
        (3, "submit_boq", pm, uid(10), None, {}),
        (4, "review_boq", pc, uid(10), None, {"decision": "rejected"}),
        (5, "approve_boq", mg, uid(10), None, {"decision": "approved"}),
        (6, "send_boq", pm, uid(10), None, {}),
        (7, "approve_boq", mg, uid(11), None, {"decision": "approved"}),
    ])
    out = {r.boq_id: r for r in boq.replay_boq_workflow(c, b).collect()}
    assert (out[uid(10)].status, out[uid(10)].review_status, out[uid(10)].final_status) == ("sent", "rejected", "approved")
    assert (out[uid(10)].accepted, out[uid(10)].refused) == (4, 2)
    assert (out[uid(11)].status, out[uid(11)].final_status) == ("approved", None)
    outcomes = {r.seq: r.outcome for r in boq.workflow_outcomes(c, b).collect()}
    assert [s for s, o in sorted(outcomes.items()) if o == "refused"] == [1, 3]


def _boq_body(project, items):
    return {"projectId": uid(project), "sections": [{"sectionName": "A", "items": items}]}


def test_header_rounds_once_and_margin_overflow_rejects(spark):
    p = table(spark, "projects", [_project(1), _project(2)])
    b = table(spark, "boqs", [])
    line = {"description": "x", "quantity": 1, "unitCost": 0.125, "sellingPrice": 0.125}
    bad = {"description": "y", "quantity": 1, "unitCost": 101, "sellingPrice": 1}
    c = commands(spark, [
        (1, "create_boq", "project_manager", None, uid(50), _boq_body(1, [line, line, line])),
        (2, "create_boq", "project_manager", None, uid(51), _boq_body(2, [bad])),
        (3, "create_boq", "project_manager", None, uid(52), _boq_body(1, [line])),
    ])
    r = boq.create_boqs(c, p, b)
    acc = r.accepted.collect()
    assert [(x.seq, x.total_cost) for x in acc] == [(1, D("0.38"))]
    rej = {x.seq: x.reason_code for x in r.rejected.collect()}
    assert rej == {2: "400", 3: "409"}


def test_margin_on_price(spark):
    items = table(spark, "boq_items", [
        {"item_id": uid(i), "section_id": uid(99), "description": "d", "quantity": D("1"), "unit_cost": D(c),
         "selling_price": D(s), "status": "pending", "created_at": T0, "updated_at": T0}
        for i, (c, s) in enumerate([("80", "100"), ("2", "3"), ("5", "0"), ("101", "1")])
    ])
    out = {r.item_id: r for r in boq.price_boq_lines(items).collect()}
    assert out[uid(0)].profit_percent == D("20.000")
    assert out[uid(1)].profit_percent == D("33.333")
    assert out[uid(2)].profit_percent == D("0.000")
    assert out[uid(3)].profit_percent is None and out[uid(3)].overflow


def test_only_newest_version_can_be_revised(spark):
    b = table(spark, "boqs", [_boq(10, 1, "approved")])
    body = {"changeType": "minor", "reasonForVersion": "price update", "sections": []}
    c = commands(spark, [
        (1, "revise_boq", "project_manager", uid(10), uid(60), body),
        (2, "revise_boq", "project_manager", uid(10), uid(61), body),
    ])
    r = boq.revise_boqs(c, b)
    acc = r.accepted.collect()
    assert [(x.seq, x.version, x.parent_boq_id) for x in acc] == [(1, 2, uid(10))]
    assert {x.seq: x.reason_code for x in r.rejected.collect()} == {2: "409"}
    assert [x.status for x in r.tables["superseded"].collect()] == ["superseded"]


def test_plans_are_checked_one_by_one(spark):
    p = table(spark, "projects", [_project(1)])
    plan = lambda *pcts: {"projectId": uid(1), "milestones": [{"milestoneName": f"M{i}", "percentage": x}
                                                              for i, x in enumerate(pcts)]}
    c = commands(spark, [
        (1, "define_schedule", "finance_officer", None, None, plan(50, 50.01)),
        (2, "define_schedule", "finance_officer", None, None, plan(50, 50.02)),
        (3, "define_schedule", "finance_officer", None, None, plan(60)),
    ])
    r = finance.define_payment_schedules(c, p)
    assert sorted({x.seq for x in r.accepted.collect()}) == [1, 3]
    assert [x.seq for x in r.rejected.collect()] == [2]


def test_overpayment_is_paid(spark):
    inv = table(spark, "invoices", [{"invoice_id": uid(1), "invoice_code": "I", "project_id": uid(2),
                                     "amount": D("100"), "status": "cancelled", "created_at": T0, "updated_at": T0}])
    pays = table(spark, "payments", [])
    pay = lambda s, a: (s, "record_payment", "finance_officer", None, uid(200 + s), {"invoiceId": uid(1), "amountPaid": a})
    one = finance.settle_payments(commands(spark, [pay(1, 40)]), inv, pays).accepted.first()
    assert (one.status, one.amount_paid) == ("partially_paid", 40)
    two = finance.settle_payments(commands(spark, [pay(1, 40), pay(2, 70)]), inv, pays).accepted.first()
    assert (two.status, two.amount_paid, two.new_payments) == ("paid", 110, 2)


def test_search_wildcards(spark):
    p = table(spark, "projects", [_project(1, project_name="ABC"), _project(2, project_name="a_c"),
                                  _project(3, project_name="ac")])
    got = {r.project_name for r in projects.project_search(p, search="a_c").collect()}
    assert got == {"ABC", "a_c"}


def test_patch_needs_an_updatable_field(spark):
    p = table(spark, "projects", [_project(1)])
    c = commands(spark, [
        (1, "patch_project", "management", uid(1), None, {"reason": "only currency", "currency": "EUR"}),
        (2, "patch_project", "management", uid(1), None, {"reason": "set null", "projectName": None}),
        (3, "patch_project", "management", uid(1), None, {"reason": "ok then", "contractValue": 12.345}),
        (4, "patch_project", "management", uid(1), None, {"reason": "and again", "beneficiary": "City"}),
    ])
    r = projects.patch_projects(c, p)
    assert {x.seq for x in r.rejected.collect()} == {1, 2}
    row = r.accepted.first()
    assert (row.contract_value, row.beneficiary, row.project_name) == (D("12.35"), "City", "Project 1")


def test_flatten_keeps_empty_sections(spark):
    body = {"projectId": uid(1), "sections": [
        {"sectionName": "A", "items": [{"description": "x", "quantity": 1, "unitCost": 1, "sellingPrice": 2, "unit": ""},
                                       {"description": "y", "quantity": 2, "unitCost": 1, "sellingPrice": 2}]},
        {"sectionName": "B", "items": []}]}
    c = commands(spark, [(1, "create_boq", "project_manager", None, uid(9), body)])
    rows = sorted(boq.flatten_boq(c).collect(), key=lambda r: (r.section_order, r.item_order is None, r.item_order))
    assert [(r.section_name, r.section_order, r.item_order, r.description, r.unit) for r in rows] == [
        ("A", 0, 0, "x", None), ("A", 0, 1, "y", None), ("B", 1, None, None, None)]


def test_latest_twelve_months(spark):
    pays = table(spark, "payments", [
        {"payment_id": uid(i), "invoice_id": uid(99), "amount_paid": D("1"),
         "paid_at": dt.date(2023 + (2 * i) // 12, 1 + (2 * i) % 12, 15), "created_at": T0}
        for i in range(14)
    ])
    out = sorted(finance.monthly_cash_flow(pays).collect(), key=lambda r: r.position)
    assert len(out) == 12 and out[0].month == dt.date(2023, 5, 1) and out[-1].month == dt.date(2025, 3, 1)


def test_repeated_delivery_counts_once(spark):
    # A request delivered twice, and a truncated body (made up for the test).
    c = commands(spark, [
        (1, "raise_invoice", "finance_officer", None, uid(1), {"invoiceCode": "I-1", "projectId": uid(2), "amount": 5}),
        (1, "raise_invoice", "finance_officer", None, uid(1), {"invoiceCode": "I-1", "projectId": uid(2), "amount": 5}),
        (2, "raise_invoice", "finance_officer", None, uid(3), '{"invoiceCode": "I-2", "proj'),
    ])
    rows = {r.seq: r for r in ingest_commands(c).collect()}
    assert len(rows) == 2 and rows[1].field_count == 3 and rows[2].parse_status == "malformed"
