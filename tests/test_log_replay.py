"""The replayed request log against a plain version that applies one request after the other."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from tests.helpers import commands, table, uid
from tests.test_brute_force import _allowed, _milli, parse, py_violations
from trestle.plans import dashboards
from trestle.schema import ACTION_FIELDS
from trestle.sources.tables import Tables

CODES = {
    "create_project": ("projectCode", "projects", "project_code"),
    "raise_pr": ("prCode", "purchase_requests", "pr_code"),
    "issue_po": ("poCode", "purchase_orders", "po_code"),
    "receive_goods": ("grnCode", "grn", "grn_code"),
    "raise_invoice": ("invoiceCode", "invoices", "invoice_code"),
}


def bad_dates(obj, fields) -> bool:
    for f in fields:
        x = obj.get(f.name)
        if f.date and isinstance(x, str):
            try:
                dt.date.fromisoformat(x)
            except ValueError:
                return True
            if not re.fullmatch(r"\d{4}-\d\d-\d\d", x):
                return True
        if f.items and any(bad_dates(e, f.items) for e in x or []):
            return True
    return False


def margin_overflows(sections) -> bool:
    for item in (i for s in sections for i in s["items"]):
        cost, price = Decimal(str(item["unitCost"])), Decimal(str(item["sellingPrice"]))
        if price and abs((price - cost) / price * 100) >= Decimal("9999.9995"):
            return True
    return False


def one_by_one(t: dict) -> dict[int, str]:
    """'accepted' or the reason code of every request."""
    rows = lambda name: t[name].collect()
    projects = {r.project_id: r.deleted_at is None for r in rows("projects")}
    boqs = {r.boq_id: [r.project_id, r.version, r.status, None, None] for r in rows("boqs")}
    versions = {(b[0], b[1]) for b in boqs.values()}
    items = {r.item_id for r in rows("boq_items")}
    prs = {r.pr_id: r.status for r in rows("purchase_requests")}
    orders = {r.po_id for r in rows("purchase_orders")}
    receipts = {r.grn_id: _milli(r.quantity_received) for r in rows("grn")}
    lots = {r.stock_id: _milli(r.quantity_available) for r in rows("stock")}
    phases = {r.phase_id for r in rows("execution_phases")}
    invoices = {r.invoice_id for r in rows("invoices")}
    codes = {action: {r[column] for r in rows(name)} for action, (_, name, column) in CODES.items()} | {"issue_material": set()}
    quotes: dict[str, str] = {}

    def forget_null_ids() -> None:
        for keyed in (projects, boqs, prs, receipts, lots, quotes):
            keyed.pop(None, None)
        for ids in (items, orders, phases, invoices):
            ids.discard(None)

    def outcome(r) -> str:
        act, target = r.action, r.target_id
        if r.actor_id is None or r.actor_role is None:
            return "401"
        if not _allowed(r):
            return "403"
        body = parse(r.body)
        if act in ("submit_boq", "send_boq"):
            pass
        elif act in ("review_boq", "approve_boq"):
            if not isinstance(body, dict) or body.get("decision") not in ("approved", "rejected"):
                return "400"
        elif act == "delete_project":
            if not isinstance(body, dict) and r.body.strip():
                return "400"
        elif not isinstance(body, dict) or py_violations(body, ACTION_FIELDS[act]) or bad_dates(body, ACTION_FIELDS[act]):
            return "400"
        code = body.get(CODES[act][0]) if act in CODES else None

        if act == "patch_project":
            fields = set(body) & {"projectName", "beneficiary", "contactInfo", "description", "status", "projectManagerId", "projectControllerId", "exchangeRate", "contractValue"}
            if not fields:
                return "400"
            return "404" if target not in projects else "accepted" if projects[target] else "409"
        if act == "delete_project":
            if target not in projects:
                return "404"
            projects[target] = False
        elif act in ("create_boq", "create_phase", "raise_pr", "raise_invoice", "define_schedule") and body["projectId"] not in projects:
            return "404"
        elif act == "create_boq":
            if any(p == body["projectId"] for p, _ in versions):
                return "409"
            if margin_overflows(body["sections"]):
                return "400"
            boqs[r.new_id] = [body["projectId"], 1, "draft", None, None]
            versions.add((body["projectId"], 1))
        elif act.endswith("_boq"):
            if target not in boqs:
                return "404"
            b = boqs[target]
            if act == "revise_boq":
                if (b[0], b[1] + 1) in versions:
                    return "409"
                if margin_overflows(body["sections"]):
                    return "400"
                boqs[r.new_id] = [b[0], b[1] + 1, "draft", None, None]
                versions.add((b[0], b[1] + 1))
                b[2] = "superseded"
            elif act == "submit_boq":
                if b[2] != "draft":
                    return "409"
                b[2:] = ["review", "pending", "pending"]
            elif act == "send_boq":
                if b[2] != "approved":
                    return "403"
                b[2] = "sent"
            elif act == "approve_boq" or body["decision"] == "rejected":
                b[2] = body["decision"]
        elif act == "define_schedule":
            if sum(Decimal(str(m["percentage"])) for m in body["milestones"]) > Decimal("100.01"):
                return "400"
        elif act == "raise_pr" and body["boqItemId"] not in items:
            return "404"
        elif act in ("record_quote", "select_supplier") and target not in prs:
            return "404"
        elif act == "record_quote":
            quotes[r.new_id] = target
        elif act == "select_supplier":
            if body["comparisonId"] not in quotes:
                return "404"
            if quotes[body["comparisonId"]] != target:
                return "409"
            prs[target] = "approved"
        elif act == "issue_po":
            if body["prId"] not in prs:
                return "404"
            if prs[body["prId"]] != "approved" or code in codes[act]:
                return "409"
            prs[body["prId"]] = "converted_to_po"
            orders.add(r.new_id)
        elif act == "receive_goods" and body["poId"] not in orders:
            return "404"
        elif act == "inspect_receipt":
            if target not in receipts:
                return "404"
            if body["decision"] != "rejected":
                lots[r.new_id] = _milli(body["acceptedQuantity"]) if "acceptedQuantity" in body else receipts[target]
        elif act == "issue_material":
            if body["stockId"] not in lots or body["projectId"] not in projects:
                return "404"
            if body["issueCode"] in codes[act] or lots[body["stockId"]] < _milli(body["quantityIssued"]):
                return "409"
            lots[body["stockId"]] -= _milli(body["quantityIssued"])
            codes[act].add(body["issueCode"])
        elif act == "report_progress" and target not in phases:
            return "404"
        elif act == "record_payment" and body["invoiceId"] not in invoices:
            return "404"
        if code is not None:
            if code in codes[act]:
                return "409"
            codes[act].add(code)
        made = {"create_project": lambda: projects.update({r.new_id: True}), "raise_pr": lambda: prs.update({r.new_id: "submitted"})}
        made |= {"create_phase": lambda: phases.add(r.new_id), "raise_invoice": lambda: invoices.add(r.new_id)}
        made |= {"receive_goods": lambda: receipts.update({r.new_id: _milli(body["quantityReceived"])})}
        made.get(act, lambda: None)()
        return "accepted"

    log = {r.seq: r for r in rows("commands")}
    outcomes = {}
    for seq in sorted(log):
        forget_null_ids()
        outcomes[seq] = outcome(log[seq])
    return outcomes


def replayed(df) -> dict[int, str]:
    return {r.seq: r.reason_code or "accepted" for r in df.collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_replay_equals_one_by_one(spark, data_root, name):
    path = os.path.join(data_root, name)
    wanted, got = one_by_one(Tables(spark, path)), replayed(dashboards.replay_command_log(spark, path))
    assert {s: (wanted[s], got.get(s)) for s in wanted if wanted[s] != got.get(s)} == {} and len(got) == len(wanted)


def test_requests_build_on_each_other(spark, tmp_path):
    """One made-up log from a new project to goods on site, with requests that come too early or too late."""
    section = [{"sectionName": "A", "items": [{"description": "pipe", "quantity": 2, "unitCost": 1, "sellingPrice": 2}]}]
    order = lambda code, pr: {"poCode": code, "prId": uid(pr), "supplierId": uid(9), "poType": "local", "quantityOrdered": 5, "unitPrice": 2}
    issue = lambda code, n: {"issueCode": code, "stockId": uid(70), "projectId": uid(1), "quantityIssued": n}
    steps = [
        ("patch_project", uid(1), None, {"reason": "early", "projectName": "Early"}, "404"),
        ("create_project", None, uid(1), {"projectCode": "P1", "projectName": "New", "customerId": uid(8)}, None),
        ("patch_project", uid(1), None, {"reason": "name", "projectName": "Newer"}, None),
        ("create_boq", None, uid(2), {"projectId": uid(1), "sections": section}, None),
        ("revise_boq", uid(2), uid(3), {"changeType": "minor", "reasonForVersion": "prices", "sections": section}, None),
        ("revise_boq", uid(3), uid(4), {"changeType": "minor", "reasonForVersion": "prices", "sections": section}, None),
        ("submit_boq", uid(3), None, {}, "409"),
        ("submit_boq", uid(4), None, {}, None),
        ("send_boq", uid(4), None, {}, "403"),
        ("approve_boq", uid(4), None, {"decision": "approved"}, None),
        ("send_boq", uid(4), None, {}, None),
        ("raise_pr", None, uid(50), {"prCode": "R1", "projectId": uid(1), "boqItemId": uid(40), "quantityRequested": 5}, None),
        ("record_quote", uid(50), uid(51), {"supplierId": uid(9), "quotedPrice": 3}, None),
        ("issue_po", None, uid(60), order("O1", 50), "409"),
        ("select_supplier", uid(50), None, {"comparisonId": uid(51)}, None),
        ("issue_po", None, uid(61), order("O1", 50), None),
        ("issue_po", None, uid(62), order("O2", 50), "409"),
        ("select_supplier", uid(50), None, {"comparisonId": uid(51)}, None),
        ("issue_po", None, uid(63), order("O1", 50), "409"),
        ("issue_po", None, uid(64), order("O3", 50), None),
        ("receive_goods", None, uid(65), {"grnCode": "G0", "poId": uid(60), "quantityReceived": 5}, "404"),
        ("receive_goods", None, uid(66), {"grnCode": "G1", "poId": uid(61), "quantityReceived": 5}, None),
        ("inspect_receipt", uid(66), uid(70), {"decision": "accepted"}, None),
        ("issue_material", None, uid(71), issue("I1", 9), "409"),
        ("issue_material", None, uid(72), issue("I1", 4), None),
        ("issue_material", None, uid(73), issue("I1", 1), "409"),
        ("delete_project", uid(1), None, {}, None),
        ("patch_project", uid(1), None, {"reason": "late", "projectName": "Late"}, "409"),
        ("delete_project", uid(1), None, {}, None),
    ]
    made = {n: [] for n in ("projects", "boqs", "boq_sections", "purchase_requests", "purchase_orders", "grn", "stock", "execution_phases", "invoices", "payments")}
    made["boq_items"] = [{"item_id": uid(40)}]
    for name, rows in made.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    commands(spark, [(i, a, "admin", target, new, body) for i, (a, target, new, body, _) in enumerate(steps)]).write.parquet(f"{tmp_path}/commands.parquet")
    wanted = {i: s[-1] or "accepted" for i, s in enumerate(steps)}
    assert one_by_one(Tables(spark, str(tmp_path))) == wanted
    assert replayed(dashboards.replay_command_log(spark, str(tmp_path))) == wanted
