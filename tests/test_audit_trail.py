"""The audit trail of all tables on a made-up log, with every change that each kind of request makes."""

from __future__ import annotations

import json

from tests.helpers import ACTOR, commands, table, uid
from trestle.plans import dashboards


def test_every_changed_row_has_its_images(spark, tmp_path):
    lines = [{"description": "pipe", "quantity": 2, "unitCost": 1, "sellingPrice": 2}, {"description": "valve", "quantity": 1, "unitCost": 3, "sellingPrice": 4}]
    section = [{"sectionName": "A", "items": lines}]
    pay = lambda n: {"invoiceId": uid(81), "amountPaid": n}
    # The changes are (table, record or None for a derived id, action, values that the new row must have).
    steps = [
        ("create_project", None, uid(1), {"projectCode": "P1", "projectName": "New", "customerId": uid(8)}, [("projects", uid(1), "INSERT", {"status": "intake"})]),
        ("create_boq", None, uid(2), {"projectId": uid(1), "sections": section},
         [("boqs", uid(2), "INSERT", {"status": "draft", "total_cost": 5, "created_by": ACTOR}), *[("boq_items", None, "INSERT", {"status": "pending"})] * 2]),
        ("revise_boq", uid(2), uid(3), {"changeType": "minor", "reasonForVersion": "prices", "sections": section[:0]},
         [("boqs", uid(3), "INSERT", {"version": 2, "parent_boq_id": uid(2)}), ("boqs", uid(2), "UPDATE", {"status": "superseded", "total_cost": 5})]),
        ("send_boq", uid(3), None, {}, []),
        ("submit_boq", uid(3), None, {}, [("boqs", uid(3), "UPDATE", {"status": "review"}), ("approvals", None, "INSERT", {"entity_id": uid(3), "final_status": "pending"})]),
        ("review_boq", uid(3), None, {"decision": "approved"}, [("approvals", None, "UPDATE", {"review_status": "approved", "final_status": "pending"})]),
        ("review_boq", uid(3), None, {"decision": "rejected"}, [("boqs", uid(3), "UPDATE", {"status": "rejected"})]),
        ("approve_boq", uid(3), None, {"decision": "approved"}, [("boqs", uid(3), "UPDATE", {"status": "approved"}), ("approvals", None, "UPDATE", {"final_status": "approved", "approved_by": ACTOR})]),
        ("approve_boq", uid(3), None, {"decision": "approved"}, [("boqs", uid(3), "UPDATE", {"status": "approved"})]),
        ("raise_pr", None, uid(50), {"prCode": "R1", "projectId": uid(1), "boqItemId": uid(40), "quantityRequested": 5, "notes": "soon"},
         [("purchase_requests", uid(50), "INSERT", {"notes": "soon"}), ("boq_items", uid(40), "UPDATE", {"pr_id": uid(50), "status": "sourced", "description": "stored"})]),
        ("record_quote", uid(50), uid(51), {"supplierId": uid(9), "quotedPrice": 3}, []),
        ("select_supplier", uid(50), None, {"comparisonId": uid(51)}, [("purchase_requests", uid(50), "UPDATE", {"status": "approved"})]),
        ("issue_po", None, uid(60), {"poCode": "O1", "prId": uid(50), "supplierId": uid(9), "poType": "local", "quantityOrdered": 5, "unitPrice": 2},
         [("purchase_orders", uid(60), "INSERT", {"status": "issued"}), ("purchase_requests", uid(50), "UPDATE", {"status": "converted_to_po"}), ("boq_items", uid(40), "UPDATE", {"po_id": uid(60), "pr_id": uid(50)})]),
        ("receive_goods", None, uid(66), {"grnCode": "G1", "poId": uid(60), "quantityReceived": 4}, [("grn", uid(66), "INSERT", {"inspected_by": None}), ("purchase_orders", uid(60), "UPDATE", {"status": "partially_received"})]),
        ("inspect_receipt", uid(66), uid(70), {"decision": "accepted", "notes": "fine"}, [("grn", uid(66), "UPDATE", {"inspection_notes": "fine"}), ("boq_items", uid(40), "UPDATE", {"status": "received"})]),
        ("inspect_receipt", uid(66), uid(71), {"decision": "rejected"}, [("grn", uid(66), "UPDATE", {"inspection_notes": None, "status": "rejected"})]),
        ("issue_material", None, uid(72), {"issueCode": "I1", "stockId": uid(70), "projectId": uid(1), "quantityIssued": 9}, []),
        ("issue_material", None, uid(73), {"issueCode": "I1", "stockId": uid(70), "projectId": uid(1), "quantityIssued": 3},
         [("material_issues", uid(73), "INSERT", {"quantity_issued": 3}), ("boq_items", uid(40), "UPDATE", {"status": "issued"})]),
        ("create_phase", None, uid(75), {"projectId": uid(1), "phaseName": "Pour"}, [("execution_phases", uid(75), "INSERT", {"actual_start": None})]),
        ("report_progress", uid(75), None, {"progressPercent": 100}, [("execution_phases", uid(75), "UPDATE", {"status": "completed", "actual_start": "2024-01-20", "actual_end": "2024-01-20"})]),
        ("report_progress", uid(75), None, {"progressPercent": 50}, [("execution_phases", uid(75), "UPDATE", {"status": "in_progress", "actual_start": "2024-01-20", "actual_end": "2024-01-20"})]),
        ("raise_invoice", None, uid(81), {"invoiceCode": "V1", "projectId": uid(1), "amount": 10}, [("invoices", uid(81), "INSERT", {"status": "issued"})]),
        ("record_payment", None, uid(82), pay(6), [("invoices", uid(81), "UPDATE", {"status": "partially_paid"})]),
        ("record_payment", None, uid(83), pay(4), [("invoices", uid(81), "UPDATE", {"status": "paid", "amount": 10})]),
        ("delete_project", uid(1), None, {}, [("projects", uid(1), "UPDATE", {"status": "cancelled"})]),
    ]
    made = {n: [] for n in ("projects", "boqs", "boq_sections", "purchase_requests", "purchase_orders", "grn", "stock", "execution_phases", "invoices", "payments")}
    made["boq_items"] = [{"item_id": uid(40), "description": "stored"}]
    for name, rows in made.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    commands(spark, [(i, a, "admin", target, new, body) for i, (a, target, new, body, _) in enumerate(steps)]).write.parquet(f"{tmp_path}/commands.parquet")

    got = dashboards.audit_all_writes(spark, str(tmp_path), f"{tmp_path}/log").collect()
    assert len(got) == len({(r.seq, r.table_name, r.record_id) for r in got})
    last = {("boq_items", uid(40)): {"item_id": uid(40), "description": "stored"}}
    by_seq = {}
    for r in sorted(got, key=lambda r: r.seq):
        old, new = json.loads(r.old_values) if r.old_values else None, json.loads(r.new_values)
        before = last.get((r.table_name, r.record_id))
        assert old == before or {k: v for k, v in old.items() if v is not None} == before, r
        last[r.table_name, r.record_id] = new
        assert r.changed_by == ACTOR
        by_seq.setdefault(r.seq, []).append((r.table_name, r.record_id, r.action, new))
    for i, (*_, changes) in enumerate(steps):
        left = by_seq.get(i, [])
        assert len(left) == len(changes), (i, left)
        for name, record, action, values in changes:
            same = [x for x in left if x[0] == name and x[2] == action and record in (None, x[1]) and {k: x[3][k] for k in values} == values]
            assert same, (i, name, values, left)
