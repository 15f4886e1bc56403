"""Operators on the real request log against plain-Python versions of the same rules.

The Python versions walk the requests one by one in seq order, so they
check the Spark plans (keyed aggregates, sorted folds, SQL rules) against
the sequential meaning.
"""

from __future__ import annotations

import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from trestle.operators import boq
from trestle.schema import ACTION_FIELDS, ROLE_MATRIX, snake
from trestle.sources.commands import ingest_commands
from trestle.sources.tables import Tables

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
EMAIL = re.compile(r"^[^\s@]+@[^\s@]+\.[^\s@]+$")


def jkind(x, present=True):
    if not present:
        return "absent"
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, (int, float)):
        return "number"
    if isinstance(x, str):
        return "string"
    if isinstance(x, list):
        return "array"
    if isinstance(x, dict):
        return "object"
    return "other"


def py_violations(obj: dict, fields, prefix: str = "") -> set[tuple[str, str]]:
    out = set()
    for f in fields:
        path = prefix + snake(f.name)
        present = f.name in obj
        x = obj.get(f.name)
        k = jkind(x, present)
        if k == "absent":
            if f.required:
                out.add((path, "required"))
            continue
        if k != f.kind:
            out.add((path, "type"))
            continue
        if k == "string":
            if f.min_length is not None and len(x) < f.min_length:
                out.add((path, "min_length"))
            if f.uuid and not UUID.match(x):
                out.add((path, "uuid"))
            if f.email and not EMAIL.match(x):
                out.add((path, "email"))
            if f.enum and x not in f.enum:
                out.add((path, "enum"))
        elif k == "number":
            if f.positive and x <= 0:
                out.add((path, "positive"))
            if f.nonnegative and x < 0:
                out.add((path, "nonnegative"))
            if f.integer and x != math.floor(x):
                out.add((path, "integer"))
            if f.percent and (x < 0 or x > 100):
                out.add((path, "range"))
        elif k == "array" and f.items:
            for i, e in enumerate(x):
                ip = f"{path}[{i}]"
                if isinstance(e, dict):
                    out |= py_violations(e, f.items, ip + ".")
                else:
                    out.add((ip, "type"))
    return out


def parse(body: str):
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return None


@pytest.fixture(scope="module")
def log(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    t = Tables(spark, path)
    rows = t["commands"].dropDuplicates(["seq"]).collect()
    return t, sorted(rows, key=lambda r: r.seq)


def test_ingest_field_counts_match_python(log):
    t, rows = log
    got = {x.seq: (x.parse_status, x.field_count) for x in ingest_commands(t["commands"]).collect()}
    for r in rows:
        obj = parse(r.body)
        if not isinstance(obj, dict):
            assert got[r.seq] == ("malformed", 0)
            continue
        names = {f.name for f in ACTION_FIELDS[r.action] if f.documented}
        n = sum(1 for k, v in obj.items() if k in names and v is not None)
        assert got[r.seq] == ("ok", n), r.seq


def _allowed(r) -> bool:
    if r.actor_id is None or r.actor_role is None:
        return False
    return r.actor_role == "admin" or r.actor_role in ROLE_MATRIX.get(r.action, [])


def _milli(x) -> int:
    return int((Decimal(str(x)) * 1000).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def test_boq_workflow_matches_sequential_replay(log):
    t, rows = log
    stored = {b.boq_id: b.status for b in t["boqs"].collect()}
    state = {k: {"status": v, "review": None, "final": None, "acc": 0, "ref": 0} for k, v in stored.items()}
    touched = set()
    for r in rows:
        if r.action not in boq.WORKFLOW_ACTIONS or r.target_id not in stored:
            continue
        s = state[r.target_id]
        touched.add(r.target_id)
        obj = parse(r.body)
        decision = obj.get("decision") if isinstance(obj, dict) else None
        ok = _allowed(r)
        if r.action in ("review_boq", "approve_boq") and decision not in ("approved", "rejected"):
            ok = False
        if ok and r.action == "submit_boq":
            ok = s["status"] == "draft"
            if ok:
                s.update(status="review", review="pending", final="pending")
        elif ok and r.action == "review_boq":
            if s["review"] == "pending":
                s["review"] = decision
            if decision == "rejected":
                s["status"] = "rejected"
        elif ok and r.action == "approve_boq":
            if s["final"] == "pending":
                s["final"] = decision
            s["status"] = decision
        elif ok and r.action == "send_boq":
            ok = s["status"] == "approved"
            if ok:
                s["status"] = "sent"
        s["acc" if ok else "ref"] += 1
    want = {k: (state[k]["status"], state[k]["review"], state[k]["final"], state[k]["acc"], state[k]["ref"])
            for k in touched}
    got = {
        x.boq_id: (x.status, x.review_status, x.final_status, x.accepted, x.refused)
        for x in boq.replay_boq_workflow(t["commands"], t["boqs"]).collect()
    }
    assert got == want


def test_ingest_fields_keep_documented_values(log):
    t, rows = log
    got = {x.seq: x.fields for x in ingest_commands(t["commands"]).collect()}
    for r in rows:
        obj = parse(r.body)
        if not isinstance(obj, dict):
            assert got[r.seq] is None
            continue
        names = {f.name for f in ACTION_FIELDS[r.action] if f.documented}
        want = {snake(k): v for k, v in obj.items() if k in names and v is not None}
        assert json.loads(got[r.seq]) == want, r.seq
