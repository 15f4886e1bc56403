"""Comparison helpers: result sets as sorted, normalised tuples."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = [
    "projects", "boqs", "boq_sections", "boq_items", "purchase_requests", "purchase_orders", "grn", "stock",
    "execution_phases", "invoices", "payments", "commands",
]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return Decimal(repr(v))
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(norm(x) for x in r) for r in out), key=_key)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    if len(a) != len(b):
        return False
    return all(x == y for x, y in zip(a, b))


BASE_TS = dt.datetime(2024, 1, 1, 12, 0, 0)
# A made-up caller id for test requests.
ACTOR = "00000000-0000-4000-8000-000000000001"


def uid(n: int) -> str:
    """A made-up UUID for test rows."""
    return f"00000000-0000-4000-8000-{n:012d}"


def table(spark, name: str, rows: list[dict]):
    """A table with its declared schema from partial rows (missing columns are null)."""
    from trestle.schema import struct_type

    schema = struct_type(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def commands(spark, rows: list[tuple]):
    """Request log rows: (seq, action, role, target_id, new_id, body); ts is seq days after a base time.

    A body given as a dict is sent as JSON; a string is sent as it is.
    """
    import json

    out = []
    for seq, action, role, target, new_id, body in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        out.append(
            {
                "seq": seq, "ts": BASE_TS + dt.timedelta(days=seq), "actor_id": ACTOR if role else None,
                "actor_role": role, "action": action, "target_id": target, "new_id": new_id, "body": text,
            }
        )
    return table(spark, "commands", out)
