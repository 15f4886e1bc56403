"""Column expressions over JSON request bodies held as VARIANT.

A body is parsed once with ``try_parse_json``; every check below is a
built-in expression on that variant, so validation stays in the JVM and
runs row by row inside whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trestle.schema import COLUMN_NUMBERS, Field, snake

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parse(body: Column) -> Column:
    """Body text to VARIANT; null when the text is not valid JSON."""
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def elements(x: Column) -> Column:
    """The elements of a JSON array; null if the value is anything else.

    Unlike a look at the type, this does not walk through everything that the array holds.
    """
    return F.try_variant_get(x, "$", "array<variant>")


def _is_string(x: Column) -> Column:
    return F.schema_of_variant(x) == "STRING"


def _is_number(x: Column) -> Column:
    return F.schema_of_variant(x).rlike(NUMBER_TYPES)


def member(v: Column, name: str) -> Column:
    """The value under a key as VARIANT; SQL null when the key is absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def as_string(x: Column) -> Column:
    """The value if it is a JSON string, else null (numbers sent as strings stay strings)."""
    return F.when(_is_string(x), F.try_variant_get(x, "$", "string"))


def as_double(x: Column) -> Column:
    return F.when(_is_number(x), F.try_variant_get(x, "$", "double"))


def as_decimal(x: Column, precision: int, scale: int) -> Column:
    """A JSON number rounded half away from zero to the given scale; null if absent,
    not a number, or too large for the type."""
    exact = F.when(_is_number(x), F.try_variant_get(x, "$", "decimal(38,18)"))
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def as_exact(x: Column) -> Column:
    """A JSON number as decimal(38,18), for exact sums."""
    return F.when(_is_number(x), F.try_variant_get(x, "$", "decimal(38,18)"))


def as_int(x: Column) -> Column:
    d = as_double(x)
    return F.when(d == F.floor(d), d.try_cast("int"))


def as_date(x: Column) -> Column:
    """A YYYY-MM-DD string as a date; null if absent or not such a date."""
    s = as_string(x)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def str_field(v: Column, name: str) -> Column:
    return as_string(member(v, name))


def dec_field(v: Column, name: str, precision: int, scale: int) -> Column:
    return as_decimal(member(v, name), precision, scale)


def date_field(v: Column, name: str) -> Column:
    return as_date(member(v, name))


def _q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _of_kind_sql(x: str, kind: str) -> str:
    """Whether a value has a JSON type; null or false if it is absent. Arrays and objects are not walked through."""
    if kind in ("array", "object"):
        held = {"array": "array<variant>", "object": "map<string,variant>"}[kind]
        return f"(try_variant_get({x}, '$', '{held}') IS NOT NULL)"
    t = f"schema_of_variant({x})"
    return f"({t} RLIKE {_q(NUMBER_TYPES)})" if kind == "number" else f"({t} = {_q(kind.upper())})"


def _violation_sql(path: str, rule: str, bad: str) -> str:
    return f"CASE WHEN {bad} THEN named_struct('field', {path}, 'rule', {_q(rule)}) END"


def _field_checks_sql(x: str, f: Field, path: str, with_dates: bool) -> list[str]:
    # The type is looked up last, so a value that keeps a rule is never asked for it.
    ok = _of_kind_sql(x, f.kind)
    out = [
        _violation_sql(path, "required", f"{x} IS NULL") if f.required else None,
        _violation_sql(path, "type", f"{x} IS NOT NULL AND NOT {ok}"),
    ]
    if f.kind == "string":
        s = f"try_variant_get({x}, '$', 'string')"
        if f.min_length is not None:
            out.append(_violation_sql(path, "min_length", f"length({s}) < {f.min_length} AND {ok}"))
        if f.uuid:
            out.append(_violation_sql(path, "uuid", f"NOT {s} RLIKE {_q(UUID_PATTERN)} AND {ok}"))
        if f.email:
            out.append(_violation_sql(path, "email", f"NOT {s} RLIKE {_q(EMAIL_PATTERN)} AND {ok}"))
        if f.enum:
            values = ", ".join(_q(e) for e in f.enum)
            out.append(_violation_sql(path, "enum", f"{s} NOT IN ({values}) AND {ok}"))
        if f.date and with_dates:
            bad = f"(NOT {s} RLIKE {_q(DATE_PATTERN)} OR try_to_date({s}, 'yyyy-MM-dd') IS NULL)"
            out.append(_violation_sql(path, "date", f"{bad} AND {ok}"))
    elif f.kind == "number":
        d = f"try_variant_get({x}, '$', 'double')"
        if f.positive:
            out.append(_violation_sql(path, "positive", f"{d} <= 0 AND {ok}"))
        if f.nonnegative:
            out.append(_violation_sql(path, "nonnegative", f"{d} < 0 AND {ok}"))
        if f.integer:
            out.append(_violation_sql(path, "integer", f"{d} != floor({d}) AND {ok}"))
        if with_dates:
            exact = f"try_variant_get({x}, '$', 'decimal(38,18)')"
            precision, scale = COLUMN_NUMBERS.get(f.name, (9, 0) if f.integer else (18, 2))
            fits = f"try_cast(round({exact}, {scale}) AS decimal({precision},{scale}))"
            out.append(_violation_sql(path, "size", f"{fits} IS NULL AND {ok}"))
        if f.percent:
            out.append(_violation_sql(path, "range", f"({d} < 0 OR {d} > 100) AND {ok}"))
    return [c for c in out if c is not None]


_EMPTY = "CAST(array() AS array<struct<field: string, rule: string>>)"


def _object_violations_sql(v: str, fields: tuple[Field, ...], prefix: str, with_dates: bool, depth: int = 0) -> str:
    parts: list[str] = []
    for f in fields:
        x = f"variant_get({v}, {_q('$.' + f.name)}, 'variant')"
        path = f"concat({prefix}, {_q(snake(f.name))})"
        flat = _field_checks_sql(x, f, path, with_dates)
        parts.append(f"array({', '.join(flat)})")
        if f.kind == "array" and f.items:
            e, i = f"e{depth}", f"i{depth}"
            item_path = f"concat({path}, '[', CAST({i} AS STRING), ']')"
            inner = _object_violations_sql(e, f.items, f"concat({item_path}, '.')", with_dates, depth + 1)
            per = (
                f"CASE WHEN {_of_kind_sql(e, 'object')} THEN {inner} "
                f"ELSE array(named_struct('field', {item_path}, 'rule', 'type')) END"
            )
            held = f"try_variant_get({x}, '$', 'array<variant>')"
            parts.append(f"coalesce(flatten(transform({held}, ({e}, {i}) -> {per})), {_EMPTY})")
    if not parts:
        return _EMPTY
    return f"filter(concat({', '.join(parts)}), z -> z IS NOT NULL)"


def violations_sql(v: str, fields: tuple[Field, ...], with_dates: bool = True) -> str:
    """SQL text of :func:`violations` over the variant column or expression ``v``."""
    checks = _object_violations_sql(v, fields, "''", with_dates)
    return (
        f"CASE WHEN {_of_kind_sql(v, 'object')} THEN {checks} "
        f"ELSE array(named_struct('field', '', 'rule', 'malformed')) END"
    )


def violations(v: str, fields: tuple[Field, ...], with_dates: bool = True) -> Column:
    """Every rule the body in column ``v`` breaks, as array<struct<field, rule>>.

    A body that is not a JSON object breaks exactly one rule, 'malformed'.
    with_dates adds the 'date' rule for YYYY-MM-DD fields and the 'size' rule for
    numbers too large for their column, which the write operators enforce on top of the request-schema rules. The rules are
    emitted as one SQL expression, so Spark parses and analyses them once.
    """
    return F.expr(violations_sql(v, fields, with_dates))


def documented_keys(v: Column, fields: tuple[Field, ...]) -> list[tuple[str, Column]]:
    """(snake_case name, value) for each documented key holding a non-null value."""
    out = []
    for f in fields:
        if not f.documented:
            continue
        x = member(v, f.name)
        out.append((snake(f.name), F.when(x.isNotNull() & ~F.is_variant_null(x), x)))
    return out
