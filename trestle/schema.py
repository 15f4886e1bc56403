"""Declared schemas, value domains, the role matrix and request-body specs.

Everything here is data: the operators read it to build their column
expressions, so a rule changes in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType, _parse_datatype_string

# Column lists of the eleven exported tables and the request log, as Spark DDL.
# A trailing "!" marks a column the export promises is never null.
TABLE_DDL: dict[str, str] = {
    "projects": (
        "project_id string!, project_code string!, project_name string!, customer_id string!, "
        "beneficiary string, contact_info string, received_date date, description string, status string!, "
        "project_manager_id string, project_controller_id string, department_manager_id string, "
        "exchange_rate decimal(14,6)!, currency string!, contract_value decimal(18,2), created_by string, "
        "created_at timestamp!, updated_at timestamp!, deleted_at timestamp"
    ),
    "boqs": (
        "boq_id string!, project_id string!, version int!, status string!, change_type string, "
        "parent_boq_id string, total_cost decimal(18,2)!, total_selling decimal(18,2)!, profit decimal(18,2)!, "
        "exchange_rate decimal(14,6)!, reason_for_version string, created_by string, created_at timestamp!, "
        "updated_at timestamp!, deleted_at timestamp"
    ),
    "boq_sections": (
        "section_id string!, boq_id string!, section_name string!, sort_order int!, created_at timestamp!, "
        "deleted_at timestamp"
    ),
    "boq_items": (
        "item_id string!, section_id string!, description string!, unit string, quantity decimal(14,3)!, "
        "unit_cost decimal(18,4)!, selling_price decimal(18,4)!, supplier_id string, pr_id string, po_id string, "
        "status string!, created_at timestamp!, updated_at timestamp!, deleted_at timestamp, item_order int"
    ),
    "purchase_requests": (
        "pr_id string!, pr_code string!, project_id string!, boq_item_id string!, status string!, "
        "quantity_requested decimal(14,3)!, requested_by string, notes string, created_at timestamp!, "
        "updated_at timestamp!, deleted_at timestamp"
    ),
    "purchase_orders": (
        "po_id string!, po_code string!, pr_id string!, project_id string!, supplier_id string!, po_type string!, "
        "status string!, quantity_ordered decimal(14,3)!, unit_price decimal(18,4)!, expected_delivery_date date, "
        "issued_by string, created_at timestamp!, updated_at timestamp!, deleted_at timestamp"
    ),
    "grn": (
        "grn_id string!, grn_code string!, po_id string!, quantity_received decimal(14,3)!, status string!, "
        "received_by string, inspected_by string, inspection_notes string, received_at timestamp!, "
        "inspected_at timestamp, deleted_at timestamp"
    ),
    "stock": (
        "stock_id string!, boq_item_id string!, grn_id string!, quantity_available decimal(14,3)!, "
        "location string, created_at timestamp!, updated_at timestamp!"
    ),
    "execution_phases": (
        "phase_id string!, project_id string!, phase_name string!, sort_order int!, status string!, "
        "progress_percent decimal(5,2)!, planned_start date, planned_end date, actual_start date, "
        "actual_end date, site_engineer_id string, created_at timestamp!, updated_at timestamp!, "
        "deleted_at timestamp"
    ),
    "invoices": (
        "invoice_id string!, invoice_code string!, project_id string!, schedule_id string, amount decimal(18,2)!, "
        "status string!, issued_date date, due_date date, created_by string, created_at timestamp!, "
        "updated_at timestamp!, deleted_at timestamp"
    ),
    "payments": (
        "payment_id string!, invoice_id string!, amount_paid decimal(18,2)!, paid_at date!, "
        "payment_method string, reference_no string, recorded_by string, created_at timestamp!"
    ),
    "commands": (
        "seq bigint!, ts timestamp!, actor_id string, actor_role string, action string!, target_id string, "
        "new_id string, body string!"
    ),
    # Not exported: requests alone fill these two.
    "approvals": (
        "approval_id string!, entity_type string!, entity_id string!, requested_by string, reviewed_by string, "
        "approved_by string, review_status string!, review_comment string, final_status string!, "
        "final_comment string, requested_at timestamp!, reviewed_at timestamp, approved_at timestamp"
    ),
    "material_issues": (
        "issue_id string!, issue_code string!, stock_id string!, project_id string!, quantity_issued decimal(14,3)!, "
        "issued_by string, received_by_site string, issued_at timestamp!, notes string, deleted_at timestamp"
    ),
}

EXPORTED_TABLES = [
    "projects", "boqs", "boq_sections", "boq_items", "purchase_requests", "purchase_orders",
    "grn", "stock", "execution_phases", "invoices", "payments",
]

# Primary key of each table (its first column).
PRIMARY_KEY = {name: TABLE_DDL[name].split(" ", 1)[0] for name in EXPORTED_TABLES}

# Business codes that must be unique in their table.
UNIQUE_CODES = {
    "projects": "project_code",
    "purchase_requests": "pr_code",
    "purchase_orders": "po_code",
    "grn": "grn_code",
    "invoices": "invoice_code",
}


def _columns(ddl: str) -> list[tuple[str, str, bool]]:
    out = []
    depth = 0
    part = ""
    for ch in ddl + ",":
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            name, dtype = part.strip().split(" ", 1)
            filled = dtype.endswith("!")
            out.append((name, dtype.rstrip("!").strip(), filled))
            part = ""
        else:
            part += ch
    return out


def columns(table: str) -> list[tuple[str, str, bool]]:
    """(name, type, promised non-null) for every declared column of a table."""
    return _columns(TABLE_DDL[table])


def struct_type(table: str) -> StructType:
    """The declared schema of a table as a Spark StructType."""
    # Parquet exports mark every column nullable, so the declared schema does too;
    # promised non-null columns are checked on the data instead.
    ddl = ", ".join(f"{n}: {t}" for n, t, _ in columns(table))
    return _parse_datatype_string(f"struct<{ddl}>")


def filled_columns(table: str) -> list[str]:
    return [n for n, _, f in columns(table) if f]


def soft_delete_tables() -> list[str]:
    return [t for t in EXPORTED_TABLES if any(n == "deleted_at" for n, _, _ in columns(t))]


# Value domains of the enumerated columns, as the schema declares them.
USER_ROLES = [
    "employee", "site_engineer", "project_manager", "project_controller", "department_manager",
    "management", "warehouse_officer", "finance_officer", "admin",
]
PROJECT_STATUS = [
    "intake", "requirements_gathering", "boq_preparation", "internal_review", "management_approval",
    "customer_proposal", "customer_response", "repricing", "procurement", "execution", "invoicing",
    "closed", "cancelled",
]
BOQ_STATUS = ["draft", "review", "sent", "approved", "rejected", "repricing", "superseded"]
CHANGE_TYPE = ["minor", "major"]
PR_STATUS = ["draft", "submitted", "approved", "rejected", "converted_to_po", "cancelled"]
PO_STATUS = ["draft", "issued", "partially_received", "received", "closed", "cancelled"]
PO_TYPE = ["local", "international"]
GRN_STATUS = ["pending_inspection", "accepted", "rejected", "partially_accepted"]
APPROVAL_STATUS = ["pending", "approved", "rejected"]
INVOICE_STATUS = ["draft", "issued", "partially_paid", "paid", "overdue", "cancelled"]
PHASE_STATUS = ["not_started", "in_progress", "delayed", "completed", "on_hold"]
DECISIONS = ["approved", "rejected"]
INSPECTION_DECISIONS = ["accepted", "rejected", "partially_accepted"]

# Enumerated columns of the exported tables checked for domain membership.
ENUM_COLUMNS = {
    ("projects", "status"): PROJECT_STATUS,
    ("boqs", "status"): BOQ_STATUS,
    ("boqs", "change_type"): CHANGE_TYPE,
    ("purchase_requests", "status"): PR_STATUS,
    ("purchase_orders", "status"): PO_STATUS,
    ("purchase_orders", "po_type"): PO_TYPE,
    ("grn", "status"): GRN_STATUS,
    ("execution_phases", "status"): PHASE_STATUS,
    ("invoices", "status"): INVOICE_STATUS,
    ("boq_items", "status"): ["pending", "sourced", "ordered", "received", "issued"],
}

# Text columns with a declared maximum length.
LENGTH_LIMITS = {
    ("projects", "project_code"): 50,
    ("purchase_requests", "pr_code"): 50,
    ("purchase_orders", "po_code"): 50,
    ("grn", "grn_code"): 50,
    ("invoices", "invoice_code"): 50,
    ("projects", "project_name"): 250,
    ("boq_sections", "section_name"): 150,
    ("execution_phases", "phase_name"): 150,
    ("boq_items", "unit"): 30,
    ("payments", "payment_method"): 50,
}

# References between exported tables: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("boqs", "project_id", "projects", "project_id"),
    ("purchase_requests", "project_id", "projects", "project_id"),
    ("purchase_orders", "project_id", "projects", "project_id"),
    ("execution_phases", "project_id", "projects", "project_id"),
    ("invoices", "project_id", "projects", "project_id"),
    ("boqs", "parent_boq_id", "boqs", "boq_id"),
    ("boq_sections", "boq_id", "boqs", "boq_id"),
    ("boq_items", "section_id", "boq_sections", "section_id"),
    ("boq_items", "pr_id", "purchase_requests", "pr_id"),
    ("purchase_orders", "pr_id", "purchase_requests", "pr_id"),
    ("boq_items", "po_id", "purchase_orders", "po_id"),
    ("grn", "po_id", "purchase_orders", "po_id"),
    ("purchase_requests", "boq_item_id", "boq_items", "item_id"),
    ("stock", "boq_item_id", "boq_items", "item_id"),
    ("stock", "grn_id", "grn", "grn_id"),
    ("payments", "invoice_id", "invoices", "invoice_id"),
]

# Roles, besides admin, that may perform each action.
ROLE_MATRIX: dict[str, list[str]] = {
    "register_user": ["management"],
    "delete_project": ["management"],
    "approve_boq": ["management"],
    "create_project": ["project_manager", "project_controller", "management"],
    "patch_project": ["project_manager", "project_controller", "management"],
    "register_supplier": ["project_manager", "project_controller", "management"],
    "create_boq": ["project_manager", "project_controller"],
    "revise_boq": ["project_manager", "project_controller"],
    "raise_pr": ["project_manager", "project_controller"],
    "record_quote": ["project_manager", "project_controller"],
    "submit_boq": ["project_manager"],
    "send_boq": ["project_manager"],
    "review_boq": ["project_controller"],
    "select_supplier": ["project_controller", "management"],
    "issue_po": ["project_controller", "management"],
    "receive_goods": ["warehouse_officer", "project_controller"],
    "inspect_receipt": ["warehouse_officer", "project_controller"],
    "issue_material": ["warehouse_officer", "project_controller"],
    "create_phase": ["project_manager", "department_manager"],
    "report_progress": ["site_engineer", "project_manager", "department_manager"],
    "define_schedule": ["finance_officer", "management"],
    "raise_invoice": ["finance_officer", "management"],
    "record_payment": ["finance_officer", "management"],
}

# Dashboard each role gets.
DASHBOARD_BY_ROLE = {
    "management": "management",
    "admin": "management",
    "project_controller": "department",
    "department_manager": "department",
}


@dataclass(frozen=True)
class Field:
    """One request-body field and the rules its value must meet.

    kind is the JSON type: 'string', 'number', 'array' or 'object'.
    documented is False for keys a request may carry and that are checked,
    but that the request log's field list does not name.
    """

    name: str
    kind: str = "string"
    required: bool = True
    min_length: int | None = None
    uuid: bool = False
    email: bool = False
    positive: bool = False
    nonnegative: bool = False
    integer: bool = False
    percent: bool = False
    enum: tuple[str, ...] | None = None
    date: bool = False
    items: tuple["Field", ...] = field(default_factory=tuple)
    documented: bool = True


def opt(name: str, kind: str = "string", **kw) -> Field:
    return Field(name, kind, required=False, **kw)


def _boq_sections() -> Field:
    item = (
        Field("description", min_length=1),
        opt("unit"),
        Field("quantity", "number", nonnegative=True),
        Field("unitCost", "number", nonnegative=True),
        Field("sellingPrice", "number", nonnegative=True),
    )
    section = (Field("sectionName", min_length=1), Field("items", "array", items=item))
    return Field("sections", "array", items=section)


# Body fields per action, in camelCase as requests send them.
#: Precision and scale of the columns that keep request numbers; other numbers are money, decimal(18,2).
COLUMN_NUMBERS = {
    **dict.fromkeys(("quantity", "quantityRequested", "quantityOrdered", "quantityReceived", "acceptedQuantity", "quantityIssued"), (14, 3)),
    **dict.fromkeys(("unitCost", "sellingPrice", "unitPrice"), (18, 4)),
    "exchangeRate": (14, 6),
}

ACTION_FIELDS: dict[str, tuple[Field, ...]] = {
    "create_project": (
        Field("projectCode", min_length=2),
        Field("projectName", min_length=2),
        Field("customerId", uuid=True),
        opt("receivedDate"),
        opt("description"),
        opt("projectManagerId", uuid=True),
        opt("projectControllerId", uuid=True),
        opt("currency"),
        opt("exchangeRate", "number", positive=True),
        opt("contractValue", "number", nonnegative=True),
    ),
    "patch_project": (
        Field("reason", min_length=3),
        opt("projectName", min_length=2),
        opt("beneficiary"),
        opt("contactInfo"),
        opt("description"),
        opt("status", enum=tuple(PROJECT_STATUS)),
        opt("projectManagerId", uuid=True),
        opt("projectControllerId", uuid=True),
        opt("exchangeRate", "number", positive=True),
        opt("contractValue", "number", nonnegative=True),
        opt("currency"),
        opt("projectCode", min_length=2, documented=False),
        opt("customerId", uuid=True, documented=False),
        opt("receivedDate", documented=False),
    ),
    "delete_project": (opt("reason"),),
    "create_boq": (
        Field("projectId", uuid=True),
        opt("exchangeRate", "number", positive=True),
        _boq_sections(),
    ),
    "revise_boq": (
        Field("changeType", enum=tuple(CHANGE_TYPE)),
        Field("reasonForVersion", min_length=5),
        _boq_sections(),
    ),
    "submit_boq": (),
    "send_boq": (),
    "review_boq": (Field("decision", enum=tuple(DECISIONS)), opt("comment")),
    "approve_boq": (Field("decision", enum=tuple(DECISIONS)), opt("comment")),
    "register_supplier": (
        Field("supplierName", min_length=2),
        opt("supplierType", enum=tuple(PO_TYPE)),
        opt("contactEmail", email=True),
        opt("country"),
        opt("contactPerson", documented=False),
        opt("contactPhone", documented=False),
    ),
    "register_user": (
        Field("fullName", min_length=2),
        Field("email", email=True),
        Field("role", enum=tuple(USER_ROLES)),
    ),
    "raise_pr": (
        Field("prCode", min_length=2),
        Field("projectId", uuid=True),
        Field("boqItemId", uuid=True),
        Field("quantityRequested", "number", positive=True),
        opt("notes"),
    ),
    "record_quote": (
        Field("supplierId", uuid=True),
        Field("quotedPrice", "number", positive=True),
        opt("leadTimeDays", "number", integer=True, nonnegative=True),
        opt("notes"),
    ),
    "select_supplier": (Field("comparisonId", uuid=True),),
    "issue_po": (
        Field("poCode", min_length=2),
        Field("prId", uuid=True),
        Field("supplierId", uuid=True),
        Field("poType", enum=tuple(PO_TYPE)),
        Field("quantityOrdered", "number", positive=True),
        Field("unitPrice", "number", positive=True),
        opt("expectedDeliveryDate", date=True),
    ),
    "receive_goods": (
        Field("grnCode", min_length=2),
        Field("poId", uuid=True),
        Field("quantityReceived", "number", positive=True),
    ),
    "inspect_receipt": (
        Field("decision", enum=tuple(INSPECTION_DECISIONS)),
        opt("acceptedQuantity", "number", nonnegative=True),
        opt("notes"),
    ),
    "issue_material": (
        Field("issueCode", min_length=2),
        Field("stockId", uuid=True),
        Field("projectId", uuid=True),
        Field("quantityIssued", "number", positive=True),
        opt("receivedBySite", uuid=True),
        opt("notes"),
    ),
    "create_phase": (
        Field("projectId", uuid=True),
        Field("phaseName", min_length=2),
        opt("sortOrder", "number", integer=True),
        opt("plannedStart", date=True),
        opt("plannedEnd", date=True),
        opt("siteEngineerId", uuid=True),
    ),
    "report_progress": (Field("progressPercent", "number", percent=True), opt("notes")),
    "define_schedule": (
        Field("projectId", uuid=True),
        Field(
            "milestones",
            "array",
            items=(
                Field("milestoneName", min_length=2),
                Field("percentage", "number", percent=True),
                opt("dueDate", date=True),
            ),
        ),
    ),
    "raise_invoice": (
        Field("invoiceCode", min_length=2),
        Field("projectId", uuid=True),
        Field("amount", "number", positive=True),
        opt("dueDate", date=True),
        opt("scheduleId", uuid=True, documented=False),
    ),
    "record_payment": (
        Field("invoiceId", uuid=True),
        Field("amountPaid", "number", positive=True),
        opt("paidAt", date=True),
        opt("paymentMethod"),
        opt("referenceNo"),
    ),
}

ACTIONS = list(ACTION_FIELDS)


def snake(name: str) -> str:
    """camelCase to snake_case: projectId -> project_id."""
    out = []
    for ch in name:
        if ch.isupper():
            out.append("_" + ch.lower())
        else:
            out.append(ch)
    return "".join(out)
