"""Declared schemas of the twelve raw ERP entities.

Every read goes through these schemas; column types are never inferred.
Money and quantities are decimal(18,4), the line discount percent is
decimal(9,4). Every column is declared NOT NULL except the two listed in
``NULLABLE_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "money": T.DecimalType(18, 4),
    "pct": T.DecimalType(9, 4),
}

# Entity -> ordered (column, type) list; "money" is decimal(18,4), "pct" decimal(9,4).
_SPEC: dict[str, list[tuple[str, str]]] = {
    "product_category": [
        ("product_category_id", "string"),
        ("category_code", "string"),
        ("category_name", "string"),
        ("parent_category_id", "string"),
    ],
    "warehouse": [
        ("warehouse_id", "string"),
        ("warehouse_code", "string"),
        ("warehouse_name", "string"),
        ("region", "string"),
        ("active_flag", "boolean"),
    ],
    "salesperson": [
        ("salesperson_id", "string"),
        ("salesperson_code", "string"),
        ("display_name", "string"),
        ("sales_region", "string"),
        ("active_flag", "boolean"),
    ],
    "customer_master": [
        ("customer_id", "string"),
        ("customer_no", "string"),
        ("customer_name", "string"),
        ("customer_group", "string"),
        ("country_code", "string"),
        ("postal_region", "string"),
        ("salesperson_id", "string"),
        ("payment_terms_code", "string"),
        ("blocked_flag", "boolean"),
        ("created_date", "date"),
    ],
    "product": [
        ("product_id", "string"),
        ("product_no", "string"),
        ("product_name", "string"),
        ("product_category_id", "string"),
        ("base_unit_of_measure", "string"),
        ("standard_sales_price", "money"),
        ("standard_unit_cost", "money"),
        ("preferred_supplier_id", "string"),
        ("replenishment_lead_time_days", "int"),
        ("discontinued_flag", "boolean"),
        ("created_date", "date"),
    ],
    "sales_order_header": [
        ("sales_order_id", "string"),
        ("order_no", "string"),
        ("customer_id", "string"),
        ("order_date", "date"),
        ("requested_delivery_date", "date"),
        ("salesperson_id", "string"),
        ("currency_code", "string"),
        ("status", "string"),
        ("document_discount_amount", "money"),
        ("created_at", "timestamp_ntz"),
    ],
    "sales_order_line": [
        ("sales_order_line_id", "string"),
        ("sales_order_id", "string"),
        ("line_no", "int"),
        ("product_id", "string"),
        ("warehouse_id", "string"),
        ("ordered_quantity", "money"),
        ("shipped_quantity", "money"),
        ("invoiced_quantity", "money"),
        ("outstanding_quantity", "money"),
        ("unit_price", "money"),
        ("line_discount_pct", "pct"),
        ("line_discount_amount", "money"),
        ("net_line_amount", "money"),
        ("promised_delivery_date", "date"),
        ("line_status", "string"),
    ],
    "sales_invoice_header": [
        ("sales_invoice_id", "string"),
        ("invoice_no", "string"),
        ("customer_id", "string"),
        ("invoice_date", "date"),
        ("posting_date", "date"),
        ("salesperson_id", "string"),
        ("currency_code", "string"),
        ("source_order_no", "string"),
        ("document_discount_amount", "money"),
        ("total_net_amount", "money"),
        ("total_tax_amount", "money"),
    ],
    "sales_invoice_line": [
        ("sales_invoice_line_id", "string"),
        ("sales_invoice_id", "string"),
        ("line_no", "int"),
        ("source_order_no", "string"),
        ("source_order_line_no", "int"),
        ("product_id", "string"),
        ("warehouse_id", "string"),
        ("quantity", "money"),
        ("unit_price", "money"),
        ("gross_line_amount", "money"),
        ("discount_amount", "money"),
        ("net_line_amount", "money"),
    ],
    "sales_credit_memo": [
        ("sales_credit_memo_id", "string"),
        ("credit_memo_no", "string"),
        ("customer_id", "string"),
        ("posting_date", "date"),
        ("reason_code", "string"),
        ("line_no", "int"),
        ("original_invoice_no", "string"),
        ("original_invoice_line_no", "int"),
        ("product_id", "string"),
        ("warehouse_id", "string"),
        ("return_quantity", "money"),
        ("unit_price", "money"),
        ("discount_amount", "money"),
        ("net_credit_amount", "money"),
        ("disposition", "string"),
        ("total_net_amount", "money"),
    ],
    "inventory_ledger_entry": [
        ("inventory_ledger_entry_id", "string"),
        ("entry_no", "bigint"),
        ("product_id", "string"),
        ("warehouse_id", "string"),
        ("posting_date", "date"),
        ("entry_type", "string"),
        ("quantity", "money"),
        ("remaining_quantity", "money"),
        ("document_type", "string"),
        ("document_no", "string"),
        ("document_line_no", "int"),
        ("source_entity_type", "string"),
        ("source_entity_id", "string"),
        ("transfer_pair_id", "string"),
    ],
    "value_entry": [
        ("value_entry_id", "string"),
        ("value_entry_no", "bigint"),
        ("inventory_ledger_entry_id", "string"),
        ("posting_date", "date"),
        ("entry_type", "string"),
        ("cost_amount_actual", "money"),
        ("sales_amount_actual", "money"),
        ("discount_amount", "money"),
        ("document_type", "string"),
        ("document_no", "string"),
        ("document_line_no", "int"),
    ],
}

ENTITIES: tuple[str, ...] = tuple(_SPEC)

# Documents behind the stock movements that no sale causes. They are read only
# where the ledger is posted from documents.
_STOCK_SPEC: dict[str, list[tuple[str, str]]] = {
    "purchase_receipt_header": [
        ("purchase_receipt_id", "string"),
        ("receipt_no", "string"),
        ("supplier_id", "string"),
        ("warehouse_id", "string"),
        ("posting_date", "date"),
        ("supplier_document_no", "string"),
    ],
    "purchase_receipt_line": [
        ("purchase_receipt_line_id", "string"),
        ("purchase_receipt_id", "string"),
        ("line_no", "int"),
        ("product_id", "string"),
        ("quantity", "money"),
        ("unit_cost", "money"),
    ],
    "warehouse_transfer_line": [
        ("transfer_line_id", "string"),
        ("transfer_id", "string"),
        ("transfer_no", "string"),
        ("line_no", "int"),
        ("from_warehouse_id", "string"),
        ("to_warehouse_id", "string"),
        ("posting_date", "date"),
        ("status", "string"),
        ("product_id", "string"),
        ("quantity", "money"),
    ],
    "stock_adjustment": [
        ("stock_adjustment_id", "string"),
        ("document_type", "string"),
        ("document_no", "string"),
        ("line_no", "int"),
        ("product_id", "string"),
        ("warehouse_id", "string"),
        ("posting_date", "date"),
        ("quantity", "money"),
    ],
}
STOCK_DOCUMENTS: tuple[str, ...] = tuple(_STOCK_SPEC)
_SPEC |= _STOCK_SPEC

# The only raw columns allowed to hold NULL.
NULLABLE_COLUMNS = frozenset(
    {
        ("product_category", "parent_category_id"),
        ("inventory_ledger_entry", "transfer_pair_id"),
    }
)

# Identifying column of each entity (its first column).
PRIMARY_KEYS = {name: cols[0][0] for name, cols in _SPEC.items()}

# Business numbers and composite line grains that must be unique.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("salesperson", ("salesperson_code",)),
    ("warehouse", ("warehouse_code",)),
    ("product_category", ("category_code",)),
    ("customer_master", ("customer_no",)),
    ("product", ("product_no",)),
    ("sales_order_header", ("order_no",)),
    ("sales_invoice_header", ("invoice_no",)),
    ("sales_credit_memo", ("credit_memo_no",)),
    ("sales_order_line", ("sales_order_id", "line_no")),
    ("sales_invoice_line", ("sales_invoice_id", "line_no")),
    ("inventory_ledger_entry", ("entry_no",)),
    ("value_entry", ("value_entry_no",)),
)

# References between entities: (child, column, parent, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("customer_master", "salesperson_id", "salesperson", "salesperson_id"),
    ("product", "product_category_id", "product_category", "product_category_id"),
    ("product_category", "parent_category_id", "product_category", "product_category_id"),
    ("sales_order_header", "customer_id", "customer_master", "customer_id"),
    ("sales_order_header", "salesperson_id", "salesperson", "salesperson_id"),
    ("sales_order_line", "sales_order_id", "sales_order_header", "sales_order_id"),
    ("sales_order_line", "product_id", "product", "product_id"),
    ("sales_order_line", "warehouse_id", "warehouse", "warehouse_id"),
    ("sales_invoice_header", "customer_id", "customer_master", "customer_id"),
    ("sales_invoice_header", "salesperson_id", "salesperson", "salesperson_id"),
    ("sales_invoice_line", "sales_invoice_id", "sales_invoice_header", "sales_invoice_id"),
    ("sales_invoice_line", "product_id", "product", "product_id"),
    ("sales_invoice_line", "warehouse_id", "warehouse", "warehouse_id"),
    ("sales_credit_memo", "customer_id", "customer_master", "customer_id"),
    ("sales_credit_memo", "product_id", "product", "product_id"),
    ("sales_credit_memo", "warehouse_id", "warehouse", "warehouse_id"),
    ("sales_credit_memo", "original_invoice_no", "sales_invoice_header", "invoice_no"),
    ("inventory_ledger_entry", "product_id", "product", "product_id"),
    ("inventory_ledger_entry", "warehouse_id", "warehouse", "warehouse_id"),
    ("value_entry", "inventory_ledger_entry_id", "inventory_ledger_entry", "inventory_ledger_entry_id"),
)


def columns(entity: str) -> list[str]:
    return [c for c, _ in _SPEC[entity]]


def schema(entity: str) -> T.StructType:
    """StructType of an entity; nullability follows the declared constraints."""
    return T.StructType(
        [
            T.StructField(col, _TYPES[kind], (entity, col) in NULLABLE_COLUMNS)
            for col, kind in _SPEC[entity]
        ]
    )


def reading_schema(entity: str) -> T.StructType:
    """The same columns, all nullable, so that NULLs in the data are reported
    by the checks instead of failing the read."""
    return T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in schema(entity).fields]
    )


def not_null_columns(entity: str) -> list[str]:
    return [c for c in columns(entity) if (entity, c) not in NULLABLE_COLUMNS]
