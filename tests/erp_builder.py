"""Builds small, made-up ERP datasets for tests: documents are posted with
matching ledger and value entries so that every layer can be exercised on a
handful of rows. All names, numbers and amounts here are invented."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerlake.sources import schemas
from ledgerlake.sources.raw import RawTables

D = Decimal


def _default(kind, col: str, n: int):
    name = type(kind).__name__
    if name == "StringType":
        return f"{col}-{n}"
    if name == "DecimalType":
        return D("0")
    if name in ("IntegerType", "LongType"):
        return n
    if name == "DateType":
        return dt.date(2025, 1, 1)
    if name == "BooleanType":
        return False
    if name == "TimestampNTZType":
        return dt.datetime(2025, 1, 1, 8, 0, 0)
    raise ValueError(name)


class ErpBuilder:
    def __init__(self):
        self.rows: dict[str, list[dict]] = {e: [] for e in schemas.ENTITIES}
        self.costs: dict[str, Decimal] = {}
        self._n = 0

    def next(self) -> int:
        self._n += 1
        return self._n

    def add(self, entity: str, **values) -> dict:
        n = self.next()
        row = {}
        for f in schemas.reading_schema(entity).fields:
            row[f.name] = values[f.name] if f.name in values else _default(f.dataType, f.name, n)
        self.rows[entity].append(row)
        return row

    # masters --------------------------------------------------------------
    def category(self, cid, code, name):
        self.add("product_category", product_category_id=cid, category_code=code, category_name=name, parent_category_id=None)

    def warehouse(self, wid):
        self.add("warehouse", warehouse_id=wid, warehouse_code=f"C{wid}", warehouse_name=f"Store {wid}", region="North", active_flag=True)

    def salesperson(self, sid):
        self.add("salesperson", salesperson_id=sid, salesperson_code=f"C{sid}", display_name=f"Rep {sid}", sales_region="North", active_flag=True)

    def customer(self, cid, group="Standard", salesperson="SP1"):
        self.add("customer_master", customer_id=cid, customer_no=f"K{cid}", customer_name=f"Name {cid}", customer_group=group,
                 country_code="DE", postal_region="DE-01", salesperson_id=salesperson, payment_terms_code="30D",
                 blocked_flag=False, created_date=dt.date(2020, 1, 1))

    def product(self, pid, category, cost, price=D("100")):
        self.costs[pid] = D(cost)
        self.add("product", product_id=pid, product_no=f"N{pid}", product_name=f"Item {pid}", product_category_id=category,
                 base_unit_of_measure="PCS", standard_sales_price=D(price), standard_unit_cost=D(cost),
                 preferred_supplier_id="S1", replenishment_lead_time_days=10, discontinued_flag=False,
                 created_date=dt.date(2020, 1, 1))

    # ledger ---------------------------------------------------------------
    def ledger(self, product, warehouse, date, entry_type, qty, document_type, document_no, line_no, cost=None, pair=None):
        n = self.next()
        ile = f"ILE{n:06d}"
        self.add("inventory_ledger_entry", inventory_ledger_entry_id=ile, entry_no=n, product_id=product, warehouse_id=warehouse,
                 posting_date=date, entry_type=entry_type, quantity=D(qty), remaining_quantity=max(D(qty), D(0)),
                 document_type=document_type, document_no=document_no, document_line_no=line_no,
                 source_entity_type="x", source_entity_id=f"x{n}", transfer_pair_id=pair)
        return ile

    def value(self, ile, date, entry_type, cost, document_type, document_no, line_no, sales=D("0"), discount=D("0")):
        n = self.next()
        self.add("value_entry", value_entry_id=f"VE{n:06d}", value_entry_no=n, inventory_ledger_entry_id=ile, posting_date=date,
                 entry_type=entry_type, cost_amount_actual=D(cost), sales_amount_actual=D(sales), discount_amount=D(discount),
                 document_type=document_type, document_no=document_no, document_line_no=line_no)

    def opening(self, product, warehouse, qty, date=dt.date(2023, 9, 1)):
        doc = f"OB-{product}-{warehouse}"
        ile = self.ledger(product, warehouse, date, "positive_adjustment", qty, "opening_balance", doc, 10000)
        self.value(ile, date, "positive_adjustment", D(qty) * self.costs[product], "opening_balance", doc, 10000)

    # documents ------------------------------------------------------------
    def invoice(self, inv_no, customer, date, lines, salesperson="SP1", with_values=True, total=None):
        """lines: (line_no, product, warehouse, qty, price, discount_pct)."""
        sid = f"SIH-{inv_no}"
        net_total = D("0")
        for line_no, product, warehouse, qty, price, pct in lines:
            qty, price = D(qty), D(price)
            gross = (qty * price).quantize(D("0.01"))
            disc = (gross * D(pct) / 100).quantize(D("0.01"))
            net = gross - disc
            net_total += net
            self.add("sales_invoice_line", sales_invoice_line_id=f"SIL-{inv_no}-{line_no}", sales_invoice_id=sid, line_no=line_no,
                     source_order_no=f"ORD-{inv_no}", source_order_line_no=line_no, product_id=product, warehouse_id=warehouse,
                     quantity=qty, unit_price=price, gross_line_amount=gross, discount_amount=disc, net_line_amount=net)
            ile = self.ledger(product, warehouse, date, "sale", -qty, "sales_invoice", inv_no, line_no)
            if with_values:
                self.value(ile, date, "sale", qty * self.costs[product], "sales_invoice", inv_no, line_no, net, disc)
        self.add("sales_invoice_header", sales_invoice_id=sid, invoice_no=inv_no, customer_id=customer, invoice_date=date,
                 posting_date=date, salesperson_id=salesperson, currency_code="EUR", source_order_no=f"ORD-{inv_no}",
                 document_discount_amount=D("0"), total_net_amount=net_total if total is None else D(total),
                 total_tax_amount=(net_total * D("0.19")).quantize(D("0.01")))

    def credit(self, memo_no, inv_no, line_no, customer, product, warehouse, date, qty, price, discount, disposition="restock",
               post_ledger=True):
        qty, price, discount = D(qty), D(price), D(discount)
        net = (qty * price).quantize(D("0.01")) - discount
        self.add("sales_credit_memo", sales_credit_memo_id=f"SCM-{memo_no}", credit_memo_no=memo_no, customer_id=customer,
                 posting_date=date, reason_code="DAMAGED", line_no=10000, original_invoice_no=inv_no,
                 original_invoice_line_no=line_no, product_id=product, warehouse_id=warehouse, return_quantity=qty,
                 unit_price=price, discount_amount=discount, net_credit_amount=net, disposition=disposition,
                 total_net_amount=net)
        if post_ledger:
            ledger_qty = qty if disposition == "restock" else D("0")
            ile = self.ledger(product, warehouse, date, "sales_return", ledger_qty, "sales_credit_memo", memo_no, 10000)
            self.value(ile, date, "sales_return", -(qty * self.costs[product]), "sales_credit_memo", memo_no, 10000, -net, -discount)

    def open_order(self, order_no, customer, date, product, warehouse, qty, salesperson="SP1", price=D("10")):
        soh = f"SOH-{order_no}"
        self.add("sales_order_header", sales_order_id=soh, order_no=order_no, customer_id=customer, order_date=date,
                 requested_delivery_date=date + dt.timedelta(days=7), salesperson_id=salesperson, currency_code="EUR",
                 status="open", document_discount_amount=D("0"), created_at=dt.datetime(date.year, date.month, date.day, 9))
        qty = D(qty)
        gross = (qty * D(price)).quantize(D("0.01"))
        self.add("sales_order_line", sales_order_line_id=f"SOL-{order_no}", sales_order_id=soh, line_no=10000, product_id=product,
                 warehouse_id=warehouse, ordered_quantity=qty, shipped_quantity=D("0"), invoiced_quantity=D("0"),
                 outstanding_quantity=qty, unit_price=D(price), line_discount_pct=D("0"), line_discount_amount=D("0"),
                 net_line_amount=gross, promised_delivery_date=date + dt.timedelta(days=7), line_status="open")

    def tables(self, spark: SparkSession) -> RawTables:
        return RawTables(
            {e: spark.createDataFrame(self.rows[e], schemas.reading_schema(e)) for e in schemas.ENTITIES}
        )
