"""Revenue calibration against a brute-force pandas computation."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import data_dir
from ledgerlake.operators import posting
from ledgerlake.sources.raw import RawTables

END = dt.date(2026, 8, 31)
TARGET = Decimal("5000000")


def test_calibration_hits_target_and_matches_brute_force(spark):
    raw = RawTables.read_parquet(spark, data_dir("sf0.001"))
    inv = raw.unique("sales_invoice_line").toPandas()
    cr = raw.unique("sales_credit_memo").toPandas()
    first = raw["sales_order_header"].toPandas()["order_date"].min()
    years = max(1 / 12, (END - first).days / 365.25)
    current = float(inv["net_line_amount"].sum() - cr["net_credit_amount"].sum())
    factor = float(TARGET) * years / current

    got_factor = posting.calibration_factor(raw, TARGET, None, END).collect()[0]["factor"]
    assert got_factor == pytest.approx(factor, rel=1e-12)

    out = posting.calibrate_revenue(raw, TARGET, None, END)
    lines = out["sales_invoice_line"].toPandas().set_index("sales_invoice_line_id")
    for _, row in inv.head(200).iterrows():
        expected = Decimal(float(row["net_line_amount"]) * factor).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert abs(lines.loc[row["sales_invoice_line_id"], "net_line_amount"] - expected) <= Decimal("0.01")
    new_net = float(lines["net_line_amount"].sum() - out["sales_credit_memo"].toPandas()["net_credit_amount"].sum())
    # Rounding each amount to cents moves the total by at most half a cent per line.
    assert abs(new_net - float(TARGET) * years) <= 0.005 * (len(inv) + len(cr)) + 0.01
    headers = out["sales_invoice_header"].toPandas().set_index("sales_invoice_id")
    sums = lines.groupby("sales_invoice_id")["net_line_amount"].sum()
    for sid, total in sums.head(100).items():
        assert headers.loc[sid, "total_net_amount"] == total
