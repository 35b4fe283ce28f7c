"""Laws of the customer group roll-up: subtotals are the sums of their children."""

from conftest import data_dir
from ledgerlake.plans import jobs


def test_customer_group_subtotals_are_sums(spark):
    rows = jobs.kpi_rollup_customer_group(spark, data_dir("sf0.001")).collect()
    total = next(r for r in rows if r.level == "total")
    groups = {r.customer_group: r for r in rows if r.level == "customer_group"}
    customers = [r for r in rows if r.level == "customer"]
    assert len(groups) > 1 and len(rows) == 1 + len(groups) + len(customers)
    for kpi in ("net_sales", "gross_profit", "units_sold", "active_customers"):
        assert total[kpi] == sum(r[kpi] for r in groups.values())
        for name, group in groups.items():
            assert group[kpi] == sum(r[kpi] for r in customers if r.customer_group == name)
    scorecard = {r.kpi_id: r.numeric_value for r in jobs.kpi_scorecard(spark, data_dir("sf0.001")).collect()}
    assert abs(float(total.net_sales) - scorecard["net_sales"]) < 0.01
