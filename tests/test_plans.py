"""Physical plans: no Python UDFs, no cartesian products, filters and columns pushed to the scan."""

import os

import pytest

from galley.plans import audit_jobs, demand_jobs, horizon_jobs, order_jobs, pricing_jobs, report_jobs
from galley.operators import demand as D
from galley.sources.tables import booking_tables
from tests.conftest import data_root

TABLES = os.path.join(data_root(), "sf0.001")


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("build", [
    lambda s: demand_jobs.booking_lines_enriched(s, TABLES),
    lambda s: report_jobs.kitchen_manifest(s, TABLES),
    lambda s: pricing_jobs.desired_orders(s, TABLES).lines,
    lambda s: order_jobs.order_cycle(s, TABLES).changes,
    lambda s: order_jobs.order_cycle(s, TABLES).patches(),
])
def test_no_python_udf_or_cartesian_product(spark, build):
    text = plan_text(build(spark))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_horizon_filter_reaches_the_scan(spark):
    import datetime as dt
    demand, _ = D.demand_and_rejects(booking_tables(spark, TABLES),
                                     date_range=D.horizon_range(dt.date(2024, 10, 20)))
    text = plan_text(demand)
    assert "GreaterThanOrEqual(flight_date,2024-10-24T00:00)" in text
    assert "LessThan(flight_date,2024-10-25T00:00)" in text


def test_booking_line_scan_reads_only_needed_columns(spark):
    text = plan_text(demand_jobs.booking_lines_enriched(spark, TABLES))
    blocks = text.split("\n\n")
    scan = [b for b in blocks if "booking_line.parquet" in b][0]
    schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "note" not in schema and "changed_at" not in schema and "line_id" not in schema


def test_rows_are_spread_evenly_before_the_first_of_each_group_is_picked(spark):
    assert "REBALANCE_PARTITIONS_BY_COL" in plan_text(demand_jobs.booking_lines_deduplicated(spark, TABLES))


@pytest.mark.parametrize("job", [demand_jobs.category_demand, horizon_jobs.horizon_demand_gap,
                                 audit_jobs.approx_distinct_flights_per_meal_type])
def test_booking_lines_are_not_sorted_to_find_their_booking(spark, job):
    text = plan_text(job(spark, TABLES))
    joins = [b.strip() for b in text.split("\n\n") if "Left keys [1]: [meal_booking_id#" in b]
    assert joins and all("ShuffledHashJoin" in b.splitlines()[0] for b in joins)
