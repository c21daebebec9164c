"""Demand and pricing rules on hand-built rows holding each edge case once."""

import datetime as dt
from decimal import Decimal

import pytest

from galley.plans import demand_jobs, pricing_jobs
from tests.conftest import build_tables
from tests.edge_tables import booking_rows, merge, reference_rows

DAY = dt.date(2024, 10, 24)


@pytest.fixture(scope="module")
def edge_dir(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return build_tables(spark, folder, merge(booking_rows(DAY), reference_rows()))


def test_horizon_demand(spark, edge_dir):
    rows = demand_jobs.meal_demand(spark, edge_dir, as_of=dt.date(2024, 10, 20)).collect()
    got = sorted((r.flight_no, r.departure_date, r.category, r.meal_name, r.quantity) for r in rows)
    d, n = DAY, DAY + dt.timedelta(days=1)
    assert got == sorted([
        ("XJ 7231", d, "Sola", "Sandwich", 8), ("XJ 7231", d, "Prepaid", "Sandwich", 2),
        ("XJ 7231", d, "Ekstra", "Sandwich", 4), ("XJ 7231", d, "Crew", "Crew meal", 6),
        ("XJ 7268", n, "Sola", "Vegan", 1), ("XJ 7268", n, "Sola", "Special", 2),
        ("XJ 7268", n, "Ekstra", "Snack", 3)])
    assert sum(r.quantity for r in rows) == 26
    assert {r.service_date for r in rows} == {DAY}


def test_rejects_carry_first_failing_reason(spark, edge_dir):
    rows = demand_jobs.demand_rejects(spark, edge_dir).where(f"service_date = '{DAY}'").collect()
    got = sorted((r.meal_name, r.category, r.reason) for r in rows)
    assert got == [("Crew meal", "Crew", "null_quantity"), ("Vegan", "Prepaid", "non_positive_quantity"),
                   ("Water", "Sola", "blank_code")]


def test_priced_lines(spark, edge_dir):
    rows = pricing_jobs.priced_order_lines(spark, edge_dir).where(f"service_date = '{DAY}'").orderBy("pos").collect()
    got = [(r.pos, r.flight_no, r.product_id, r.qty, r.unit_sales_price, r.requires_calendar) for r in rows]
    assert got == [(1, "XJ 7231", 318044, Decimal("14.0000"), Decimal("12.2500"), False),
                   (2, "XJ 7231", 318058, Decimal("6.0000"), Decimal("7.5000"), True),
                   (3, "XJ 7268", 318061, Decimal("1.0000"), Decimal("31.7500"), False),
                   (4, "XJ 7268", 318066, Decimal("3.0000"), Decimal("0.0000"), False)]
    assert {r.order_ref for r in rows} == {"MealOrder_20241024"}
    assert rows[1].line_text == "XJ 7231 - Crew meal (flogmatur)"
    assert rows[1].calendar_text == "XJ 7231 - Product - Crew meal, Quantity - 6"


def test_unmatched_and_totals(spark, edge_dir):
    unmatched = pricing_jobs.unmatched_delivery_codes(spark, edge_dir).where(f"service_date = '{DAY}'").collect()
    assert [(r.flight_no, r.delivery_code, r.quantity) for r in unmatched] == [("XJ 7268", "999999", 2)]
    lines = pricing_jobs.priced_order_lines(spark, edge_dir).where(f"service_date = '{DAY}'").collect()
    from galley.plans import report_jobs
    totals = report_jobs.daily_meal_totals(spark, edge_dir).where(f"service_date = '{DAY}'").collect()
    assert totals[0].meals == sum(int(r.qty) for r in lines) + sum(r.quantity for r in unmatched)


def test_order_keys_use_earliest_departure(spark, edge_dir):
    keys = pricing_jobs.order_keys(spark, edge_dir).collect()
    by_day = {r.service_date: r for r in keys}
    assert by_day[DAY].order_date == DAY and by_day[DAY].order_ref == "MealOrder_20241024"
    # The flight of the next day departs on that day: its own order date.
    nxt = DAY + dt.timedelta(days=1)
    assert by_day[nxt].order_ref == "MealOrder_20241025"
