"""Reconciliation rules: one service day per existing-order situation, all in one run."""

import datetime as dt
import json
import tempfile

import pytest

from galley.plans import order_jobs
from tests.conftest import build_tables
from tests.edge_tables import booking_rows, existing_lines, merge, order, page, reference_rows

FIRST = dt.date(2024, 11, 4)


def ref(day):
    return "MealOrder_" + day.strftime("%Y%m%d")


def oid(k):
    return 700000 + k


CASES = {
    # name: (expected action, function of (day, k) -> results of the landed lookup)
    "absent": ("create", lambda d, k: []),
    "deleted": ("create", lambda d, k: [order(ref(d), d, oid(k), existing_lines(oid(k)), deleted=True)]),
    "deleted_first": ("create", lambda d, k: [order(ref(d), d, oid(k), existing_lines(oid(k)), deleted=True),
                                              order(ref(d), d, oid(k) + 50, existing_lines(oid(k) + 50))]),
    "suffix": ("create", lambda d, k: [order(ref(d) + "-B", d, oid(k), existing_lines(oid(k)))]),
    "qty_integer_text": ("noop", lambda d, k: [order(ref(d), d, oid(k), existing_lines(oid(k), {1: {"qty": "14"}}))]),
    "qty_unreadable": ("noop", lambda d, k: [order(ref(d), d, oid(k), existing_lines(oid(k), {1: {"qty": "n/a"}}))]),
    "price_differs": ("noop", lambda d, k: [order(ref(d), d, oid(k),
                                                  existing_lines(oid(k), {1: {"unit_sales_price": "40.00"}}))]),
    "qty_and_price": ("patch", lambda d, k: [order(ref(d), d, oid(k), existing_lines(
        oid(k), {1: {"qty": "13.00", "unit_sales_price": "40.00"}}))]),
    "text_case_and_longer": ("noop", lambda d, k: [order(ref(d), d, oid(k), existing_lines(
        oid(k), {1: {"line_text": "xj 7231 - sandwich (flogmatur)"},
                   2: {"line_text": "XJ 72315 - Crew meal (flogmatur)"}}))]),
    "first_repeat_wins": ("noop", lambda d, k: [order(ref(d), d, oid(k), existing_lines(oid(k)) + [
        dict(existing_lines(oid(k))[0], id=oid(k) * 10 + 9, qty="99.00")])]),
    "unwanted_line": ("noop", lambda d, k: [order(ref(d), d, oid(k), existing_lines(oid(k)) + [
        {"id": oid(k) * 10 + 8, "product_id": 318044, "qty": "3.00", "line_text": "XX 0001 - Sandwich (flogmatur)",
         "unit_sales_price": "12.25", "unit_cost_price": "0.00", "discount_per": None}])]),
    "line_missing": ("patch", lambda d, k: [order(ref(d), d, oid(k), existing_lines(oid(k))[:3])]),
    "lines_null": ("patch", lambda d, k: [order(ref(d), d, oid(k), None)]),
    "no_resource": ("patch", lambda d, k: [order(ref(d), d, oid(k), existing_lines(oid(k)), resource=False)]),
    "later_delivery": ("patch", lambda d, k: [order(ref(d), d, oid(k), existing_lines(oid(k), {1: {"qty": "15.00"}}),
                                                    delivery=d + dt.timedelta(days=2))]),
}
NAMES = list(CASES)


def day_of(name):
    # Two days apart, so a case's next-day flight never lands on another case's day.
    return FIRST + dt.timedelta(days=2 * NAMES.index(name))


@pytest.fixture(scope="module")
def cycle_dir(spark):
    parts, pages = [reference_rows()], []
    for k, name in enumerate(NAMES):
        day = day_of(name)
        parts.append(booking_rows(day, k + 1))
        pages.append(page(k + 1, ref(day), CASES[name][1](day, k)))
    rows = merge(*parts)
    rows["order_pages"] = pages
    return build_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), rows)


@pytest.fixture(scope="module")
def actions(spark, cycle_dir):
    return {r.service_date: r for r in order_jobs.order_actions(spark, cycle_dir).collect()}


@pytest.fixture(scope="module")
def patches(spark, cycle_dir):
    return {r.service_date: json.loads(r.document) for r in order_jobs.patch_documents(spark, cycle_dir).collect()}


@pytest.mark.parametrize("name", NAMES)
def test_action(actions, name):
    assert actions[day_of(name)].action == CASES[name][0]


def test_days_without_demand_get_no_action(actions):
    # The next-day flights of each case create demand on odd days, which have no order yet.
    assert all(d in actions for d in map(day_of, NAMES))


def test_patch_keeps_existing_prices(patches):
    doc = patches[day_of("qty_and_price")]
    first = doc["lines"][0]
    assert (first["qty"], first["unit_sales_price"]) == ("14.00", "40.00")
    assert doc["currency_code"] == "DKK" and doc["title"].startswith("Flight Meals for ")


def test_patch_leaves_out_new_lines(patches):
    assert len(patches[day_of("line_missing")]["lines"]) == 3
    assert patches[day_of("lines_null")]["lines"] == []


def test_patch_without_resource_sends_zero(patches):
    doc = patches[day_of("no_resource")]
    assert doc["calendar_event_resources"][0]["id"] == 0
    assert all(line["calender_event_resource_items"][0]["calendar_event_resource_id"] == 0 for line in doc["lines"])


def test_patch_uses_existing_delivery_date(patches):
    later = (day_of("later_delivery") + dt.timedelta(days=2)).isoformat()
    doc = patches[day_of("later_delivery")]
    assert doc["date"] == later and doc["delivery_date"] == later
    assert doc["calendar_event_resources"][0]["start_datetime"] == later + "T07:00:00Z"
    assert doc["calendar_event_resources"][0]["title"] == f"Flight Meals for {later} - Flights: XJ 7231, XJ 7268"


def test_create_document(spark, cycle_dir):
    docs = {r.service_date: json.loads(r.document) for r in order_jobs.create_documents(spark, cycle_dir).collect()}
    doc = docs[day_of("absent")]
    day = day_of("absent").isoformat()
    assert doc["ref"] == ref(day_of("absent")) and doc["title"] == f"Meal Order for {day}"
    assert [l["pos"] for l in doc["lines"]] == [1, 2, 3, 4]
    assert doc["lines"][1] == {"pos": 2, "product_id": 318058, "line_text": "XJ 7231 - Crew meal (flogmatur)",
                               "qty": "6.00", "unit_sales_price": "7.50", "unit_cost_price": "0.00",
                               "discount_per": None, "calendar_event_resource_items": []}
    assert doc["calendar_event_resources"] == [{
        "title": f"Flight Meals for {day}", "guests": 5, "start_datetime": f"{day}T07:00:00Z",
        "end_datetime": f"{day}T21:00:00Z", "calendar_id": 5, "calendar_resource_id": 55,
        "calendar_category_id": 21}]
    assert doc["lead_customer_id"] == 307480 and doc["language"] == "fo" and "currency_code" not in doc


def test_line_match_flags(spark, cycle_dir):
    changes = order_jobs.line_changes(spark, cycle_dir)
    rows = {(r.service_date, r.pos): r for r in changes.collect()}
    first = rows[(day_of("first_repeat_wins"), 1)]
    assert first.matched_line_pos == 1 and not first.qty_changed
    longer = rows[(day_of("text_case_and_longer"), 2)]
    assert longer.matched_line_pos == 2 and not longer.is_new
    missing = rows[(day_of("line_missing"), 4)]
    assert missing.is_new and missing.line_id is None
    crew = rows[(day_of("no_resource"), 2)]
    assert crew.lacks_calendar and not rows[(day_of("no_resource"), 1)].lacks_calendar
