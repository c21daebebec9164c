"""Hand-built booking tables with one instance of every demand edge case.

All rows are made up for the tests.  ``booking_rows(day, k)`` gives the tables
for one service day; ``k`` offsets every id so several days can coexist.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

CREW = "318058"
MEAL_TYPES = [(1, "Sandwich", "318044", True), (2, "Crew meal", CREW, True), (3, "Vegan", "318061", True),
              (4, "Water", " ", True), (5, "Special", "999999", True), (6, "Snack", "318066", True)]
PRICES = [(318044, Decimal("12.25")), (318058, Decimal("7.50")), (318061, Decimal("31.75"))]
CATALOGUE = [{"id": 318044, "name": "Sandwich"}, {"id": 318058, "name": "Crew meal"},
             {"id": 318061, "name": "Vegan"}, {"id": 318066, "name": "Snack"}]


def ts(day: dt.date, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour, minute))


def booking_rows(day: dt.date, k: int = 0) -> dict:
    f, d, b, e = 10 * k, 100 * k, 1000 * k, 100 * k
    nxt = day + dt.timedelta(days=1)
    created = ts(day - dt.timedelta(days=30))
    flight = [(f + 1, 1, d + 11, ts(day), created), (f + 2, 2, d + 12, ts(day, 13), created),
              (f + 3, 1, d + 13, ts(nxt), created), (f + 4, 9, d + 14, ts(day), created)]
    departure = [(d + 11, "XJ 7231", ts(day, 8, 30), "ok"), (d + 12, "XJ 7268", ts(nxt, 0, 30), "ok"),
                 (d + 13, "XJ 7231", ts(nxt, 8, 30), "ok"), (d + 14, "XJ 7291", ts(day, 10), "ok")]
    booking = [(b + 100, f + 1, created, "web"), (b + 101, f + 1, created, "web"), (b + 200, f + 2, created, "web"),
               (b + 300, f + 3, created, "web"), (b + 400, f + 4, created, "web")]
    extras = [(e + 1, f + 1, 1, 3, created), (e + 2, f + 1, 3, 2, created), (e + 3, f + 2, 3, 1, created),
              (e + 4, f + 2, 2, 1, created)]
    raw = [(100, 1, 1, 99), (101, 1, 1, 5), (101, 1, 3, 2), (101, 1, 2, 4), (101, 1, 4, 7), (101, 2, 5, 6),
           (101, 3, 3, 0), (101, 4, 1, 9), (200, 3, 1, 0), (200, 1, 1, 0), (200, 5, 1, 2), (200, 6, None, 3),
           (200, 2, 5, None), (300, 1, 1, 50), (400, 1, 1, 50)]
    lines = [(b * 10 + i, b + mb, mt, ot, q, None, created) for i, (mb, mt, ot, q) in enumerate(raw)]
    return {"flight": flight, "departure": departure, "meal_booking": booking, "extra_order": extras,
            "booking_line": lines}


def merge(*parts: dict) -> dict:
    out: dict = {}
    for part in parts:
        for name, rows in part.items():
            out.setdefault(name, []).extend(rows)
    return out


def reference_rows() -> dict:
    return {"flight_nr": [(1, "XJ", dt.date(2024, 1, 1), True), (2, "XJ", dt.date(2024, 1, 1), True)],
            "meal_type": MEAL_TYPES, "prices": PRICES,
            "product_pages": [(1, json.dumps({"count": 4, "next": None, "results": CATALOGUE}))]}


def desired_lines() -> list[dict]:
    """The order lines the edge tables should produce, in pos order."""
    return [dict(flight="XJ 7231", product=318044, name="Sandwich", qty="14.00", price="12.25"),
            dict(flight="XJ 7231", product=318058, name="Crew meal", qty="6.00", price="7.50"),
            dict(flight="XJ 7268", product=318061, name="Vegan", qty="1.00", price="31.75"),
            dict(flight="XJ 7268", product=318066, name="Snack", qty="3.00", price="0.00")]


def order(ref: str, day: dt.date, order_id: int, lines: list[dict] | None, deleted=None, resource=True,
          delivery: dt.date | None = None) -> dict:
    doc = {"id": order_id, "ref": ref, "delivery_date": (delivery or day).isoformat(), "lines": lines,
           "calendar_event_resources": ([{"id": order_id, "title": "t", "guests": 1,
                                          "start_datetime": "x", "end_datetime": "y", "calendar_id": 5,
                                          "calendar_resource_id": 55, "calendar_category_id": 21}]
                                        if resource else [])}
    if deleted is not None:
        doc["deleted"] = deleted
    return doc


def existing_lines(order_id: int, changes: dict | None = None) -> list[dict]:
    """Existing lines equal to the desired ones; ``changes`` maps pos to field overrides."""
    out = []
    for pos, line in enumerate(desired_lines(), start=1):
        item = {"id": order_id * 10 + pos, "product_id": line["product"],
                "qty": line["qty"], "line_text": f"{line['flight']} - {line['name']} (flogmatur)",
                "unit_sales_price": line["price"], "unit_cost_price": "0.00", "discount_per": None,
                "calendar_event_resource_items": []}
        item.update((changes or {}).get(pos, {}))
        out.append(item)
    return out


def page(page_no: int, ref: str, results: list[dict]) -> tuple:
    body = json.dumps({"count": len(results), "next": None, "previous": None, "results": results})
    return (page_no, ref, dt.datetime(2024, 10, 1), body)
