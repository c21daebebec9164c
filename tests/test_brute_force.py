"""Jobs without reference SQL, checked against plain-Python versions on the same inputs."""

import json
import math
import os
from collections import defaultdict
from decimal import Decimal

import pandas as pd

from galley.plans.order_jobs import sent_lines
from galley.plans import order_jobs
from galley.plans.forecast_jobs import final_meal_forecast, forecast, horizon_and_final, meals_per_booking
from galley.sources.tables import read_table
from tests.compare import bag
from tests.conftest import data_root

TABLES = os.path.join(data_root(), "sf0.01")


def discount(value):
    return None if value is None else Decimal(str(value))


def texts(value):
    if isinstance(value, str):
        return [value]
    if isinstance(value, list):
        return [t for v in value for t in texts(v)]
    if isinstance(value, dict):
        return [t for v in value.values() for t in texts(v)]
    return []


def test_rejected_lines_by_hand(spark):
    cycle = order_jobs.order_cycle(spark, TABLES)
    sent = defaultdict(dict)
    for r in sent_lines(spark, TABLES, cycle).collect():
        sent[(r.service_date, r.method)][r.sent_pos] = (r.flight_no, r.product_id)
    days = defaultdict(list)
    for r in cycle.desired.keys.collect():
        days[r.order_ref].append(r.service_date)
    expected = []
    for r in read_table(spark, TABLES, "responses").collect():
        if r.status != 400:
            continue
        try:
            entries = json.loads(r.body)["errors"]["lines"]
        except (ValueError, KeyError, TypeError):
            continue
        for i, entry in enumerate(entries, start=1):
            for field, value in entry.items():
                for day in days.get(r.order_ref, [None]):
                    flight, product = sent[(day, r.method)].get(i, (None, None))
                    expected.append((r.response_id, r.order_ref, day, i, field, texts(value), flight, product))
    got = order_jobs.rejected_lines(spark, TABLES).collect()
    assert expected and bag(got) == bag(expected)


def test_outbox_view_round_trips_documents(spark):
    cycle = order_jobs.order_cycle(spark, TABLES)
    expected = []
    for kind, docs in (("create", cycle.creates()), ("patch", cycle.patches())):
        for r in docs.collect():
            doc = json.loads(r.document)
            for i, line in enumerate(doc["lines"], start=1):
                items = len(line.get("calendar_event_resource_items") or []) + \
                    len(line.get("calender_event_resource_items") or [])
                expected.append((kind, r.service_date, doc["ref"], i, line["pos" if kind == "create" else "id"],
                                 line["product_id"], line["line_text"], line["qty"], line["unit_sales_price"],
                                 line["unit_cost_price"], discount(line["discount_per"]), items))
    got = order_jobs.outbox_line_view(spark, TABLES).collect()
    assert bag(got) == bag(expected)


def test_forecast_step_by_hand(spark):
    per_booking = meals_per_booking(read_table(spark, TABLES, "booking_line"), read_table(spark, TABLES, "meal_type"))
    pairs = horizon_and_final(read_table(spark, TABLES, "meal_booking"), read_table(spark, TABLES, "flight"),
                              per_booking).toPandas()
    got = forecast(spark.createDataFrame(pairs)).toPandas()
    rows = []
    for code, group in pairs.groupby("delivery_code", dropna=False):
        days = sorted(group["service_date"].unique())
        outcomes = []
        for day in days:
            today = group[group["service_date"] == day]
            # Final meals are known only for days before the one on which the forecast is made.
            past = [o for o in outcomes if (day - o[0]).days > 4]
            past_h, past_f, past_scaled, past_carry = (sum(o[k] for o in past) for k in range(1, 5))
            growth = past_f / past_h if past_h > 0 else 1.0
            use_scaled = past_scaled < past_carry
            for r in today.itertuples():
                scaled = math.floor(r.horizon_meals * growth + 0.5)
                rows.append((day, r.flight_id, r.delivery_code, scaled if use_scaled else r.horizon_meals))
            known = today[today["horizon_meals"] > 0]
            outcomes.append((day, int(known["horizon_meals"].sum()), int(known["final_meals"].sum()),
                             int(sum(abs(math.floor(h * growth + 0.5) - f)
                                     for h, f in zip(today["horizon_meals"], today["final_meals"]))),
                             int((today["horizon_meals"] - today["final_meals"]).abs().sum())))
    expected = pd.DataFrame(rows, columns=["service_date", "flight_id", "delivery_code", "predicted_meals"])
    merged = got.merge(expected, on=["service_date", "flight_id", "delivery_code"], suffixes=("", "_hand"))
    assert len(merged) == len(got) == len(expected)
    assert (merged["predicted_meals"] == merged["predicted_meals_hand"]).all()
    assert final_meal_forecast(spark, TABLES).count() == len(got)
