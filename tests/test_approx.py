"""Approximate jobs stay within their stated error bounds of the exact answer."""

import math
import os

from pyspark.sql import functions as F

from galley.plans import audit_jobs, report_jobs
from galley.plans.sql import reference_sql
from tests.compare import duck_rows
from tests.conftest import data_root


def test_distinct_flights_within_five_percent(spark):
    tables = os.path.join(data_root(), "sf0.01")
    _, exact = duck_rows(tables, reference_sql("approx_distinct_flights_per_meal_type"))
    exact = {r[0]: (r[1], r[2]) for r in exact}
    got = {r.meal_type_id: (r.flights, r.lines)
           for r in audit_jobs.approx_distinct_flights_per_meal_type(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for key, (flights, lines) in got.items():
        true_flights, true_lines = exact[key]
        assert lines == true_lines
        if true_flights <= 100:
            assert flights == true_flights
        assert abs(flights - true_flights) <= 0.05 * true_flights


def test_quantiles_meet_rank_bound(spark):
    tables = os.path.join(data_root(), "sf0.01")
    result = {r.service_date: r for r in report_jobs.approx_meals_per_flight_quantiles(spark, tables).collect()}
    totals = (report_jobs.kitchen_manifest(spark, tables).groupBy("service_date")
              .agg(F.collect_list("total_meals").alias("v")).collect())
    assert len(result) == len(totals)
    for row in totals:
        values = sorted(row.v)
        n = len(values)
        got = result[row.service_date]
        assert got.n == n
        for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            # With ties a value spans the ranks (below, not_above]; that range must meet the bound.
            below = sum(1 for v in values if v < value)
            not_above = sum(1 for v in values if v <= value)
            low, high = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            assert value in values and below + 1 <= high and not_above >= low, (q, below, not_above, n)
