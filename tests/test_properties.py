"""Properties: input order and partitioning do not matter, days are independent, totals add up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from galley.operators import demand as D
from galley.plans import pricing_jobs, report_jobs
from galley.sources.tables import booking_tables
from tests.compare import bag
from tests.conftest import data_root

TABLES = os.path.join(data_root(), "odd")


def test_partitioning_and_order_do_not_change_demand(spark):
    tables = booking_tables(spark, TABLES)
    shuffled = tables.replace(**{
        name: getattr(tables, name).orderBy(F.rand(7)).repartition(5)
        for name in ("flight", "meal_booking", "booking_line", "departure", "extra_order")})
    base, _ = D.demand_and_rejects(tables)
    again, _ = D.demand_and_rejects(shuffled)
    assert bag(base.collect()) == bag(again.collect())


def test_all_days_equal_union_of_single_days(spark):
    tables = booking_tables(spark, TABLES)
    all_days, _ = D.demand_and_rejects(tables)
    days = [dt.date(2024, 10, 1) + dt.timedelta(days=i) for i in range(0, 92, 13)]
    for day in days:
        single, _ = D.demand_and_rejects(tables, date_range=(day, day + dt.timedelta(days=1)))
        assert bag(single.collect()) == bag(all_days.where(F.col("service_date") == day).collect())


def test_day_meals_equal_ordered_plus_unmatched(spark):
    desired = pricing_jobs.desired_orders(spark, TABLES)
    ordered = desired.lines.groupBy("service_date").agg(F.sum("qty").cast("bigint").alias("o"))
    unmatched = desired.unmatched.groupBy("service_date").agg(F.sum("quantity").alias("u"))
    totals = report_jobs.day_totals(desired.demand)
    joined = (totals.join(ordered, "service_date", "left").join(unmatched, "service_date", "left")
              .where(F.col("meals") != F.coalesce("o", F.lit(0)) + F.coalesce("u", F.lit(0))))
    assert joined.count() == 0


def test_demand_plus_rejects_equal_category_demand(spark):
    tables = booking_tables(spark, TABLES)
    checked = D.checked_demand(tables)
    cat = D.category_demand(D.deduplicated_lines(D.enriched_lines(tables)))
    assert checked.count() == cat.count()
