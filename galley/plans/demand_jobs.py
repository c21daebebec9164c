"""Demand jobs: from the seven booking tables to validated meal demand and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.operators import demand as D
from galley.session import new_run_dir
from galley.sinks import materialize, write_and_reload, write_audit
from galley.sources.tables import booking_tables, read_table


def _as_date(value: dt.date | str | None, config: CateringConfig) -> dt.date:
    if value is None:
        return config.as_of
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def day_totals(demand: DataFrame) -> DataFrame:
    """Per service day: meals, demand rows and distinct flight numbers."""
    return demand.groupBy("service_date").agg(
        F.sum("quantity").alias("meals"), F.count(F.lit(1)).alias("demand_rows"),
        F.countDistinct("flight_no").alias("flights"))


def meal_demand(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Meal demand of the flights ``lead_days`` after ``as_of``, as one cycle computes it.

    The horizon filter is a half-open range on the raw flight timestamp and reaches
    the scan.  Rejected rows (with their reason) and the day's meal total are written
    to the run's audit folder; the demand is written and returned read back.
    """
    tables = booking_tables(spark, tables_dir)
    horizon = D.horizon_range(_as_date(as_of, config), config)
    demand, rejects = D.split_checked(materialize(D.checked_demand(tables, config, date_range=horizon)))
    run = new_run_dir(spark, "meal_demand")
    result = write_and_reload(spark, demand, f"{run}/demand")
    write_audit(rejects, f"{run}/rejects", 0)
    write_audit(day_totals(result), f"{run}/day_totals", 0)
    return result


def meal_demand_all_days(spark: SparkSession, tables_dir: str,
                         config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Validated meal demand for every service day; rejects are written beside it."""
    tables = booking_tables(spark, tables_dir)
    demand, rejects = D.split_checked(materialize(D.checked_demand(tables, config)))
    run = new_run_dir(spark, "meal_demand_all_days")
    result = write_and_reload(spark, demand, f"{run}/demand")
    write_audit(rejects, f"{run}/rejects", 0)
    return result


def demand_rejects(spark: SparkSession, tables_dir: str,
                   config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Category-demand rows the job refuses, each with the first failing test as reason."""
    _, rejects = D.demand_and_rejects(booking_tables(spark, tables_dir), config)
    run = new_run_dir(spark, "demand_rejects")
    return write_and_reload(spark, rejects, f"{run}/rejects")


def latest_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's latest booking version (highest id) and its number of versions."""
    return D.latest_bookings(read_table(spark, tables_dir, "meal_booking"))


def booking_lines_enriched(spark: SparkSession, tables_dir: str,
                           config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest-booking lines joined to flight, flight number, departure, meal type and extras."""
    return D.enriched_lines(booking_tables(spark, tables_dir), config)


def booking_lines_deduplicated(spark: SparkSession, tables_dir: str,
                               config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One enriched row per (service day, flight number, delivery code, category)."""
    return D.deduplicated_lines(D.enriched_lines(booking_tables(spark, tables_dir), config))


def category_demand(spark: SparkSession, tables_dir: str,
                    config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Meals per flight number, date, category and meal, extras added to seat sales only."""
    tables = booking_tables(spark, tables_dir)
    return D.category_demand(D.deduplicated_lines(D.enriched_lines(tables, config)), config)


def all_days_demand(spark: SparkSession, tables_dir: str,
                    config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Validated demand of all days, lazily (no writes), for reports built on it."""
    demand, _ = D.demand_and_rejects(booking_tables(spark, tables_dir), config)
    return demand
