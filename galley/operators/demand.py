"""Bookings to meal demand.

The chain is: latest booking per flight -> enriched booking lines -> one row per
(service day, flight number, delivery code, category) -> category demand ->
validated demand plus rejects.  ``service_date`` (the date of ``flight_date``)
leads every key so that one plan serves any number of days; pass ``days`` (a
DataFrame with a ``service_date`` column) or a ``date_range`` to restrict it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.functions.columns import category, is_blank
from galley.operators.common import desc_nulls_last, first_per_group
from galley.sources.tables import BookingTables

ENRICHED_COLUMNS = ["service_date", "flight_id", "flight_no", "departure_date", "meal_booking_id",
                    "meal_type_id", "meal_name", "delivery_code", "order_type", "category",
                    "quantity", "number_of_extra"]
DEMAND_COLUMNS = ["service_date", "flight_no", "departure_date", "category", "meal_name",
                  "delivery_code", "quantity"]
DEDUP_KEYS = ["service_date", "flight_no", "delivery_code", "category"]


def latest_bookings(meal_booking: DataFrame) -> DataFrame:
    """Per flight_id: the highest meal_booking_id, its booked_at and the number of versions."""
    return (meal_booking.groupBy("flight_id")
            .agg(F.max("meal_booking_id").alias("meal_booking_id"),
                 F.max_by("booked_at", "meal_booking_id").alias("booked_at"),
                 F.count(F.lit(1)).alias("versions")))


def dated_flights(tables: BookingTables, days: DataFrame | None = None,
                  date_range: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Flights with a date and a known flight number, joined to their departure.

    ``date_range`` is a half-open ``[start, end)`` range of service dates, applied to
    the raw timestamp so that it reaches the Parquet scan.
    """
    flight = tables.flight.where(F.col("flight_date").isNotNull())
    if date_range is not None:
        start, end = date_range
        flight = flight.where((F.col("flight_date") >= F.lit(dt.datetime.combine(start, dt.time())))
                              & (F.col("flight_date") < F.lit(dt.datetime.combine(end, dt.time()))))
    flight = flight.withColumn("service_date", F.to_date("flight_date"))
    if days is not None:
        flight = flight.join(days.select("service_date").distinct(), "service_date", "left_semi")
    flight = flight.join(tables.flight_nr.select("flight_nr_id"), "flight_nr_id", "left_semi")
    departure = tables.departure.select(
        "departure_id", "flight_no", F.to_date("std").alias("departure_date"))
    return flight.join(departure, "departure_id").select(
        "flight_id", "service_date", "flight_no", "departure_date")


def booked_flights(tables: BookingTables, days: DataFrame | None = None,
                   date_range: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The dated flights with the id of their latest booking and their ``extras`` (null when none)."""
    flights = dated_flights(tables, days, date_range)
    bookings = tables.meal_booking
    if days is not None or date_range is not None:
        # Only the chosen days' bookings are worth aggregating.
        bookings = bookings.join(flights.select("flight_id"), "flight_id", "left_semi")
    latest = latest_bookings(bookings).select("flight_id", "meal_booking_id")
    # A flight's few extras travel with its booking, so the lines are not shuffled again to find theirs.
    extras = tables.extra_order.groupBy("flight_id").agg(
        F.collect_list(F.struct("meal_type_id", "number_of_extra")).alias("extras"))
    return latest.join(flights, "flight_id").join(extras, "flight_id", "left")


def enriched_lines(tables: BookingTables, config: CateringConfig = DEFAULT_CONFIG,
                   days: DataFrame | None = None,
                   date_range: tuple[dt.date, dt.date] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Each latest-booking line joined to flight, flight number, departure, meal type and extras.

    Lines of superseded bookings and dangling references drop out; extras fan out,
    one row per matching extra_order row, or one row with 0 extras when none.
    ``carry`` names columns of the booking lines to keep as well.
    """
    # The small per-flight side is resolved first, so the largest table is shuffled once,
    # on meal_booking_id, against one row per flight.
    lines = tables.booking_line.select("meal_booking_id", "meal_type_id", "order_type", "quantity", *carry)
    # The hint spares the lines a sort: a task holds its share of the bookings in memory and streams the lines past them.
    booked = booked_flights(tables, days, date_range).hint("shuffle_hash")
    return enrich(lines.join(booked, "meal_booking_id"), tables.meal_type, config, carry)


def enrich(booked_lines: DataFrame, meal_types: DataFrame, config: CateringConfig = DEFAULT_CONFIG,
           carry: Sequence[str] = ()) -> DataFrame:
    """Lines that carry the columns of :func:`booked_flights`, joined to meal type and extras and labelled."""
    meal_type = meal_types.select("meal_type_id", F.col("name").alias("meal_name"),
                                  F.col("meal_delivery_code").alias("delivery_code"))
    joined = booked_lines.join(meal_type, "meal_type_id").select(
        "*", F.explode_outer(F.filter("extras", lambda e: e["meal_type_id"] == F.col("meal_type_id"))).alias("extra"))
    return joined.select(
        "service_date", "flight_id", "flight_no", "departure_date", "meal_booking_id",
        "meal_type_id", "meal_name", "delivery_code", "order_type",
        category(F.col("order_type"), config).alias("category"),
        "quantity", F.coalesce("extra.number_of_extra", F.lit(0)).alias("number_of_extra"), *carry)


def deduplicated_lines(enriched: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per (service_date, flight_no, delivery_code, category); the rest are dropped.

    The kept row is the first by order_type (nulls first), flight_id, meal_type_id,
    quantity descending (nulls last) and number_of_extra descending.  Of equal rows, the one
    with the smallest ``carry`` columns is kept.
    """
    order = [F.col("order_type"), F.col("flight_id"), F.col("meal_type_id"),
             *desc_nulls_last(F.col("quantity")), -F.col("number_of_extra").cast("long")]
    values = [c for c in ENRICHED_COLUMNS if c not in DEDUP_KEYS]
    # Picking sorts the rows of a task.  Parts of even size keep that small, also where lines were just joined and sorted.
    enriched = enriched.hint("rebalance", "flight_id", "meal_type_id")
    return first_per_group(enriched, DEDUP_KEYS, order, [*values, *carry]).select(*ENRICHED_COLUMNS, *carry)


def ordered_meals(config: CateringConfig = DEFAULT_CONFIG) -> Column:
    """The meals that an enriched row asks for: extras count for seat-sale rows only."""
    quantity = F.col("quantity").cast("bigint")
    return F.when(F.col("category") == config.seat_sale_category,
                  quantity + F.col("number_of_extra").cast("bigint")).otherwise(quantity)


def category_demand(deduplicated: DataFrame, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Meals per (service_date, flight_no, departure_date, category, meal_name, delivery_code).

    Extras count for seat-sale rows only; a group is kept if its raw quantity or its
    extras are positive.  The grouping keys contain the deduplication keys, so every
    group holds exactly one deduplicated row and the sums reduce to that row's values.
    """
    quantity = F.col("quantity").cast("bigint")
    extras = F.col("number_of_extra").cast("bigint")
    rows = deduplicated.select(
        "service_date", "flight_no", "departure_date", "category", "meal_name", "delivery_code",
        ordered_meals(config).alias("quantity"), quantity.alias("raw_quantity"), extras.alias("extras"))
    return rows.where(F.coalesce(F.col("raw_quantity") > 0, F.lit(False))
                      | F.coalesce(F.col("extras") > 0, F.lit(False)))


def first_failed_test(meals: Column) -> Column:
    """The first validation test that a demand row of so many ``meals`` fails, or null."""
    return (F.when(F.col("departure_date").isNull(), F.lit("null_date"))
            .when(meals.isNull(), F.lit("null_quantity"))
            .when(is_blank(F.col("delivery_code")), F.lit("blank_code"))
            .when(meals <= 0, F.lit("non_positive_quantity")))


def reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing validation test, or null for accepted rows."""
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in ("flight_no", "meal_name", "delivery_code")}
    return df.select(
        "service_date", text["flight_no"].alias("flight_no"), "departure_date", "category",
        text["meal_name"].alias("meal_name"), text["delivery_code"].alias("delivery_code"),
        "quantity").withColumn("reason", first_failed_test(F.col("quantity")))


def checked_demand(tables: BookingTables, config: CateringConfig = DEFAULT_CONFIG,
                   days: DataFrame | None = None,
                   date_range: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Category demand with null texts replaced and a ``reason`` for rejected rows."""
    return reject_reason(category_demand(
        deduplicated_lines(enriched_lines(tables, config, days, date_range)), config))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted demand rows and rejected rows of a checked demand table."""
    demand = checked.where(F.col("reason").isNull()).select(*DEMAND_COLUMNS)
    rejects = checked.where(F.col("reason").isNotNull())
    return demand, rejects


def demand_and_rejects(tables: BookingTables, config: CateringConfig = DEFAULT_CONFIG,
                       days: DataFrame | None = None,
                       date_range: tuple[dt.date, dt.date] | None = None) -> tuple[DataFrame, DataFrame]:
    """Validated demand and its rejects, both from one category-demand plan."""
    checked = checked_demand(tables, config, days, date_range)
    demand = checked.where(F.col("reason").isNull()).select(*DEMAND_COLUMNS)
    rejects = checked.where(F.col("reason").isNotNull())
    return demand, rejects


def horizon_range(as_of: dt.date, config: CateringConfig = DEFAULT_CONFIG) -> tuple[dt.date, dt.date]:
    """The half-open range of the one service day ``lead_days`` after ``as_of``."""
    day = as_of + dt.timedelta(days=config.lead_days)
    return day, day + dt.timedelta(days=1)
