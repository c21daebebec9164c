"""What was known when a service day was ordered: against what was finally booked, and cycle by cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.operators import demand as D
from galley.operators import pricing as P
from galley.operators.order_replay import lines_by_change, replay_orders
from galley.sources.tables import BookingTables, booking_tables, read_table


def known_when_ordered(tables: BookingTables, config: CateringConfig = DEFAULT_CONFIG) -> BookingTables:
    """The booking tables with only the rows that the last cycle ordering each service day could see.

    That cycle runs at the end of the day ``lead_days`` before the flight, so every row is
    judged by the date of its own flight.
    """
    until = F.date_sub(F.to_date("flight_date"), config.lead_days - 1).cast("timestamp_ntz")
    flights = tables.flight.where(F.col("flight_date").isNotNull()).select("flight_id", until.alias("_until"))
    bookings = tables.meal_booking.join(flights, "flight_id").where(F.col("booked_at") < F.col("_until"))
    # Each task holds its share of the bookings in memory, so the lines need no sort.
    lines = (tables.booking_line.join(bookings.select("meal_booking_id", "_until").hint("shuffle_hash"), "meal_booking_id")
             .where(F.col("changed_at") < F.col("_until")))
    extras = tables.extra_order.join(flights, "flight_id").where(F.col("created_at") < F.col("_until"))
    return tables.replace(meal_booking=bookings.drop("_until"), booking_line=lines.drop("_until"),
                          extra_order=extras.drop("_until"))


def horizon_demand_gap(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, flight number and delivery code: meals known when last ordered, final meals and their difference."""
    tables = booking_tables(spark, tables_dir)

    def meals(known: BookingTables, name: str) -> DataFrame:
        demand, _ = D.demand_and_rejects(known, config)
        return P.flight_product_rollup(demand, config).select(
            "service_date", "flight_no", "delivery_code", F.col("quantity").alias(name))

    both = meals(known_when_ordered(tables, config), "horizon_meals").unionByName(
        meals(tables, "final_meals"), allowMissingColumns=True)
    return (both.groupBy("service_date", "flight_no", "delivery_code")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("horizon_meals", "final_meals")])
            .withColumn("change", F.col("final_meals") - F.col("horizon_meals")))


def horizon_day_replay(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each cycle of every service day's ordering day would have sent, against the order that earlier cycles left.

    Shows when a day was first ordered, how often it was patched, and which meals no patch would order.
    """
    catalogue = P.product_catalogue(read_table(spark, tables_dir, "product_pages"))
    return replay_orders(lines_by_change(booking_tables(spark, tables_dir), catalogue, config), config)
