"""Forecast of each flight's final meals from what is booked at the ordering horizon.

The one-day cycle orders a service day ``lead_days`` ahead, but bookings keep
changing until departure.  For every flight and delivery code this job takes the
latest booking version known when the horizon day began and scales its meals by
the code's observed growth from horizon to final booking on all earlier service
days (an expanding, time-ordered window, so no day learns from its own outcome).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.sources.tables import read_table


def meals_per_booking(booking_line: DataFrame, meal_type: DataFrame) -> DataFrame:
    """Booked meals per booking version and delivery code."""
    codes = meal_type.select("meal_type_id", F.col("meal_delivery_code").alias("delivery_code"))
    return (booking_line.join(codes, "meal_type_id")
            .groupBy("meal_booking_id", "delivery_code")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("meals")))


def horizon_and_final(meal_booking: DataFrame, flight: DataFrame, per_booking: DataFrame,
                      config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (flight, code): meals of the version known at the horizon and of the final version."""
    flights = flight.where(F.col("flight_date").isNotNull()).select(
        "flight_id", F.to_date("flight_date").alias("service_date"))
    bookings = meal_booking.select("meal_booking_id", "flight_id", "booked_at").join(flights, "flight_id")
    horizon_start = F.date_sub("service_date", config.lead_days).cast("timestamp_ntz")
    versions = bookings.groupBy("flight_id", "service_date").agg(
        F.max("meal_booking_id").alias("final_id"),
        F.max(F.when(F.col("booked_at") < horizon_start, F.col("meal_booking_id"))).alias("horizon_id"))
    final = versions.join(per_booking.withColumnRenamed("meal_booking_id", "final_id"), "final_id").select(
        "flight_id", "service_date", "delivery_code", F.col("meals").alias("final_meals"))
    known = versions.join(per_booking.withColumnRenamed("meal_booking_id", "horizon_id"), "horizon_id").select(
        "flight_id", "service_date", "delivery_code", F.col("meals").alias("horizon_meals"))
    f, k = final.alias("f"), known.alias("k")
    # A null delivery code is a code of its own, so it must join null-safely.
    same = ((F.col("f.flight_id") == F.col("k.flight_id")) & (F.col("f.service_date") == F.col("k.service_date"))
            & F.col("f.delivery_code").eqNullSafe(F.col("k.delivery_code")))
    return f.join(k, same, "full").select(
        *[F.coalesce(F.col(f"f.{c}"), F.col(f"k.{c}")).alias(c) for c in ("flight_id", "service_date", "delivery_code")],
        F.coalesce("horizon_meals", F.lit(0)).alias("horizon_meals"),
        F.coalesce("final_meals", F.lit(0)).alias("final_meals"))


def _join_by_code_and_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on (delivery_code, service_date), a null code matching a null code."""
    r = right.withColumnsRenamed({"delivery_code": "_code", "service_date": "_day"})
    same = F.col("delivery_code").eqNullSafe(F.col("_code")) & (F.col("service_date") == F.col("_day"))
    return left.join(r, same, "left").drop("_code", "_day")


def forecast(pairs: DataFrame, lead_days: int = DEFAULT_CONFIG.lead_days) -> DataFrame:
    """Forecast final meals per pair from its horizon meals and earlier days' outcomes.

    Two candidates: carry the horizon meals forward, or scale them by the code's
    final/horizon ratio over earlier service days (learned from pairs that had
    meals at the horizon).  Per code and day, the candidate with the smaller
    absolute error over all earlier days is used.  A day learns only from days whose
    final meals are known when it is forecast: those before ``lead_days`` days ahead of it.
    """
    earlier = (Window.partitionBy("delivery_code").orderBy(F.unix_date("service_date"))
               .rangeBetween(Window.unboundedPreceding, -lead_days - 1))
    daily = pairs.groupBy("delivery_code", "service_date").agg(
        F.sum(F.when(F.col("horizon_meals") > 0, F.col("horizon_meals"))).alias("day_horizon"),
        F.sum(F.when(F.col("horizon_meals") > 0, F.col("final_meals"))).alias("day_final"))
    ratios = daily.select(
        "delivery_code", "service_date",
        F.when(F.sum("day_horizon").over(earlier) > 0,
               F.sum("day_final").over(earlier) / F.sum("day_horizon").over(earlier))
        .otherwise(F.lit(1.0)).cast("double").alias("growth"))
    scored = _join_by_code_and_day(pairs, ratios).withColumn(
        "scaled", F.round(F.col("horizon_meals") * F.coalesce("growth", F.lit(1.0))).cast("bigint"))
    day_errors = scored.groupBy("delivery_code", "service_date").agg(
        F.sum(F.abs(F.col("scaled") - F.col("final_meals"))).alias("scaled_err"),
        F.sum(F.abs(F.col("horizon_meals") - F.col("final_meals"))).alias("carry_err"))
    choice = day_errors.select(
        "delivery_code", "service_date",
        (F.coalesce(F.sum("scaled_err").over(earlier), F.lit(0))
         < F.coalesce(F.sum("carry_err").over(earlier), F.lit(0))).alias("use_scaled"))
    predicted = F.when(F.col("use_scaled"), F.col("scaled")).otherwise(F.col("horizon_meals"))
    return (_join_by_code_and_day(scored, choice)
            .select("service_date", "flight_id", "delivery_code", "horizon_meals", "growth",
                    F.when(F.col("use_scaled"), F.lit("scaled")).otherwise(F.lit("carry")).alias("method"),
                    predicted.alias("predicted_meals"), "final_meals")
            .withColumn("error", F.col("predicted_meals") - F.col("final_meals")))


def final_meal_forecast(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Predicted and actual final meals per flight and delivery code, from the horizon booking."""
    # A replayed line is an exact copy with the same id, and counts once.
    per_booking = meals_per_booking(read_table(spark, tables_dir, "booking_line").dropDuplicates(["line_id"]),
                                    read_table(spark, tables_dir, "meal_type"))
    pairs = horizon_and_final(read_table(spark, tables_dir, "meal_booking"),
                              read_table(spark, tables_dir, "flight"), per_booking, config)
    return forecast(pairs, config.lead_days)
