"""Reports on validated demand: manifests, totals and mixes per service day."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.functions.columns import category_rank_desc
from galley.plans.demand_jobs import all_days_demand, day_totals
from galley.plans.order_jobs import order_cycle
from galley.session import job_dir
from galley.sinks import write_audit


def manifest(demand: DataFrame, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (service_date, flight_no): the flight's demand rows in order, and their total.

    A flight number's list holds at most one row per delivery code and category of
    the day, so it stays small however many bookings feed it.
    """
    row = F.struct(F.col("departure_date"), category_rank_desc(F.col("category"), config).alias("rank"),
                   "meal_name", "delivery_code", "category", "quantity")
    grouped = demand.groupBy("service_date", "flight_no").agg(
        F.array_sort(F.collect_list(row)).alias("rows"), F.sum("quantity").alias("total_meals"))
    meals = F.transform("rows", lambda r: F.struct(
        r["departure_date"].alias("departure_date"), r["category"].alias("category"),
        r["meal_name"].alias("meal_name"), r["delivery_code"].alias("delivery_code"),
        r["quantity"].alias("quantity")))
    return grouped.select("service_date", "flight_no", meals.alias("meals"), "total_meals")


def kitchen_manifest(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every demand row listed per service day and flight number, with the flight's meal total."""
    return manifest(all_days_demand(spark, tables_dir, config), config).orderBy("service_date", "flight_no")


def daily_meal_totals(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Meals, demand rows and distinct flight numbers per service day, before product matching."""
    return day_totals(all_days_demand(spark, tables_dir, config))


def category_mix_by_day(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Meals and rows per service day and category, with the category's share of the day."""
    demand = all_days_demand(spark, tables_dir, config)
    per_cat = demand.groupBy("service_date", "category").agg(
        F.sum("quantity").alias("meals"), F.count(F.lit(1)).alias("demand_rows"))
    day = per_cat.groupBy("service_date").agg(F.sum("meals").alias("day_meals"))
    return per_cat.join(day, "service_date").select(
        "service_date", "category", "meals", "demand_rows",
        (F.col("meals") / F.col("day_meals")).cast("double").alias("share"))


def meal_type_demand_by_day(spark: SparkSession, tables_dir: str,
                            config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Meals per service day and delivery code, with the number of flights and the meal names."""
    demand = all_days_demand(spark, tables_dir, config)
    return demand.groupBy("service_date", "delivery_code").agg(
        F.sum("quantity").alias("meals"), F.countDistinct("flight_no").alias("flights"),
        F.array_sort(F.collect_set("meal_name")).alias("meal_names"))


def top_flights_by_meals(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG,
                         top: int = 10) -> DataFrame:
    """The ``top`` flight numbers by meals on each service day, ties by flight number."""
    totals = all_days_demand(spark, tables_dir, config).groupBy("service_date", "flight_no").agg(
        F.sum("quantity").alias("total_meals"))
    rank = F.row_number().over(Window.partitionBy("service_date").orderBy(F.desc("total_meals"), "flight_no"))
    return (totals.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("service_date", "rank", "flight_no", "total_meals"))


def weekday_demand_profile(spark: SparkSession, tables_dir: str,
                           config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Average and largest day total of meals per weekday (1 = Monday) and delivery code."""
    daily = all_days_demand(spark, tables_dir, config).groupBy("service_date", "delivery_code").agg(
        F.sum("quantity").alias("meals"))
    weekday = ((F.dayofweek("service_date") + 5) % 7 + 1).cast("int")
    return daily.groupBy(weekday.alias("weekday"), "delivery_code").agg(
        F.count(F.lit(1)).alias("days"), F.avg("meals").cast("double").alias("avg_meals"),
        F.max("meals").alias("max_meals"))


QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def quantiles_from_histogram(values: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: n and, for each quantile q, the smallest value with at least q*n values
    not above it (the nearest-rank quantile).

    The values are first reduced to a histogram (key, value, count), so the work per
    key grows with the number of distinct values, not with the number of rows.
    """
    hist = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    by_value = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(key, value, F.sum("c").over(by_value).alias("cum"),
                      F.sum("c").over(Window.partitionBy(key)).alias("n"))
    picks = [F.min(F.when(F.col("cum") >= F.lit(q) * F.col("n"), F.col(value))).alias(name)
             for name, q in QUANTILES]
    return cum.groupBy(key).agg(F.max("n").alias("n"), *picks)


def approx_meals_per_flight_quantiles(spark: SparkSession, tables_dir: str,
                                      config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median, 90th and 99th percentile of meals per flight number for each service day.

    Each value is the nearest-rank quantile of the day's flight totals
    (``quantiles_from_histogram``), so its rank range holds the quantile's rank.
    """
    totals = all_days_demand(spark, tables_dir, config).groupBy("service_date", "flight_no").agg(
        F.sum("quantity").alias("total_meals"))
    return quantiles_from_histogram(totals, "service_date", "total_meals").select(
        "service_date", "n", *[F.col(name).cast("bigint").alias(name) for name, _ in QUANTILES])


def departure_date_shift(spark: SparkSession, tables_dir: str,
                         config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Demand whose departure falls on another calendar day than the service day."""
    demand = all_days_demand(spark, tables_dir, config)
    return (demand.where(F.col("departure_date") != F.col("service_date"))
            .groupBy("service_date", "departure_date")
            .agg(F.count(F.lit(1)).alias("demand_rows"), F.sum("quantity").alias("meals")))


def skipped_rows_audit(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted and skipped rows per service day, stage and reason.

    Each run adds its rows to the lasting audit table under its own run id.
    """
    cycle = order_cycle(spark, tables_dir, config)
    desired = cycle.desired
    demand = (desired.demand.select("service_date", F.lit("accepted").alias("reason"))
              .unionByName(desired.rejects.select("service_date", "reason")))
    pricing = (desired.lines.select("service_date", F.lit("accepted").alias("reason"))
               .unionByName(desired.unmatched.select("service_date", F.lit("no_product").alias("reason"))))
    flags = cycle.changes.select(
        "service_date",
        F.explode(F.filter(F.array(
            F.when(F.col("is_new"), F.lit("new")),
            F.when(F.col("qty_changed"), F.lit("qty_changed")),
            F.when(F.col("lacks_calendar"), F.lit("lacks_calendar")),
            F.when(~(F.col("is_new") | F.col("qty_changed") | F.col("lacks_calendar")), F.lit("unchanged"))),
            lambda x: x.isNotNull())).alias("reason"))
    audit = (demand.withColumn("stage", F.lit("demand"))
             .unionByName(pricing.withColumn("stage", F.lit("pricing")))
             .unionByName(flags.withColumn("stage", F.lit("reconcile")))
             .groupBy("service_date", "stage", "reason").agg(F.count(F.lit(1)).alias("rows")))
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = write_audit(audit, job_dir(spark, "skipped_rows_audit"), run_id)
    return spark.read.parquet(path).select("service_date", "stage", "reason", "rows")
