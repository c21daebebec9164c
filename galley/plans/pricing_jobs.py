"""Pricing jobs: demand rolled up, matched to catalogue products, priced and numbered."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.operators import demand as D
from galley.operators import pricing as P
from galley.session import new_run_dir
from galley.sinks import materialize, write_and_reload, write_audit
from galley.sources.tables import booking_tables, read_table


@dataclass
class DesiredOrders:
    """The pricing stage over the chosen days; each table is planned when it is first asked for."""

    spark: SparkSession
    tables_dir: str
    config: CateringConfig
    demand: DataFrame
    rejects: DataFrame

    @cached_property
    def rollup(self) -> DataFrame:
        return P.flight_product_rollup(self.demand, self.config)

    @cached_property
    def catalogue(self) -> DataFrame:
        return P.product_catalogue(read_table(self.spark, self.tables_dir, "product_pages"))

    @cached_property
    def keys(self) -> DataFrame:
        return P.order_keys(self.demand, self.config)

    def planned_lines(self) -> DataFrame:
        """The priced lines, for a job that reads them once."""
        prices = read_table(self.spark, self.tables_dir, "prices")
        return P.priced_order_lines(self.rollup, self.catalogue, prices, self.keys, self.config)

    @cached_property
    def lines(self) -> DataFrame:
        """The priced lines, stored once, since most jobs read them several times."""
        return materialize(self.planned_lines())

    @cached_property
    def unmatched(self) -> DataFrame:
        return P.match_products(self.rollup, self.catalogue)[1]


def desired_orders(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG,
                   demand: DataFrame | None = None, rejects: DataFrame | None = None) -> DesiredOrders:
    if demand is None:
        demand, rejects = D.split_checked(materialize(D.checked_demand(booking_tables(spark, tables_dir), config)))
    return DesiredOrders(spark, tables_dir, config, demand, rejects)


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue entries in catalogue order, each id's first entry flagged."""
    return P.product_catalogue(read_table(spark, tables_dir, "product_pages"))


def flight_product_rollup(spark: SparkSession, tables_dir: str,
                          config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Demand summed across categories per day, flight number and delivery code."""
    return desired_orders(spark, tables_dir, config).rollup


def order_keys(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each service day's order date and order reference."""
    return desired_orders(spark, tables_dir, config).keys


def priced_order_lines(spark: SparkSession, tables_dir: str,
                       config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The desired order lines of every day, written and returned read back."""
    lines = desired_orders(spark, tables_dir, config).planned_lines()
    return write_and_reload(spark, lines, f"{new_run_dir(spark, 'priced_order_lines')}/lines")


def unmatched_delivery_codes(spark: SparkSession, tables_dir: str,
                             config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rolled-up demand whose code matches no product; written to the audit folder."""
    unmatched = desired_orders(spark, tables_dir, config).unmatched.select(
        "service_date", "flight_no", "delivery_code", "quantity")
    run = new_run_dir(spark, "unmatched_delivery_codes")
    write_audit(unmatched, f"{run}/audit", 0)
    return spark.read.parquet(f"{run}/audit/run_id=0").select(*unmatched.columns)


def unpriced_order_lines(spark: SparkSession, tables_dir: str,
                         config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Order lines whose product has no list price, so they are ordered at zero."""
    lines = desired_orders(spark, tables_dir, config).lines
    prices = read_table(spark, tables_dir, "prices").select("product_id")
    return lines.join(prices, "product_id", "left_anti").select(
        "service_date", "pos", "flight_no", "product_id", "qty")


def order_value_by_day(spark: SparkSession, tables_dir: str,
                       config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines, meals and list-price value of each day's desired order, exact decimals."""
    return order_values(desired_orders(spark, tables_dir, config).lines)


def order_quantity_outliers(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG,
                            factor: int = 10) -> DataFrame:
    """Order lines of more than ``factor`` times the usual quantity of their product, to look at before they are sent.

    The usual quantity is the exact median over the product's lines on all days.  It is found
    from counts per quantity, so a product on every order does not gather its lines in one task.
    """
    lines = desired_orders(spark, tables_dir, config).lines
    usual = lines.groupBy("product_id").agg(F.median("qty").cast("decimal(18,4)").alias("usual_qty"))
    return lines.join(usual, "product_id").where(F.col("qty") > factor * F.col("usual_qty")).select(
        "service_date", "pos", "order_ref", "flight_no", "product_id", "qty", "usual_qty",
        (F.col("qty") * F.col("unit_sales_price")).cast("decimal(38,8)").alias("value"))


def order_values(lines: DataFrame) -> DataFrame:
    """Per service day: the number of ``lines``, their meals and their value."""
    return lines.groupBy("service_date", "order_ref").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("decimal(38,4)").alias("meals"),
        F.sum(F.col("qty") * F.col("unit_sales_price")).cast("decimal(38,8)").alias("value"))


def flight_list(lines: DataFrame) -> DataFrame:
    """Per day, distinct flight numbers in first-seen ``pos`` order, joined with ', '."""
    firsts = lines.groupBy("service_date", "order_ref", "flight_no").agg(F.min("pos").alias("pos"))
    listed = firsts.groupBy("service_date", "order_ref").agg(
        F.array_sort(F.collect_list(F.struct("pos", "flight_no"))).alias("seen"))
    return listed.select(
        "service_date", "order_ref",
        F.array_join(F.transform("seen", lambda x: x["flight_no"]), ", ").alias("flights"),
        F.size("seen").cast("int").alias("n_flights"))


def order_flight_list(spark: SparkSession, tables_dir: str,
                      config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The distinct flight numbers of each day's order, as the patch title lists them."""
    return flight_list(desired_orders(spark, tables_dir, config).lines)


def crew_calendar_needs(spark: SparkSession, tables_dir: str,
                        config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether each day's order needs a crew calendar resource, with its crew lines and meals."""
    lines = desired_orders(spark, tables_dir, config).lines
    crew = F.col("requires_calendar")
    return lines.groupBy("service_date").agg(
        F.bool_or(crew).alias("needs_calendar"),
        F.count(F.when(crew, F.lit(1))).alias("crew_lines"),
        F.coalesce(F.sum(F.when(crew, F.col("qty"))), F.lit(0)).cast("decimal(38,4)").alias("crew_meals"))


def catalogue_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids listed more than once; only the first entry is used for matching."""
    catalogue = product_catalogue(spark, tables_dir).where(F.col("product_id").isNotNull())
    entries = F.array_sort(F.collect_list(F.struct("page_no", "item_pos", "name")))
    grouped = catalogue.groupBy("product_id").agg(F.count(F.lit(1)).alias("occurrences"), entries.alias("e"))
    return grouped.where(F.col("occurrences") >= 2).select(
        "product_id", "occurrences",
        F.col("e")[0]["page_no"].alias("first_page_no"),
        F.col("e")[0]["item_pos"].alias("first_item_pos"),
        F.col("e")[0]["name"].alias("first_name"),
        F.transform(F.slice("e", 2, F.size("e")), lambda x: x["name"]).alias("other_names"))


def product_demand_by_week(spark: SparkSession, tables_dir: str,
                           config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ordered quantity, lines and list value per product and ISO week ('YYYY-Www')."""
    lines = desired_orders(spark, tables_dir, config).lines
    iso_year = F.year(F.date_add("service_date", 3 - ((F.dayofweek("service_date") + 5) % 7)))
    iso_week = F.concat(iso_year.cast("string"), F.lit("-W"),
                        F.lpad(F.weekofyear("service_date").cast("string"), 2, "0"))
    return lines.groupBy(iso_week.alias("iso_week"), "product_id").agg(
        F.sum("qty").cast("decimal(38,4)").alias("qty"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("qty") * F.col("unit_sales_price")).cast("decimal(38,8)").alias("value"))
