"""Demand to priced order lines: the desired state of each day's order.

Demand is rolled up across categories per (service day, flight number, delivery
code), matched to the first catalogue entry whose id, written as a plain integer,
equals the code, priced from the price list (0 when unlisted) and numbered per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.functions.columns import calendar_text, category_rank_desc, line_text, order_ref
from galley.operators.common import number_within
from galley.schemas import MONEY
from galley.sources.pages import product_entries

ORDER_LINE_COLUMNS = ["service_date", "order_date", "order_ref", "pos", "line_id", "flight_no",
                      "product_id", "qty", "line_text", "calendar_text", "unit_sales_price",
                      "unit_cost_price", "discount_per", "requires_calendar", "calendar_resource_id"]


def product_catalogue(product_pages: DataFrame) -> DataFrame:
    """Catalogue entries in catalogue order, flagging the first entry of each product id."""
    entries = product_entries(product_pages)
    firsts = (entries.where(F.col("product_id").isNotNull())
              .groupBy("product_id")
              .agg(F.min(F.struct("page_no", "item_pos")).alias("first")))
    return (entries.join(firsts, "product_id", "left")
            .select("page_no", "item_pos", "product_id", "name",
                    F.when(F.col("product_id").isNotNull(),
                           (F.col("first.page_no") == F.col("page_no"))
                           & (F.col("first.item_pos") == F.col("item_pos"))).alias("first_occurrence")))


def matchable_products(catalogue: DataFrame) -> DataFrame:
    """The first entry of each product id, keyed by the id written as text."""
    return catalogue.where(F.col("first_occurrence")).select(
        F.col("product_id").cast("string").alias("code"), "product_id", "name")


def flight_product_rollup(demand: DataFrame, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sum demand per (service_date, flight_no, delivery_code), keeping the first row's sort keys.

    One aggregation computes both: the sum, and the first row in demand order as
    the ``min`` of a struct led by the sort keys (category ranked descending).
    """
    first = F.min(F.struct(
        F.col("departure_date"), category_rank_desc(F.col("category"), config).alias("rank"),
        F.col("meal_name"), F.col("category"))).alias("first")
    return (demand.groupBy("service_date", "flight_no", "delivery_code")
            .agg(F.sum("quantity").alias("quantity"), first)
            .select("service_date", "flight_no", "delivery_code", "quantity",
                    F.col("first.departure_date").alias("first_departure_date"),
                    F.col("first.category").alias("first_category"),
                    F.col("first.meal_name").alias("first_meal_name")))


def order_keys(demand: DataFrame, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per service day: the order date (earliest departure date) and the order reference."""
    return (demand.groupBy("service_date").agg(F.min("departure_date").alias("order_date"))
            .select("service_date", "order_date", order_ref(F.col("order_date"), config).alias("order_ref")))


def match_products(rollup: DataFrame, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rollup into groups matched to a product and groups matching none."""
    products = matchable_products(catalogue)
    matched = rollup.join(products, rollup["delivery_code"] == products["code"]).drop("code")
    unmatched = rollup.join(products, rollup["delivery_code"] == products["code"], "left_anti")
    return matched, unmatched


def priced_order_lines(rollup: DataFrame, catalogue: DataFrame, prices: DataFrame, keys: DataFrame,
                       config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Numbered, priced order lines per day.

    ``pos`` numbers a day's matched groups from 1 in demand order of their first row,
    then by delivery code (unique within a day), with ``number_within`` so a large
    day is numbered across many tasks.
    """
    matched, _ = match_products(rollup, catalogue)
    matched = matched.where(F.col("quantity") > 0)
    price_list = prices.select("product_id", "unit_sales_price")
    order = [F.col("first_departure_date"), F.col("flight_no"),
             category_rank_desc(F.col("first_category"), config), F.col("first_meal_name"),
             F.col("delivery_code")]
    qty = F.col("quantity").cast(MONEY)
    lines = number_within(matched.join(price_list, "product_id", "left").join(keys, "service_date"),
                          "service_date", order, "pos")
    return lines.select(
        "service_date", "order_date", "order_ref", F.col("pos").cast("int").alias("pos"),
        F.lit(None).cast("bigint").alias("line_id"),
        "flight_no", "product_id", qty.alias("qty"),
        line_text(F.col("flight_no"), F.col("name"), config).alias("line_text"),
        calendar_text(F.col("flight_no"), F.col("name"), qty).alias("calendar_text"),
        F.coalesce(F.col("unit_sales_price"), F.lit(0)).cast(MONEY).alias("unit_sales_price"),
        F.lit(0).cast(MONEY).alias("unit_cost_price"),
        F.lit(None).cast(MONEY).alias("discount_per"),
        (F.col("delivery_code") == F.lit(config.crew_code)).alias("requires_calendar"),
        F.lit(None).cast("bigint").alias("calendar_resource_id"))
