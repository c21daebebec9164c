"""Reconcile desired order lines with the orders the order service already holds.

Landed order pages are searched for each day's order reference; the first exact
match (lowest page, then position) is the existing order, even when it is deleted.
Each desired line is matched to the first existing line of the same product whose
text starts with the flight number, ignoring case, and the differences decide
whether the day needs a create, a patch or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.functions.columns import parse_number_text, size_or_zero


def first_orders_by_ref(results: DataFrame) -> DataFrame:
    """Per ref: the first order element of ``results`` (see ``order_results``), by (page_no, result_pos)."""
    results = results.where(F.col("order.ref").isNotNull())
    return (results.groupBy(F.col("order.ref").alias("ref"))
            .agg(F.min(F.struct("page_no", "result_pos", "order")).alias("first"))
            .select("ref", F.col("first.order").alias("order")))


def existing_order_lookup(keys: DataFrame, results: DataFrame) -> DataFrame:
    """One row per order key with the existing order's id, state and calendar resource.

    ``results`` holds the order elements of the landed pages (``order_results``).
    The result also carries the order's ``lines`` array for the line stage.
    """
    firsts = first_orders_by_ref(results)
    found = keys.join(firsts, keys["order_ref"] == firsts["ref"], "left")
    order = F.col("order")
    deleted = F.when(order.isNotNull(), F.coalesce(order["deleted"], F.lit(False)))
    delivery = order["delivery_date"]
    return found.select(
        "service_date", "order_ref",
        order["id"].alias("order_id"),
        deleted.alias("deleted"),
        (order.isNotNull() & ~F.coalesce(order["deleted"], F.lit(False))).alias("active"),
        F.when(delivery.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_date(delivery, "yyyy-MM-dd")).alias("delivery_date"),
        F.try_element_at(order["calendar_event_resources"], F.lit(1))["id"].alias("calendar_resource_id"),
        size_or_zero(order["lines"]).cast("int").alias("line_count"),
        order["lines"].alias("lines"))


LOOKUP_COLUMNS = ["service_date", "order_ref", "order_id", "deleted", "active", "delivery_date",
                  "calendar_resource_id", "line_count"]


def existing_order_lines(lookup: DataFrame) -> DataFrame:
    """The lines of each active existing order, numbers sent as text parsed."""
    exploded = lookup.where(F.col("active")).select(
        "service_date", "order_ref", F.posexplode("lines").alias("pos", "line"))
    line = F.col("line")
    return exploded.select(
        "service_date", "order_ref", (F.col("pos") + 1).cast("int").alias("line_pos"),
        line["id"].alias("line_id"), line["product_id"].alias("product_id"),
        line["qty"].alias("qty_text"), parse_number_text(line["qty"]).alias("qty"),
        line["line_text"].alias("line_text"),
        parse_number_text(line["unit_sales_price"]).alias("unit_sales_price"),
        parse_number_text(line["unit_cost_price"]).alias("unit_cost_price"),
        line["discount_per"].alias("discount_per"),
        line["unit_sales_price"].alias("unit_sales_price_text"),
        line["unit_cost_price"].alias("unit_cost_price_text"))


EXISTING_LINE_COLUMNS = ["service_date", "order_ref", "line_pos", "line_id", "product_id", "qty_text",
                         "qty", "line_text", "unit_sales_price", "unit_cost_price", "discount_per"]


def line_matches(desired: DataFrame, existing: DataFrame) -> DataFrame:
    """Per desired line (service_date, pos): its first matching existing line.

    The prefix test becomes an equi-join: every existing line is keyed by its text's
    prefixes of each flight-number length that occurs among the desired lines of the
    same day and product, so only true matches are ever paired.
    """
    want = desired.select("service_date", "pos", "product_id",
                          F.length("flight_no").alias("plen"), F.upper("flight_no").alias("prefix"))
    lengths = want.groupBy("service_date", "product_id").agg(F.collect_set("plen").alias("plens"))
    keyed = (existing.where(F.col("line_text").isNotNull())
             .join(lengths, ["service_date", "product_id"])
             .select("*", F.explode("plens").alias("plen"))
             .where(F.length("line_text") >= F.col("plen"))
             .withColumn("prefix", F.upper(F.col("line_text").substr(F.lit(1), F.col("plen")))))
    pairs = want.join(keyed, ["service_date", "product_id", "plen", "prefix"])
    match = F.min(F.struct("line_pos", "line_id", "qty", "unit_sales_price", "unit_cost_price",
                           "discount_per")).alias("m")
    return pairs.groupBy("service_date", "pos").agg(match).select(
        "service_date", "pos",
        F.col("m.line_pos").alias("matched_line_pos"), F.col("m.line_id").alias("line_id"),
        F.col("m.qty").alias("match_qty"), F.col("m.unit_sales_price").alias("match_sales"),
        F.col("m.unit_cost_price").alias("match_cost"), F.col("m.discount_per").alias("match_discount"))


def line_changes(desired: DataFrame, lookup: DataFrame, existing: DataFrame) -> DataFrame:
    """Desired lines of days with an active order, with carried values and change flags."""
    active = lookup.where(F.col("active")).select("service_date", "calendar_resource_id")
    lines = desired.drop("line_id", "calendar_resource_id").join(active, "service_date")
    matched = lines.join(line_matches(lines, existing), ["service_date", "pos"], "left")
    found = F.col("matched_line_pos").isNotNull()
    return matched.select(
        "service_date", "pos", "order_ref", "flight_no", "product_id", "qty", "line_id",
        "matched_line_pos",
        F.coalesce("match_sales", "unit_sales_price").alias("unit_sales_price"),
        F.coalesce("match_cost", "unit_cost_price").alias("unit_cost_price"),
        F.col("match_discount").alias("discount_per"),
        (~found).alias("is_new"),
        F.coalesce(found & F.col("match_qty").isNotNull() & (F.col("match_qty") != F.col("qty")),
                   F.lit(False)).alias("qty_changed"),
        F.coalesce(found & F.col("requires_calendar") & F.col("calendar_resource_id").isNull(),
                   F.lit(False)).alias("lacks_calendar"),
        "line_text", "calendar_text", "requires_calendar", "calendar_resource_id",
        F.col("unit_sales_price").alias("list_price"), "match_sales")


LINE_CHANGE_COLUMNS = ["service_date", "pos", "order_ref", "flight_no", "product_id", "qty", "line_id",
                       "matched_line_pos", "unit_sales_price", "unit_cost_price", "discount_per",
                       "is_new", "qty_changed", "lacks_calendar"]


def order_actions(desired: DataFrame, lookup: DataFrame, changes: DataFrame) -> DataFrame:
    """Per day with desired lines: 'create', 'patch' or 'noop', with line counts."""
    per_day = desired.groupBy("service_date", "order_ref", "order_date").agg(
        F.count(F.lit(1)).alias("n_lines"))
    flags = changes.groupBy("service_date").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("n_new"),
        F.count(F.when(F.col("qty_changed"), 1)).alias("n_qty_changed"),
        F.count(F.when(F.col("lacks_calendar"), 1)).alias("n_lacks_calendar"))
    joined = (per_day.join(lookup.select("service_date", "order_id", "active"), "service_date", "left")
              .join(flags, "service_date", "left"))
    active = F.coalesce(F.col("active"), F.lit(False))
    counts = {c: F.when(active, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
              for c in ("n_new", "n_qty_changed", "n_lacks_calendar")}
    changed = (counts["n_new"] + counts["n_qty_changed"] + counts["n_lacks_calendar"]) > 0
    action = F.when(~active, F.lit("create")).when(changed, F.lit("patch")).otherwise(F.lit("noop"))
    return joined.select("service_date", "order_ref", "order_date", action.alias("action"), "order_id",
                         "n_lines", *[v.alias(k) for k, v in counts.items()])
