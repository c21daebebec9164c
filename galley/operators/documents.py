"""Nested create and patch documents for the order service, and what comes back.

Documents are built as Spark structs holding ordered arrays of line structs and
rendered with ``to_json`` keeping null fields.  The flat line tables stay the main
output; nesting into one document per day is the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.functions.columns import iso_date, money_text, size_or_zero
from galley.operators.common import number_within
from galley.operators.reconcile import first_orders_by_ref
from galley.schemas import CALENDAR_ITEM, MONEY
from galley.sources.pages import error_entries, order_results

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _resource(config: CateringConfig, day: Column, title: Column, guests: int,
              resource_id: Column | None = None) -> Column:
    fields = [] if resource_id is None else [resource_id.alias("id")]
    fields += [title.alias("title"), F.lit(guests).alias("guests"),
               F.concat(day, F.lit(config.resource_start)).alias("start_datetime"),
               F.concat(day, F.lit(config.resource_end)).alias("end_datetime"),
               F.lit(config.calendar_id).alias("calendar_id"),
               F.lit(config.calendar_resource_id).alias("calendar_resource_id"),
               F.lit(config.calendar_category_id).alias("calendar_category_id")]
    return F.struct(*fields)


def create_documents(lines: DataFrame, actions: DataFrame,
                     config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One create document per day whose action is 'create': service_date, order_ref, document."""
    days = actions.where(F.col("action") == "create").select("service_date", "order_ref", "order_date")
    line = F.struct(
        "pos", "product_id", "line_text",
        money_text(F.col("qty")).alias("qty"),
        money_text(F.col("unit_sales_price")).alias("unit_sales_price"),
        money_text(F.col("unit_cost_price")).alias("unit_cost_price"),
        F.lit(None).cast(MONEY).alias("discount_per"),
        F.array().cast(f"array<{CALENDAR_ITEM}>").alias("calendar_event_resource_items"))
    per_day = (lines.join(days.select("service_date"), "service_date", "left_semi")
               .groupBy("service_date")
               .agg(F.array_sort(F.collect_list(line)).alias("lines"),
                    F.bool_or("requires_calendar").alias("needs_calendar")))
    day = iso_date(F.col("order_date"))
    resource = _resource(config, day, F.concat(F.lit(config.patch_title_prefix), day), config.create_guests)
    document = F.struct(
        F.lit(config.lead_customer_id).alias("lead_customer_id"),
        F.col("order_ref").alias("ref"),
        F.concat(F.lit(config.create_title_prefix), day).alias("title"),
        day.alias("date"), day.alias("delivery_date"),
        F.lit(config.language).alias("language"),
        F.col("lines"),
        F.when(F.col("needs_calendar"), F.array(resource)).otherwise(F.array())
         .alias("calendar_event_resources"))
    return days.join(per_day, "service_date").select(
        "service_date", "order_ref", F.to_json(document, JSON_OPTIONS).alias("document"))


def patch_documents(changes: DataFrame, actions: DataFrame, lookup: DataFrame, flights: DataFrame,
                    config: CateringConfig = DEFAULT_CONFIG, include_new_lines: bool = False) -> DataFrame:
    """One patch document per day whose action is 'patch', addressed by the order id.

    Only lines with an id (matched to an existing line) are sent; every sent line
    carries one calendar item pointing at the order's calendar resource, 0 when it
    has none.  ``flights`` is the day's flight list (service_date, flights).  With
    ``include_new_lines`` the new lines are sent too, without an id.
    """
    days = (actions.where(F.col("action") == "patch").select("service_date", "order_ref")
            .join(lookup.select("service_date", "order_id", "delivery_date", "calendar_resource_id"),
                  "service_date")
            .join(flights.select("service_date", "flights"), "service_date", "left")
            .withColumn("day", F.coalesce(iso_date(F.col("delivery_date")), F.lit("")))
            .withColumn("resource_id", F.coalesce(F.col("calendar_resource_id"), F.lit(0)).cast("bigint")))
    item = F.struct(
        F.col("calendar_text").alias("title"),
        F.concat("day", F.lit(config.item_start)).alias("start_datetime"),
        F.concat("day", F.lit(config.item_end)).alias("end_datetime"),
        F.col("resource_id").alias("calendar_event_resource_id"),
        F.lit(False).alias("hide"))
    line = F.struct(
        "pos", F.col("line_id").alias("id"), "product_id", "line_text",
        money_text(F.col("qty")).alias("qty"),
        money_text(F.col("unit_sales_price")).alias("unit_sales_price"),
        money_text(F.col("unit_cost_price")).alias("unit_cost_price"),
        "discount_per", F.array(item).alias("calender_event_resource_items"))
    sendable = changes if include_new_lines else changes.where(F.col("line_id").isNotNull())
    sent = (sendable
            .join(days.select("service_date", "day", "resource_id"), "service_date")
            .groupBy("service_date").agg(F.array_sort(F.collect_list(line)).alias("sorted")))
    lines = F.transform(F.coalesce(F.col("sorted"), F.array()), lambda x: x.dropFields("pos"))
    title = F.concat(F.lit(config.patch_title_prefix), F.col("day"))
    resource = _resource(config, F.col("day"),
                         F.concat(title, F.lit(config.flights_title_infix), F.coalesce("flights", F.lit(""))),
                         config.patch_guests, F.col("resource_id"))
    document = F.struct(
        F.lit(config.lead_customer_id).alias("lead_customer_id"),
        F.col("order_ref").alias("ref"), title.alias("title"),
        F.col("day").alias("date"), F.col("day").alias("delivery_date"),
        F.lit(config.language).alias("language"),
        F.lit(config.currency_code).alias("currency_code"),
        lines.alias("lines"),
        F.array(resource).alias("calendar_event_resources"))
    return days.join(sent, "service_date", "left").select(
        "service_date", "order_ref", F.to_json(document, JSON_OPTIONS).alias("document"), "order_id")


def created_id_backfill(lines: DataFrame, actions: DataFrame, readback_pages: DataFrame) -> DataFrame:
    """Copy line ids and the calendar resource id from read-back created orders onto desired lines.

    A desired line takes the id of the read-back line with equal product and exactly
    equal text, the latest in array order when several.
    """
    creates = actions.where(F.col("action") == "create").select("service_date", "order_ref")
    desired = lines.join(creates, ["service_date", "order_ref"], "left_semi")
    orders = first_orders_by_ref(order_results(readback_pages))
    order_of_day = creates.join(orders, creates["order_ref"] == orders["ref"], "left").select(
        "service_date", "order_ref", F.col("order").isNotNull().alias("found"),
        F.try_element_at(F.col("order.calendar_event_resources"), F.lit(1))["id"].alias("resource_id"),
        F.col("order.lines").alias("rb_lines"))
    rb = order_of_day.select("service_date", F.posexplode("rb_lines").alias("rb_pos", "rb"))
    ids = (rb.groupBy("service_date", F.col("rb.product_id").alias("product_id"),
                      F.col("rb.line_text").alias("line_text"))
           .agg(F.max(F.struct("rb_pos", F.col("rb.id").alias("id"))).alias("last")))
    joined = (desired.select("service_date", "pos", "product_id", "line_text")
              .join(ids, ["service_date", "product_id", "line_text"], "left")
              .join(order_of_day.select("service_date", "found", "resource_id"), "service_date", "left"))
    reason = (F.when(~F.col("found"), F.lit("not_found"))
              .when(F.col("resource_id").isNull(), F.lit("no_calendar_resource")))
    return joined.select("service_date", "pos", F.col("last.id").alias("line_id"),
                         F.col("resource_id").alias("calendar_resource_id"), reason.alias("reject_reason"))


def follow_up_lines(lines: DataFrame, actions: DataFrame, readback_pages: DataFrame) -> DataFrame:
    """The order lines that the patches after a create carry, with the ids that the service gave them."""
    ids = created_id_backfill(lines, actions, readback_pages).where(
        F.col("reject_reason").isNull() & F.col("line_id").isNotNull()).select("service_date", "pos", "line_id")
    return lines.drop("line_id").join(ids, ["service_date", "pos"])


def follow_up_patches(lines: DataFrame, actions: DataFrame, flights: DataFrame, readback_pages: DataFrame,
                      config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per create day: the patch that puts the created order's lines on the calendar, or why there is none.

    The read-back order gives the ids of the order, its calendar resource and its lines.
    Lines that the service did not store are left out.
    """
    creates = actions.where(F.col("action") == "create").select("service_date", "order_ref", "order_date")
    orders = first_orders_by_ref(order_results(readback_pages))
    order = F.col("order")
    resource_id = F.try_element_at(order["calendar_event_resources"], F.lit(1))["id"]
    lookup = creates.join(orders, creates["order_ref"] == orders["ref"], "left").select(
        "service_date", "order_ref", order["id"].alias("order_id"), F.col("order_date").alias("delivery_date"),
        resource_id.alias("calendar_resource_id"),
        F.when(order.isNull(), F.lit("not_found")).when(resource_id.isNull(), F.lit("no_calendar_resource"))
        .alias("reject_reason"))
    known = follow_up_lines(lines, actions, readback_pages)
    days = lookup.where(F.col("reject_reason").isNull()).select("service_date", "order_ref",
                                                                F.lit("patch").alias("action"))
    documents = patch_documents(known, days, lookup, flights, config).select("service_date", "document")
    counts = known.groupBy("service_date").agg(F.count(F.lit(1)).alias("n"))
    return (lookup.join(documents, "service_date", "left").join(counts, "service_date", "left")
            .select("service_date", "order_ref", "order_id", "reject_reason", "document",
                    F.when(F.col("reject_reason").isNull(), F.coalesce("n", F.lit(0))).cast("bigint").alias("n_lines")))


def sent_lines(lines: DataFrame, changes: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """The lines each request carried, by method: POST sends all desired lines in pos
    order, PATCH the matched ones, or after a create those of ``follow_up_lines``, in pos
    order.  Columns: service_date, method, sent_pos, flight_no, product_id."""
    columns = ["service_date", "pos", "flight_no", "product_id"]
    posted = lines.select("service_date", F.lit("POST").alias("method"), F.col("pos").alias("sent_pos"),
                          "flight_no", "product_id")
    patched = number_within(
        changes.where(F.col("line_id").isNotNull()).select(*columns).unionByName(follow_ups.select(*columns)),
        "service_date", [F.col("pos")], "sent_pos").select(
        "service_date", F.lit("PATCH").alias("method"), F.col("sent_pos").cast("int").alias("sent_pos"),
        "flight_no", "product_id")
    return posted.unionByName(patched)


def rejected_lines(responses: DataFrame, keys: DataFrame, sent: DataFrame) -> DataFrame:
    """Positional errors of rejected requests tied to the lines that were sent."""
    errors = error_entries(responses)
    with_day = errors.join(keys.select("order_ref", "service_date"), "order_ref", "left")
    tied = with_day.join(sent.withColumnRenamed("sent_pos", "line_no"),
                         ["service_date", "method", "line_no"], "left")
    return tied.select("response_id", "order_ref", "service_date", F.col("line_no").alias("pos"),
                       "field", "messages", "flight_no", "product_id")


def outbox_lines(creates: DataFrame, patches: DataFrame) -> DataFrame:
    """Flatten written documents back into one row per sent line."""
    line_schema = ("struct<lines: array<struct<pos: bigint, id: bigint, product_id: bigint, "
                   "line_text: string, qty: string, unit_sales_price: string, unit_cost_price: string, "
                   "discount_per: decimal(18,4), calendar_event_resource_items: array<string>, "
                   "calender_event_resource_items: array<string>>>, ref: string>")
    docs = (creates.select(F.lit("create").alias("kind"), "service_date", "document")
            .unionByName(patches.select(F.lit("patch").alias("kind"), "service_date", "document")))
    parsed = docs.select("kind", "service_date", F.from_json("document", line_schema).alias("d"))
    exploded = parsed.select("kind", "service_date", F.col("d.ref").alias("ref"),
                             F.posexplode("d.lines").alias("p", "l"))
    l = F.col("l")
    items = size_or_zero(l["calendar_event_resource_items"]) + size_or_zero(l["calender_event_resource_items"])
    return exploded.select(
        "kind", "service_date", "ref", (F.col("p") + 1).cast("int").alias("sent_pos"),
        F.when(F.col("kind") == "create", l["pos"]).otherwise(l["id"]).alias("line_key"),
        l["product_id"].alias("product_id"), l["line_text"].alias("line_text"),
        l["qty"].alias("qty"), l["unit_sales_price"].alias("unit_sales_price"),
        l["unit_cost_price"].alias("unit_cost_price"), l["discount_per"].alias("discount_per"),
        items.cast("int").alias("items"))
