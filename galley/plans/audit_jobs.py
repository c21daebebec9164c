"""Audits of the raw tables: what the demand rules drop, collapse or never see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.functions.columns import is_blank
from galley.operators import demand as D
from galley.operators import pricing as P
from galley.schemas import BOOKING_TABLES, source_schema
from galley.session import new_run_dir
from galley.sinks import materialize, write_audit
from galley.sources.pages import order_results, page_problem
from galley.sources.tables import booking_tables, read_table


def _lines_per_booking(booking_line: DataFrame) -> DataFrame:
    return booking_line.groupBy("meal_booking_id").agg(F.count(F.lit(1)).alias("n_lines"))


def superseded_booking_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight with several bookings: versions and lines superseded by the latest booking."""
    bookings = read_table(spark, tables_dir, "meal_booking").select("meal_booking_id", "flight_id")
    latest = D.latest_bookings(bookings.withColumn("booked_at", F.lit(None).cast("timestamp_ntz")))
    counted = (bookings.join(_lines_per_booking(read_table(spark, tables_dir, "booking_line")),
                             "meal_booking_id", "left")
               .join(latest.select("flight_id", F.col("meal_booking_id").alias("latest_booking_id"), "versions"),
                     "flight_id"))
    is_latest = F.col("meal_booking_id") == F.col("latest_booking_id")
    lines = F.coalesce(F.col("n_lines"), F.lit(0))
    return (counted.where(F.col("versions") >= 2)
            .groupBy("flight_id", "latest_booking_id")
            .agg((F.count(F.lit(1)) - 1).alias("superseded_versions"),
                 F.sum(F.when(~is_latest, lines).otherwise(0)).cast("bigint").alias("superseded_lines"),
                 F.sum(F.when(is_latest, lines).otherwise(0)).cast("bigint").alias("latest_lines")))


def flight_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service days where two or more flights share one flight number."""
    flights = read_table(spark, tables_dir, "flight").where(F.col("flight_date").isNotNull())
    joined = flights.join(read_table(spark, tables_dir, "departure").select("departure_id", "flight_no"),
                          "departure_id")
    pairs = (joined.select(F.to_date("flight_date").alias("service_date"), "flight_no", "flight_id")
             .distinct())
    return (pairs.groupBy("service_date", "flight_no")
            .agg(F.count(F.lit(1)).alias("flights"), F.sort_array(F.collect_list("flight_id")).alias("flight_ids"))
            .where(F.col("flights") >= 2))


def lost_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra meals whose flight's latest booking has no seat-sale line of that meal type."""
    extras = read_table(spark, tables_dir, "extra_order").where(F.col("number_of_extra") > 0)
    flights = read_table(spark, tables_dir, "flight").select("flight_id")
    latest = D.latest_bookings(read_table(spark, tables_dir, "meal_booking")).select("flight_id", "meal_booking_id")
    seat_sales = (read_table(spark, tables_dir, "booking_line").where(F.col("order_type") == 1)
                  .select("meal_booking_id", "meal_type_id")
                  .join(latest, "meal_booking_id").select("flight_id", "meal_type_id"))
    return (extras.join(flights, "flight_id", "left_semi")
            .join(seat_sales, ["flight_id", "meal_type_id"], "left_anti")
            .select("extra_order_id", "flight_id", "meal_type_id", "number_of_extra"))


ORPHAN_REFERENCES = (
    ("meal_booking.flight_id", "meal_booking", "flight_id", "flight", "flight_id"),
    ("flight.flight_nr_id", "flight", "flight_nr_id", "flight_nr", "flight_nr_id"),
    ("flight.departure_id", "flight", "departure_id", "departure", "departure_id"),
    ("booking_line.meal_booking_id", "booking_line", "meal_booking_id", "meal_booking", "meal_booking_id"),
    ("booking_line.meal_type_id", "booking_line", "meal_type_id", "meal_type", "meal_type_id"),
    ("extra_order.flight_id", "extra_order", "flight_id", "flight", "flight_id"),
    ("extra_order.meal_type_id", "extra_order", "meal_type_id", "meal_type", "meal_type_id"),
)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference between booking tables: rows and distinct values that match no row."""
    parts = []
    for name, table, column, target, target_column in ORPHAN_REFERENCES:
        values = (read_table(spark, tables_dir, table).groupBy(F.col(column).alias("v"))
                  .agg(F.count(F.lit(1)).alias("n")))
        ids = read_table(spark, tables_dir, target).select(F.col(target_column).alias("v"))
        orphans = values.join(ids, "v", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                                 F.count("v").alias("distinct_values"))
                     .select(F.lit(name).alias("reference"), "rows", "distinct_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def booking_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct booking lines failing a check, with the first problem; written to quarantine."""
    lines = read_table(spark, tables_dir, "booking_line").dropDuplicates(["line_id"])
    bookings = read_table(spark, tables_dir, "meal_booking").select(
        "meal_booking_id", F.lit(True).alias("known_booking"))
    types = read_table(spark, tables_dir, "meal_type").select("meal_type_id", F.lit(True).alias("known_type"))
    checked = lines.join(bookings, "meal_booking_id", "left").join(types, "meal_type_id", "left")
    reason = (F.when(F.col("known_booking").isNull(), F.lit("unknown_booking"))
              .when(F.col("known_type").isNull(), F.lit("unknown_meal_type"))
              .when(F.col("quantity").isNull(), F.lit("null_quantity"))
              .when(F.col("quantity") < 0, F.lit("negative_quantity"))
              .when(F.col("order_type").isNull(), F.lit("null_order_type")))
    bad = checked.select("line_id", "meal_booking_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    path = write_audit(bad, f"{new_run_dir(spark, 'booking_line_quarantine')}/quarantine", 0)
    return spark.read.parquet(path).select("line_id", "meal_booking_id", "reason")


def delivery_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meal type's delivery code checked against the catalogue, with the lines it affects."""
    types = read_table(spark, tables_dir, "meal_type").select(
        "meal_type_id", F.col("meal_delivery_code").alias("delivery_code"))
    products = P.matchable_products(P.product_catalogue(read_table(spark, tables_dir, "product_pages")))
    sharing = types.groupBy("delivery_code").agg(F.count(F.lit(1)).alias("types_with_code"))
    lines = read_table(spark, tables_dir, "booking_line").groupBy("meal_type_id").agg(
        F.count(F.lit(1)).alias("booking_lines"))
    joined = (types.join(products, types["delivery_code"] == products["code"], "left")
              .join(sharing, "delivery_code", "left")
              .join(lines, "meal_type_id", "left"))
    status = (F.when(is_blank(F.col("delivery_code")), F.lit("blank"))
              .when(F.col("product_id").isNull(), F.lit("no_product"))
              .when(F.col("types_with_code") > 1, F.lit("shared"))
              .otherwise(F.lit("ok")))
    return joined.select("meal_type_id", "delivery_code", status.alias("status"),
                         F.when(~is_blank(F.col("delivery_code")), F.col("product_id")).alias("product_id"),
                         F.coalesce("booking_lines", F.lit(0)).alias("booking_lines"))


def late_booking_versions(spark: SparkSession, tables_dir: str,
                          config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest booking versions made once the horizon day had started, so no cycle ordered them."""
    latest = D.latest_bookings(read_table(spark, tables_dir, "meal_booking"))
    flights = (read_table(spark, tables_dir, "flight").where(F.col("flight_date").isNotNull())
               .select("flight_id", F.to_date("flight_date").alias("service_date")))
    joined = latest.join(flights, "flight_id")
    horizon_start = F.date_sub("service_date", config.lead_days).cast("timestamp_ntz")
    return (joined.where(F.col("booked_at") >= horizon_start)
            .select("flight_id", "meal_booking_id", "booked_at", "service_date",
                    F.datediff("service_date", F.to_date("booked_at")).cast("int").alias("lead_days")))


def extras_fanout_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight and meal type pairs with several extra-order rows, of which demand keeps one."""
    extras = read_table(spark, tables_dir, "extra_order")
    return (extras.groupBy("flight_id", "meal_type_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sort_array(F.collect_list(F.struct(F.col("number_of_extra").alias("v")))).alias("values_s"),
                 (F.countDistinct("number_of_extra") > 1).alias("differing"))
            .where(F.col("entries") >= 2)
            .select("flight_id", "meal_type_id", "entries",
                    F.transform("values_s", lambda s: s["v"]).alias("values"), "differing"))


def booking_line_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ids landed more than once, and whether all copies are identical."""
    lines = read_table(spark, tables_dir, "booking_line")
    return (lines.groupBy("line_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.countDistinct(F.struct(*lines.columns)) == 1).alias("identical"))
            .where(F.col("copies") > 1))


def booking_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked meals per booking version and the change from the flight's previous version."""
    bookings = read_table(spark, tables_dir, "meal_booking").select("meal_booking_id", "flight_id")
    meals = read_table(spark, tables_dir, "booking_line").groupBy("meal_booking_id").agg(
        F.sum("quantity").alias("meals"))
    by_flight = Window.partitionBy("flight_id").orderBy("meal_booking_id")
    booked = F.coalesce(F.col("meals"), F.lit(0)).cast("bigint")
    versions = (bookings.join(meals, "meal_booking_id", "left")
                .select("flight_id", "meal_booking_id", F.row_number().over(by_flight).cast("int").alias("version"),
                        booked.alias("booked_meals"), F.lag(booked).over(by_flight).alias("previous_meals")))
    return versions.withColumn("change", F.col("booked_meals") - F.col("previous_meals"))


def approx_distinct_flights_per_meal_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flights booking each meal type, over all booking versions, counted exactly."""
    rows = (read_table(spark, tables_dir, "booking_line").select("meal_booking_id", "meal_type_id")
            .join(read_table(spark, tables_dir, "meal_booking").select("meal_booking_id", "flight_id")
                  .hint("shuffle_hash"), "meal_booking_id"))  # which spares the lines a sort
    return rows.groupBy("meal_type_id").agg(F.countDistinct("flight_id").alias("flights"),
                                            F.count(F.lit(1)).alias("lines"))


def landed_page_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue and order pages that cannot be read; written to a quarantine table."""
    parts = [read_table(spark, tables_dir, name).select(
        F.lit(name).alias("source"), "page_no", page_problem(F.col("body")).alias("problem"),
        F.length("body").alias("body_length")) for name in ("product_pages", "order_pages")]
    bad = parts[0].unionByName(parts[1]).where(F.col("problem").isNotNull())
    path = write_audit(bad, f"{new_run_dir(spark, 'landed_page_validation')}/quarantine", 0)
    return spark.read.parquet(path).select("source", "page_no", "problem", "body_length")


def booked_meal_ledger(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """What became of every meal of the latest bookings: per service day and fate, its lines and meals.

    'unlinked' lines lack a flight, date, flight number, departure or meal type.  'dropped' ones lost
    to another line of the same flight number, code and category.  'rejected' ones failed validation,
    'no_product' ones match nothing in the catalogue, and the rest are 'ordered'.  A replayed line counts once.
    """
    tables = booking_tables(spark, tables_dir)
    enriched = materialize(D.enriched_lines(tables, config, carry=["line_id"]))
    products = P.matchable_products(P.product_catalogue(read_table(spark, tables_dir, "product_pages")))
    kept = D.deduplicated_lines(enriched, ["line_id"]).join(
        products.select(F.col("code").alias("delivery_code"), "product_id"), "delivery_code", "left")
    fate = (F.when(D.first_failed_test(D.ordered_meals(config)).isNotNull(), "rejected")
            .when(F.col("product_id").isNull(), "no_product").otherwise("ordered"))
    linked = enriched.select("line_id").distinct().join(kept.select("line_id", fate.alias("fate")), "line_id", "left").select(
        "line_id", F.coalesce("fate", F.lit("dropped")).alias("fate"))

    days = tables.flight.select("flight_id", F.to_date("flight_date").alias("service_date"))
    latest = D.latest_bookings(tables.meal_booking).join(days, "flight_id", "left").select("meal_booking_id", "service_date")
    booked = (tables.booking_line.where("quantity > 0").select("line_id", "meal_booking_id", "quantity")
              .join(latest, "meal_booking_id").dropDuplicates(["line_id"]))
    return (booked.join(linked, "line_id", "left")
            .groupBy("service_date", F.coalesce("fate", F.lit("unlinked")).alias("fate"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("meals")))


def booking_source_ingest(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Land the seven booking tables unchanged into lake tables; rows read and written per table.

    Each source is checked against its declared schema first: a missing or retyped
    column fails the job before anything is written.
    """
    lake = lake_dir or f"{new_run_dir(spark, 'booking_source_ingest')}/lake"
    sources = {name: read_table(spark, tables_dir, name) for name in BOOKING_TABLES}
    report = []
    for name, df in sources.items():
        df.write.mode("overwrite").parquet(f"{lake}/{name}")
        written = spark.read.parquet(f"{lake}/{name}").count()
        report.append((name, df.count(), written, len(source_schema(name).fields)))
    return spark.createDataFrame(report, "table string, rows_read bigint, rows_written bigint, columns int")


def existing_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per looked-up reference: how its landed results deviate from one clean active order.

    Counts exact and deleted matches, tells whether the first exact match (by page,
    then position) is deleted and hides a later active one, and counts near
    references that only start with the looked-up one.  Unreadable bodies are skipped.
    """
    pages = read_table(spark, tables_dir, "order_pages")
    results = order_results(pages)
    ref, wanted = F.col("order.ref"), F.col("request_ref")
    exact = ref == wanted
    deleted = F.coalesce(F.col("order.deleted"), F.lit(False))
    position = F.struct("page_no", "result_pos")
    per_ref = results.groupBy("request_ref").agg(
        F.count(F.when(exact, 1)).alias("exact_matches"),
        F.count(F.when(exact & deleted, 1)).alias("deleted_matches"),
        F.min(F.when(exact, F.struct(position.alias("at"), deleted.alias("deleted")))).alias("first"),
        F.max(F.when(exact & ~deleted, position)).alias("last_active"),
        F.count(F.when(ref.startswith(wanted) & (ref != wanted), 1)).alias("near_refs"))
    refs = pages.select("request_ref").distinct()
    first_deleted = F.col("first.deleted")
    return refs.join(per_ref, "request_ref", "left").select(
        "request_ref",
        F.coalesce("exact_matches", F.lit(0)).alias("exact_matches"),
        F.coalesce("deleted_matches", F.lit(0)).alias("deleted_matches"),
        first_deleted.alias("first_is_deleted"),
        F.coalesce(first_deleted & (F.col("last_active") > F.col("first.at")), F.lit(False)).alias("hidden_active"),
        F.coalesce("near_refs", F.lit(0)).alias("near_refs"))
