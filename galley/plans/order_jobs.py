"""Order jobs: reconcile desired lines with landed orders, decide actions, build documents."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.operators import demand as D
from galley.operators import documents as Doc
from galley.operators import reconcile as R
from galley.plans.demand_jobs import _as_date
from galley.plans.pricing_jobs import DesiredOrders, desired_orders, flight_list
from galley.session import job_dir, new_run_dir
from galley.sinks import materialize, write_audit, write_outbox
from galley.sources.pages import order_results, page_problem
from galley.sources.tables import booking_tables, read_table


@dataclass
class OrderCycle:
    """One reconciliation over the chosen days; each table is planned when it is first asked for."""

    desired: DesiredOrders
    results: DataFrame

    @cached_property
    def lookup(self) -> DataFrame:
        """The existing order of each day, stored once, since it needs every landed page parsed."""
        return materialize(R.existing_order_lookup(self.desired.keys, self.results))

    @cached_property
    def existing(self) -> DataFrame:
        return R.existing_order_lines(self.lookup)

    @cached_property
    def changes(self) -> DataFrame:
        return R.line_changes(self.desired.lines, self.lookup, self.existing)

    @cached_property
    def actions(self) -> DataFrame:
        return R.order_actions(self.desired.lines, self.lookup, self.changes)

    @cached_property
    def flights(self) -> DataFrame:
        return flight_list(self.desired.lines)

    def stored(self) -> OrderCycle:
        """This cycle with its changes and actions stored once, for callers that need them several times."""
        self.changes = materialize(self.changes)
        self.actions = materialize(self.actions)
        return self

    def creates(self, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
        return Doc.create_documents(self.desired.lines, self.actions, config)

    def patches(self, config: CateringConfig = DEFAULT_CONFIG, include_new_lines: bool = False) -> DataFrame:
        return Doc.patch_documents(self.changes, self.actions, self.lookup, self.flights, config,
                                   include_new_lines)


def reconcile(spark: SparkSession, desired: DesiredOrders, results: DataFrame) -> OrderCycle:
    """Reconcile ``desired`` with the order elements in ``results`` (see ``order_results``)."""
    return OrderCycle(desired, results)


def order_cycle(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> OrderCycle:
    pages = read_table(spark, tables_dir, "order_pages")
    return reconcile(spark, desired_orders(spark, tables_dir, config), order_results(pages))


def existing_order_lookup(spark: SparkSession, tables_dir: str,
                          config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each day's existing order (first exact ref over all landed pages) and whether it is active.

    Pages that can't be read hold no orders; they are listed in the job's audit table.
    """
    problem = page_problem(F.col("body"))
    unreadable = read_table(spark, tables_dir, "order_pages").select("page_no", "request_ref", problem.alias("problem"))
    write_audit(unreadable.where(F.col("problem").isNotNull()), f"{job_dir(spark, 'existing_order_lookup')}/unreadable_pages", 0)
    return order_cycle(spark, tables_dir, config).lookup.select(*R.LOOKUP_COLUMNS)


def existing_order_lines(spark: SparkSession, tables_dir: str,
                         config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The lines of each day's active existing order, numbers parsed."""
    return order_cycle(spark, tables_dir, config).existing.select(*R.EXISTING_LINE_COLUMNS)


def line_changes(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Desired lines matched to existing lines, with carried values and change flags."""
    return order_cycle(spark, tables_dir, config).changes.select(*R.LINE_CHANGE_COLUMNS)


def new_order_lines(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Desired lines an active existing order does not yet contain."""
    return (order_cycle(spark, tables_dir, config).changes.where(F.col("is_new"))
            .select("service_date", "order_ref", "pos", "flight_no", "product_id", "qty"))


def order_actions(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day: create, patch or noop, with the counts that decided it."""
    return order_cycle(spark, tables_dir, config).actions


def create_documents(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG,
                     batch_id: int = 0) -> DataFrame:
    """Create documents of the days needing a new order, written to the outbox of ``batch_id``."""
    docs = order_cycle(spark, tables_dir, config).creates(config)
    outbox = f"{job_dir(spark, 'create_documents')}/outbox"
    path = write_outbox(docs, outbox, batch_id)
    return spark.read.schema(docs.schema).json(path).select(*docs.columns)


def patch_documents(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG,
                    batch_id: int = 0) -> DataFrame:
    """Patch documents of the days whose order changed, with their order id, written to the outbox."""
    docs = order_cycle(spark, tables_dir, config).patches(config)
    outbox = f"{job_dir(spark, 'patch_documents')}/outbox"
    path = write_outbox(docs, outbox, batch_id)
    return spark.read.schema(docs.schema).json(path).select(*docs.columns)


def sent_lines(spark: SparkSession, tables_dir: str, cycle: OrderCycle) -> DataFrame:
    """The lines that each request of ``cycle`` carried, those of the patches that follow a create included."""
    follow_ups = Doc.follow_up_lines(cycle.desired.lines, cycle.actions, read_table(spark, tables_dir, "readback_pages"))
    return Doc.sent_lines(cycle.desired.lines, cycle.changes, follow_ups)


def rejected_lines(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The order service's positional line errors tied to the lines that were sent."""
    cycle = order_cycle(spark, tables_dir, config)
    sent = sent_lines(spark, tables_dir, cycle)
    return Doc.rejected_lines(read_table(spark, tables_dir, "responses"), cycle.desired.keys, sent)


def outbox_line_view(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Written create and patch documents flattened back to one row per sent line."""
    cycle = order_cycle(spark, tables_dir, config)
    run = new_run_dir(spark, "outbox_line_view")
    creates, patches = cycle.creates(config), cycle.patches(config)
    write_outbox(creates, f"{run}/creates", 0)
    write_outbox(patches, f"{run}/patches", 0)
    written_c = spark.read.schema(creates.schema).json(f"{run}/creates/batch_id=0")
    written_p = spark.read.schema(patches.schema).json(f"{run}/patches/batch_id=0")
    return Doc.outbox_lines(written_c, written_p)


def stale_existing_lines(spark: SparkSession, tables_dir: str,
                         config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Existing lines no desired line matches any more; they stay in the order."""
    cycle = order_cycle(spark, tables_dir, config)
    claimed = cycle.changes.where(F.col("matched_line_pos").isNotNull()).select(
        "service_date", F.col("matched_line_pos").alias("line_pos"))
    return cycle.existing.join(claimed, ["service_date", "line_pos"], "left_anti").select(
        "service_date", "order_ref", "line_pos", "line_id", "product_id", "line_text", "qty_text")


def contested_existing_lines(spark: SparkSession, tables_dir: str,
                             config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Existing lines claimed by two or more desired lines."""
    cycle = order_cycle(spark, tables_dir, config)
    claims = (cycle.changes.where(F.col("matched_line_pos").isNotNull())
              .groupBy("service_date", F.col("matched_line_pos").alias("line_pos"))
              .agg(F.count(F.lit(1)).alias("claimants"),
                   F.array_sort(F.collect_list("pos")).alias("claimant_pos"))
              .where(F.col("claimants") >= 2))
    return claims.join(cycle.existing.select("service_date", "line_pos", "line_id"),
                       ["service_date", "line_pos"]).select(
        "service_date", "line_pos", "line_id", "claimants", "claimant_pos")


def unparseable_existing_values(spark: SparkSession, tables_dir: str,
                                config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Existing line values that cannot be read: numbers that do not parse, null texts."""
    existing = order_cycle(spark, tables_dir, config).existing
    def check(field: str, raw: str, bad) -> "F.Column":
        return F.struct(F.lit(field).alias("field"), F.col(raw).alias("raw"), bad.alias("bad"))

    checks = F.array(
        check("qty", "qty_text", F.col("qty").isNull()),
        check("unit_sales_price", "unit_sales_price_text", F.col("unit_sales_price").isNull()),
        check("unit_cost_price", "unit_cost_price_text", F.col("unit_cost_price").isNull()),
        check("line_text", "line_text", F.col("line_text").isNull()))
    return (existing.select("service_date", "line_pos", F.explode(checks).alias("c"))
            .where(F.col("c.bad")).select("service_date", "line_pos", "c.field", "c.raw"))


def price_overrides(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines whose existing order price overrides the list price."""
    changes = order_cycle(spark, tables_dir, config).changes
    return (changes.where(F.col("match_sales").isNotNull() & (F.col("match_sales") != F.col("list_price")))
            .select("service_date", "pos", "product_id", "list_price",
                    F.col("match_sales").alias("order_price")))


def repeating_patches(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patch days whose only change is new lines, which a patch leaves out, so they repeat."""
    cycle = order_cycle(spark, tables_dir, config)
    only_new = cycle.actions.where((F.col("action") == "patch") & (F.col("n_qty_changed") == 0)
                                   & (F.col("n_lacks_calendar") == 0))
    new = (cycle.changes.where(F.col("is_new")).groupBy("service_date", "flight_no").agg(F.lit(1).alias("x"))
           .groupBy("service_date").agg(F.array_sort(F.collect_list("flight_no")).alias("flights")))
    return only_new.join(new, "service_date").select(
        "service_date", "order_ref", F.col("n_new"), "flights")


def order_sync_cycle(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                     config: CateringConfig = DEFAULT_CONFIG, batch_id: int | None = None) -> DataFrame:
    """One cycle for the horizon day ``as_of + lead_days``: its action and outgoing document.

    Demand is computed for that day only; rejects and unmatched codes go to the
    audit, the document to the outbox, and a noop day writes nothing.  A rerun of the
    same batch replaces its files.
    """
    day = _as_date(as_of, config)
    tables = booking_tables(spark, tables_dir)
    checked = materialize(D.checked_demand(tables, config, date_range=D.horizon_range(day, config)))
    demand, rejects = D.split_checked(checked)
    desired = desired_orders(spark, tables_dir, config, demand, rejects)
    cycle = reconcile(spark, desired, order_results(read_table(spark, tables_dir, "order_pages")))
    creates = cycle.creates(config).select("service_date", "document").withColumn("kind", F.lit("create"))
    patches = cycle.patches(config).select("service_date", "document").withColumn("kind", F.lit("patch"))
    docs = creates.unionByName(patches)
    result = cycle.actions.join(docs, "service_date", "left").select(
        "service_date", "order_ref", "action",
        F.when(F.col("action") != "noop", F.col("document")).alias("document"))
    run = job_dir(spark, "order_sync_cycle")
    batch = batch_id if batch_id is not None else int(day.strftime("%Y%m%d"))
    out = materialize(result)
    changed = out.where(F.col("action") != "noop")
    nothing_to_send = changed.isEmpty()
    # A day without any order line may still have had its whole demand rejected.
    if not nothing_to_send or out.isEmpty():
        write_audit(rejects, f"{run}/audit/rejects", batch)
        write_audit(desired.unmatched, f"{run}/audit/unmatched", batch)
    if not nothing_to_send:
        write_outbox(changed, f"{run}/outbox", batch)
    return out
