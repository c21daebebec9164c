"""Landed JSON pages of the catalogue, the order service and its replies.

Each landed page is one row holding the raw body.  Bodies are parsed with
``from_json`` against a fixed schema and their ``results`` arrays are unnested
with ``posexplode``, which keeps each element's position: "first" always means
lowest ``(page_no, position)``, never the arrival order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.schemas import ERROR_BODY, ORDER_PAGE, PRODUCT_PAGE


_END = "end of page"


def is_json(body: Column) -> Column:
    """Whether ``body`` is exactly one JSON value; parsers accept an empty text or ignore what follows the value.

    The body is read as the first of two list elements, so a bracket in it can't end the list unnoticed.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f', "{_END}"]')))
    first, third = (F.try_variant_get(wrapped, f"$[{i}]", "variant") for i in (0, 2))
    end = F.try_variant_get(wrapped, "$[1]", "string")
    return first.isNotNull() & F.coalesce(end == _END, F.lit(False)) & third.isNull()


def page_problem(body: Column) -> Column:
    """'invalid_json', 'no_results' (no results array) or null for a readable page."""
    parsed = F.try_parse_json(body)
    results_type = F.schema_of_variant(F.try_variant_get(parsed, "$.results", "variant"))
    return (F.when(~is_json(body), F.lit("invalid_json"))
            .when(~F.coalesce(results_type.startswith("ARRAY"), F.lit(False)), F.lit("no_results")))


def product_entries(product_pages: DataFrame) -> DataFrame:
    """One row per catalogue entry: page_no, item_pos (from 1), product_id, name.

    A body that is not valid JSON fails the job rather than leaving a partial catalogue.
    """
    failure = F.raise_error(F.lit("a catalogue page is not valid JSON")).cast("string")
    parsed = product_pages.select(
        "page_no", F.from_json(F.when(is_json(F.col("body")), F.col("body")).otherwise(failure), PRODUCT_PAGE)
        .alias("page"))
    return parsed.select(
        "page_no", F.posexplode("page.results").alias("pos", "item")
    ).select(
        "page_no",
        (F.col("pos") + 1).cast("int").alias("item_pos"),
        F.col("item.id").alias("product_id"),
        F.col("item.name").alias("name"),
    )


def order_results(order_pages: DataFrame) -> DataFrame:
    """One row per order element of readable order pages.

    Columns: page_no, request_ref, result_pos (from 1), order (struct).  Bodies that
    are not valid JSON give no rows: a failed lookup counts as no order.
    """
    parsed = order_pages.select(
        "page_no", "request_ref",
        F.from_json(F.when(is_json(F.col("body")), F.col("body")), ORDER_PAGE).alias("page"))
    return parsed.select(
        "page_no", "request_ref", F.posexplode("page.results").alias("pos", "order")
    ).select(
        "page_no", "request_ref", (F.col("pos") + 1).cast("int").alias("result_pos"), "order")


def error_entries(responses: DataFrame) -> DataFrame:
    """Positional line errors of rejected (status 400) requests.

    One row per non-empty entry and field: response_id, order_ref, method,
    line_no (from 1), field, messages (error texts in document order).  Bodies that are
    not valid JSON give no rows.
    """
    parsed = (responses.where(F.col("status") == 400)
              .select("response_id", "order_ref", "method",
                      F.from_json(F.when(is_json(F.col("body")), F.col("body")), ERROR_BODY).alias("b")))
    entries = parsed.select(
        "response_id", "order_ref", "method",
        F.posexplode("b.errors.lines").alias("pos", "entry"))
    fields = entries.select(
        "response_id", "order_ref", "method", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.explode("entry").alias("field", "raw"))
    # An error value is a list whose elements are either texts or objects that map
    # a sub-field to texts; both flatten to texts in document order.
    elements = F.from_json("raw", "array<string>")
    texts = F.flatten(F.transform(
        elements,
        lambda e: F.coalesce(
            F.flatten(F.map_values(F.from_json(e, "map<string, array<string>>"))),
            F.array(e))))
    return fields.select("response_id", "order_ref", "method", "line_no", "field",
                         F.coalesce(texts, F.array("raw")).alias("messages"))
