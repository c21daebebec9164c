"""Column-level rules: categories, blank tests, number parsing and rendering, texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galley.config import CateringConfig

# A number sent as text: optional surrounding spaces, optional sign, digits, and
# optionally a point followed by digits.  Grouping commas and exponents are refused.
NUMBER_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


def category(order_type: Column, config: CateringConfig) -> Column:
    """Order category of a booking line's order_type."""
    expr = None
    for value, name in config.categories:
        cond = order_type == F.lit(value)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(config.other_category))


def category_rank_desc(cat: Column, config: CateringConfig) -> Column:
    """Rank of a category in descending order (0 first), to sort it inside a struct."""
    expr = None
    for rank, name in enumerate(config.category_order_desc):
        cond = cat == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(len(config.category_order_desc)))


def is_blank(text: Column) -> Column:
    """True for null, empty or only Unicode white space."""
    return F.coalesce(~text.rlike(r"(?U)\S"), F.lit(True))


def parse_number_text(text: Column) -> Column:
    """Parse a number sent as text to DECIMAL(18,4), half up; null when it does not parse."""
    value = F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("decimal(38,10)"))
    return F.round(value, 4).try_cast("decimal(18,4)")


def money_text(value: Column) -> Column:
    """Render an amount with exactly two decimals, half up, without grouping."""
    return value.cast("decimal(38,2)").cast("string")


def iso_date(value: Column) -> Column:
    return F.date_format(value, "yyyy-MM-dd")


def order_ref(order_date: Column, config: CateringConfig) -> Column:
    return F.concat(F.lit(config.order_ref_prefix), F.date_format(order_date, "yyyyMMdd"))


def line_text(flight_no: Column, name: Column, config: CateringConfig) -> Column:
    return F.concat(flight_no, F.lit(" - "), F.coalesce(name, F.lit("")), F.lit(config.line_text_suffix))


def calendar_text(flight_no: Column, name: Column, qty: Column) -> Column:
    return F.concat(flight_no, F.lit(" - Product - "), F.coalesce(name, F.lit("")),
                    F.lit(", Quantity - "), qty.cast("bigint").cast("string"))


def size_or_zero(array: Column) -> Column:
    """Number of elements, 0 for a null array."""
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array))
