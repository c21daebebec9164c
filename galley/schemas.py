"""Declared schemas of the source tables and of the landed JSON bodies."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# Source tables: name -> DDL of the columns the jobs rely on.
SOURCE_DDL: dict[str, str] = {
    "flight": "flight_id BIGINT, flight_nr_id BIGINT, departure_id BIGINT, "
              "flight_date TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ",
    "flight_nr": "flight_nr_id BIGINT, designator STRING, valid_from DATE, active BOOLEAN",
    "departure": "departure_id BIGINT, flight_no STRING, std TIMESTAMP_NTZ, status STRING",
    "meal_booking": "meal_booking_id BIGINT, flight_id BIGINT, booked_at TIMESTAMP_NTZ, channel STRING",
    "booking_line": "line_id BIGINT, meal_booking_id BIGINT, meal_type_id BIGINT, order_type INT, "
                    "quantity INT, note STRING, changed_at TIMESTAMP_NTZ",
    "meal_type": "meal_type_id BIGINT, name STRING, meal_delivery_code STRING, active BOOLEAN",
    "extra_order": "extra_order_id BIGINT, flight_id BIGINT, meal_type_id BIGINT, "
                   "number_of_extra INT, created_at TIMESTAMP_NTZ",
    "prices": "product_id BIGINT, unit_sales_price DECIMAL(18,4)",
    "product_pages": "page_no BIGINT, body STRING",
    "order_pages": "page_no BIGINT, request_ref STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "responses": "response_id BIGINT, order_ref STRING, method STRING, status INT, body STRING, "
                 "received_at TIMESTAMP_NTZ",
    "readback_pages": "page_no BIGINT, request_ref STRING, fetched_at TIMESTAMP_NTZ, body STRING",
}

BOOKING_TABLES = ("flight", "flight_nr", "meal_booking", "booking_line", "departure",
                  "meal_type", "extra_order")


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
          "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
          "DECIMAL(18,4)": MONEY}


def source_schema(name: str) -> T.StructType:
    """The declared schema of a source table as a StructType (no session needed)."""
    fields = []
    for column in SOURCE_DDL[name].split(", "):
        col_name, col_type = column.split(" ", 1)
        fields.append(T.StructField(col_name, _TYPES[col_type], True))
    return T.StructType(fields)


# A catalogue page: only id and name of each product are used.
PRODUCT_PAGE = "struct<results: array<struct<id: bigint, name: string>>, next: string>"

def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CALENDAR_ITEM_TYPE = _struct(
    ("title", T.StringType()), ("start_datetime", T.StringType()), ("end_datetime", T.StringType()),
    ("calendar_event_resource_id", T.LongType()), ("hide", T.BooleanType()))

ORDER_LINE_TYPE = _struct(
    ("id", T.LongType()), ("product_id", T.LongType()), ("qty", T.StringType()),
    ("line_text", T.StringType()), ("unit_sales_price", T.StringType()),
    ("unit_cost_price", T.StringType()), ("discount_per", MONEY),
    # Calendar items are accepted under both spellings of the key.
    ("calendar_event_resource_items", T.ArrayType(CALENDAR_ITEM_TYPE)),
    ("calender_event_resource_items", T.ArrayType(CALENDAR_ITEM_TYPE)))

CALENDAR_RESOURCE_TYPE = _struct(
    ("id", T.LongType()), ("title", T.StringType()), ("guests", T.IntegerType()),
    ("start_datetime", T.StringType()), ("end_datetime", T.StringType()),
    ("calendar_id", T.LongType()), ("calendar_resource_id", T.LongType()),
    ("calendar_category_id", T.LongType()))

ORDER_TYPE = _struct(
    ("id", T.LongType()), ("ref", T.StringType()), ("deleted", T.BooleanType()),
    ("delivery_date", T.StringType()), ("lines", T.ArrayType(ORDER_LINE_TYPE)),
    ("calendar_event_resources", T.ArrayType(CALENDAR_RESOURCE_TYPE)))

# An order page of the order service.
ORDER_PAGE = _struct(("results", T.ArrayType(ORDER_TYPE)), ("next", T.StringType()))
CALENDAR_ITEM = CALENDAR_ITEM_TYPE.simpleString()

# A rejected request: one entry per line sent, field name -> raw JSON of its errors.
ERROR_BODY = "struct<errors: struct<lines: array<map<string, string>>>>"
