"""Read the catering tables with their declared schemas.

A table is read from Parquet (or JDBC, see :func:`read_jdbc`) and checked against
its declared columns: a missing column, or one stored with another type, fails
the job instead of silently producing nulls.  Only the declared columns are
selected, so column pruning reaches the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from galley.schemas import BOOKING_TABLES, source_schema


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    declared = source_schema(name)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"column {f.name} is {found[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``name`` below ``base`` and keep its declared columns, checked."""
    return check_schema(spark.read.parquet(table_path(base, name)), name)


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, *,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """Read a source table over JDBC, split into ``num_partitions`` range reads.

    Filters on the result are pushed into the database's WHERE clause.  Zone-less
    timestamps are read as TIMESTAMP_NTZ, as the sources declare them.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return check_schema(reader.load(), name)


@dataclass(frozen=True)
class BookingTables:
    """The seven booking tables of the demand job."""

    flight: DataFrame
    flight_nr: DataFrame
    meal_booking: DataFrame
    booking_line: DataFrame
    departure: DataFrame
    meal_type: DataFrame
    extra_order: DataFrame

    def replace(self, **changes: DataFrame) -> "BookingTables":
        values = {n: getattr(self, n) for n in BOOKING_TABLES}
        values.update(changes)
        return BookingTables(**values)


def booking_tables(spark: SparkSession, base: str) -> BookingTables:
    return BookingTables(**{n: read_table(spark, base, n) for n in BOOKING_TABLES})
