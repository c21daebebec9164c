"""A hot key: a third of all departures share one placeholder flight number."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from galley.plans import demand_jobs, pricing_jobs
from galley.plans.sql import reference_sql
from galley.schemas import SOURCE_DDL
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def skewed_dir(spark):
    source = os.path.join(data_root(), "sf0.01")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SOURCE_DDL:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "departure":
            df = df.withColumn("flight_no", F.when(F.col("departure_id") % 3 == 0, F.lit("TBA"))
                               .otherwise(F.col("flight_no")))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["booking_lines_deduplicated", "meal_demand_all_days", "priced_order_lines"])
def test_hot_flight_number_matches_reference(spark, skewed_dir, name):
    job = {"booking_lines_deduplicated": demand_jobs.booking_lines_deduplicated,
           "meal_demand_all_days": demand_jobs.meal_demand_all_days,
           "priced_order_lines": pricing_jobs.priced_order_lines}[name]
    assert_same_rows(job(spark, skewed_dir), skewed_dir, reference_sql(name))


def test_hot_key_holds_a_third(spark, skewed_dir):
    dep = spark.read.parquet(os.path.join(skewed_dir, "departure.parquet"))
    share = dep.where(F.col("flight_no") == "TBA").count() / dep.count()
    assert share > 0.3
