"""Tables read over JDBC, split into range reads, with their declared schema checked.

An in-memory embedded Derby database (in this process, no server) stands in for
the booking database.
"""

import os
import uuid

from pyspark.sql import functions as F

from galley.sources.tables import read_jdbc, read_table
from tests.compare import bag
from tests.conftest import data_root

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_partitioned_jdbc_read_equals_parquet(spark):
    url = f"jdbc:derby:memory:galley{uuid.uuid4().hex[:8]};create=true"
    tables = os.path.join(data_root(), "sf0.001")
    flights = read_table(spark, tables, "flight")
    flights.write.jdbc(url, "flight", properties=DRIVER)
    back = read_jdbc(spark, url, "flight", "flight", partition_column="flight_id", lower_bound=0,
                     upper_bound=1000, num_partitions=4, properties=DRIVER)
    assert back.rdd.getNumPartitions() == 4
    assert bag(back.collect()) == bag(flights.collect())
    # A filter on the result is answered by the database.
    pushed = back.where(F.col("flight_id") < 10)
    plan = pushed._sc._jvm.PythonSQLUtils.explainString(pushed._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [*IsNotNull(flight_id), *LessThan(flight_id,10)]" in plan
