"""Follow-up patches and the horizon gap against results computed in another way from the same tables."""

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from galley.plans import horizon_jobs, order_jobs
from galley.plans.sql import reference_sql
from galley.session import job_dir
from tests.compare import duck_views


def test_horizon_gap_equals_two_separate_rollups(spark, sf01):
    sql = reference_sql("flight_product_rollup")
    con = duck_views(sf01)
    final = {r[:3]: r[3] for r in con.execute(sql).fetchall()}
    path = {n: os.path.join(sf01, f"{n}.parquet") for n in ("flight", "meal_booking", "booking_line", "extra_order")}
    until = f"(SELECT flight_id, CAST(flight_date AS DATE) - 3 AS until FROM read_parquet('{path['flight']}')) u"
    con.execute(f"CREATE OR REPLACE VIEW meal_booking AS SELECT m.* FROM read_parquet('{path['meal_booking']}') m "
                f"JOIN {until} USING (flight_id) WHERE m.booked_at < u.until")
    con.execute(f"CREATE OR REPLACE VIEW booking_line AS SELECT l.* FROM read_parquet('{path['booking_line']}') l "
                f"JOIN read_parquet('{path['meal_booking']}') m USING (meal_booking_id) "
                f"JOIN {until} ON u.flight_id = m.flight_id WHERE l.changed_at < u.until")
    con.execute(f"CREATE OR REPLACE VIEW extra_order AS SELECT e.* FROM read_parquet('{path['extra_order']}') e "
                f"JOIN {until} USING (flight_id) WHERE e.created_at < u.until")
    known = {r[:3]: r[3] for r in con.execute(sql).fetchall()}
    con.close()
    expected = Counter((*key, known.get(key, 0), final.get(key, 0), final.get(key, 0) - known.get(key, 0))
                       for key in {*known, *final})
    assert Counter(map(tuple, horizon_jobs.horizon_demand_gap(spark, sf01).collect())) == expected


def test_a_rerun_of_a_batch_leaves_one_copy(spark, sf01):
    first = order_jobs.create_documents(spark, sf01, batch_id=7)
    folder = os.path.dirname(first.select(F.input_file_name()).first()[0])
    count = first.count()
    order_jobs.create_documents(spark, sf01, batch_id=7)
    assert spark.read.json(os.path.dirname(folder)).where("batch_id = 7").count() == count


def test_later_sessions_share_the_folder_of_a_job(spark, scratch):
    before = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    spark.sparkContext.setCheckpointDir(scratch)
    first, session = job_dir(spark, "orders"), spark.sparkContext.getCheckpointDir()
    # Spark gives every session a folder of its own within the one that is set.
    spark.sparkContext.setCheckpointDir(scratch)
    assert spark.sparkContext.getCheckpointDir() != session and job_dir(spark, "orders") == first
    spark.sparkContext.setCheckpointDir(before)
