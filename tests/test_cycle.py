"""One cycle for the horizon day equals the all-days jobs restricted to that day."""

import datetime as dt
import json
import os

from galley.plans import order_jobs
from tests.conftest import data_root

TABLES = os.path.join(data_root(), "sf0.01")


def test_sync_cycle_equals_all_days(spark):
    as_of = dt.date(2024, 10, 20)
    day = as_of + dt.timedelta(days=4)
    cycle = order_jobs.order_sync_cycle(spark, TABLES, as_of=as_of).collect()
    actions = {r.service_date: r for r in order_jobs.order_actions(spark, TABLES).collect()}
    assert len(cycle) == 1 and cycle[0].service_date == day
    assert cycle[0].action == actions[day].action and cycle[0].order_ref == actions[day].order_ref
    docs = order_jobs.create_documents(spark, TABLES) if cycle[0].action == "create" \
        else order_jobs.patch_documents(spark, TABLES)
    expected = [r.document for r in docs.collect() if r.service_date == day]
    if cycle[0].action == "noop":
        assert cycle[0].document is None
    else:
        assert json.loads(cycle[0].document) == json.loads(expected[0])
