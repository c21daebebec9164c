"""Sources: declared schemas are enforced and landed pages are parsed or quarantined."""

import json
import os
import tempfile

import pytest

from galley.plans import audit_jobs, pricing_jobs
from galley.sources.tables import SchemaMismatch, read_table
from tests.conftest import build_tables, data_root


def test_retyped_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "x")], "product_id bigint, unit_sales_price string").write.parquet(
        f"{folder}/prices.parquet")
    with pytest.raises(SchemaMismatch, match="unit_sales_price"):
        read_table(spark, folder, "prices")


def test_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1,)], "product_id bigint").write.parquet(f"{folder}/prices.parquet")
    with pytest.raises(SchemaMismatch, match="missing column unit_sales_price"):
        read_table(spark, folder, "prices")


def test_ingest_reports_every_row(spark):
    tables = os.path.join(data_root(), "sf0.001")
    report = {r.table: r for r in audit_jobs.booking_source_ingest(spark, tables).collect()}
    assert len(report) == 7
    for name, row in report.items():
        assert row.rows_read == row.rows_written == spark.read.parquet(f"{tables}/{name}.parquet").count()
    assert report["booking_line"].columns == 7


def test_catalogue_fails_on_unreadable_page(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = json.dumps({"count": 1, "next": None, "results": [{"id": 1, "name": "a"}]})
    build_tables(spark, folder, {"product_pages": [(1, good), (2, '{"results": [{"id": 2')]})
    with pytest.raises(Exception):
        pricing_jobs.product_catalogue(spark, folder).collect()


def test_catalogue_order_and_first_entries(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = [(2, json.dumps({"results": [{"id": 5, "name": "late"}, {"id": None, "name": "x"}]})),
             (1, json.dumps({"results": [{"id": 5, "name": "early"}, {"id": 6, "name": None}]}))]
    build_tables(spark, folder, {"product_pages": pages})
    rows = sorted(pricing_jobs.product_catalogue(spark, folder).collect(), key=lambda r: (r.page_no, r.item_pos))
    assert [(r.page_no, r.item_pos, r.product_id, r.name, r.first_occurrence) for r in rows] == [
        (1, 1, 5, "early", True), (1, 2, 6, None, True), (2, 1, 5, "late", False), (2, 2, None, "x", None)]


def test_page_validation(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build_tables(spark, folder, {
        "product_pages": [(1, '{"results": []}'), (2, '{"count": 3}'), (3, "not json")],
        "order_pages": [(1, "r", None, '{"results": [{"id": 1'), (2, "r", None, '{"results": []}')]})
    rows = sorted((r.source, r.page_no, r.problem, r.body_length)
                  for r in audit_jobs.landed_page_validation(spark, folder).collect())
    assert rows == [("order_pages", 1, "invalid_json", 21), ("product_pages", 2, "no_results", 12),
                    ("product_pages", 3, "invalid_json", 8)]
