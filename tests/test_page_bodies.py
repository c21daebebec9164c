"""What counts as a readable landed page."""

import pytest
from pyspark.sql import functions as F

from galley.sources.pages import error_entries, order_results, page_problem, product_entries

GOOD = '{"count": 1, "next": null, "results": [{"id": 7, "name": "Tea"}]}'


def test_page_problems(spark):
    bodies = {GOOD: None, "": "invalid_json", GOOD + " x": "invalid_json", GOOD + GOOD: "invalid_json",
              GOOD + "] x": "invalid_json", GOOD + ", 3": "invalid_json",
              GOOD[:-3]: "invalid_json", '{"results": 3}': "no_results", "[]": "no_results"}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.problem for r in df.select("body", page_problem(F.col("body")).alias("problem")).collect()} == bodies


@pytest.mark.parametrize("body", ["", GOOD + " x", GOOD + "] garbage", GOOD[:-3]])
def test_an_unreadable_catalogue_page_fails_and_an_order_page_is_skipped(spark, body):
    pages = spark.createDataFrame([(1, "ref", GOOD), (2, "ref", body)], "page_no bigint, request_ref string, body string")
    assert [r.page_no for r in order_results(pages).select("page_no").collect()] == [1]
    with pytest.raises(Exception, match="not valid JSON"):
        product_entries(pages).collect()


def test_only_replies_of_valid_json_have_line_errors(spark):
    body = '{"errors": {"lines": [{}, {"qty": ["too many"]}]}}'
    rows = [(n, "ref", "POST", 400, body + end) for n, end in enumerate(["", " x", "] x", "}"])]
    replies = spark.createDataFrame(rows, "response_id int, order_ref string, method string, status int, body string")
    assert [(r.response_id, r.line_no, r.messages) for r in error_entries(replies).collect()] == [(0, 2, ["too many"])]
