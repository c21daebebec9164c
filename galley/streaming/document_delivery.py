"""Deliver order documents until the order service accepts them.

All documents are sent once.  Replies then arrive as a stream: a document whose request was
refused goes to the outbox again, unless an earlier or later reply accepted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.config import CateringConfig, DEFAULT_CONFIG
from galley.operators.documents import follow_up_patches
from galley.plans.order_jobs import order_cycle
from galley.schemas import source_schema
from galley.session import new_run_dir
from galley.sinks import path_exists, write_outbox
from galley.sources.tables import read_table, table_path
from galley.streaming.common import BatchLog, file_stream, run_until_caught_up, table_schema

ANSWER_SCHEMA = table_schema(request=T.StringType(), accepted_at=T.TimestampNTZType(), failed_replies=T.LongType())


def _request(method, order_ref):
    """What replies are told apart by: the method and the order's reference."""
    return F.concat_ws(" ", method, order_ref).alias("request")


def _documents(spark: SparkSession, tables_dir: str, config: CateringConfig) -> DataFrame:
    """Every create, patch and follow-up document of a cycle with the request that sends it."""
    cycle = order_cycle(spark, tables_dir, config)
    follow_ups = follow_up_patches(cycle.desired.lines, cycle.actions, cycle.flights,
                                   read_table(spark, tables_dir, "readback_pages"), config).where("document IS NOT NULL")

    def sent(documents: DataFrame, kind: str, method: str) -> DataFrame:
        return documents.select("service_date", F.lit(kind).alias("kind"), "order_ref",
                                _request(F.lit(method), F.col("order_ref")), "document")

    return (sent(cycle.creates(config), "create", "POST").unionByName(sent(cycle.patches(config), "patch", "PATCH"))
            .unionByName(sent(follow_ups, "follow_up", "PATCH")))


def stream_document_delivery(spark: SparkSession, tables_dir: str, config: CateringConfig = DEFAULT_CONFIG,
                             source: str | None = None, run_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Per document: whether the service accepted it, and when, or whether it is to be sent again.

    The stream keeps each request's answers as its aggregation state, so the order of replies does not
    matter.  ``outbox/batch_id=0`` holds all documents; batch n of the replies sends what it found
    refused in ``batch_id=n+1``, once per batch, and a replayed batch replaces that folder.  A restart
    goes on with the documents of the first run.
    """
    root = run_dir or new_run_dir(spark, "stream_document_delivery")
    stored = f"{root}/documents"
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        _documents(spark, tables_dir, config).write.mode("overwrite").parquet(stored)
    documents = spark.read.parquet(stored)
    if not path_exists(spark, f"{root}/outbox/batch_id=0/_SUCCESS"):
        write_outbox(documents.drop("request"), f"{root}/outbox", 0)
    log = BatchLog(spark, f"{root}/tables", "request")
    accepted = F.col("status").between(200, 299)
    replies = file_stream(spark, source or table_path(tables_dir, "responses"), source_schema("responses"), files_per_batch)
    answers = replies.groupBy(_request(F.col("method"), F.col("order_ref"))).agg(
        F.min(F.when(accepted, F.col("received_at"))).alias("accepted_at"), F.count_if(~accepted).alias("failed_replies"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        refused = batch.where("accepted_at IS NULL").select("request")
        write_outbox(documents.join(refused, "request", "left_semi").drop("request"), f"{root}/outbox", batch_id + 1)
        log.write(batch_id, batch, {"answers": batch})
        batch.unpersist()

    run_until_caught_up(answers, handle, f"{root}/checkpoint", "document_delivery", output_mode="update")
    state = F.when(F.col("accepted_at").isNotNull(), "accepted").when(F.col("failed_replies") > 0, "resend").otherwise("unanswered")
    return (documents.join(log.current("answers", ANSWER_SCHEMA), "request", "left")
            .select("service_date", "kind", "order_ref", state.alias("state"), "accepted_at",
                    F.coalesce("failed_replies", F.lit(0)).cast("bigint").alias("failed_replies")))
