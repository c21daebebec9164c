"""Turn raw documents into packed training sequences: filter, de-duplicate, redact, pack.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.llm import quality, repeated_passages, secrets, simhash
from galley.llm.corpus_queries import documents, pack_documents
from galley.session import new_run_dir
from galley.sinks import write_and_reload

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects; a null or empty text is rejected."""
    return quality.judge_documents(docs, COLUMNS).where("kept").select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id.

    Rows with the same id count as one document and stay or go together; rows without an
    id stay if nothing in their group has one.
    """
    groups = simhash.near_duplicate_groups(docs.select("doc_id", "text"), radius=2)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select(*COLUMNS)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 200 bytes and more that occur more than once.

    A character cut in two leaves a replacement character.  Documents stay even if no text is left.
    """
    cleaned = repeated_passages.remove_repeated_passages(docs, [c for c in COLUMNS if c != "text"])
    return _with_text(cleaned, F.make_valid_utf8(F.col("kept").cast("string")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return _with_text(secrets.redact_secrets(docs, COLUMNS), F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts' token ids into pieces and place them in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passages", remove_repeats),
    ("secret redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing and rereading each result."""
    docs, folder = documents(spark, sf_dir), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(spark, stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
