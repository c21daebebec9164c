"""Jobs that apply each operator to its whole table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.llm import (licenses, packing, periodic_runs, quality, quality_classifier, repeated_passages, secrets,
                        sentencepiece_codec, sharding, simhash, toxicity, vector_search)
from galley.session import new_run_dir
from galley.sinks import materialize, write_and_reload


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return packing.tokenize_pieces(docs, tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of each piece of each document, and its place in training sequences of 2048 tokens.

    A sequence is the ids of its pieces, one after the other by offset.
    """
    spark = docs.sparkSession
    numbered = _pieces(docs, tokenizer_dir).withColumn("piece", F.monotonically_increasing_id())
    stored = write_and_reload(spark, numbered, f"{new_run_dir(spark, 'packing')}/pieces")
    # Planning sorts the pieces more than once, so the ids, nearly all of the bytes, join them only afterwards.
    placed = packing.pack_pieces(stored.drop("ids"), [F.col("doc_id"), F.col("start")])
    return placed.join(stored.select("piece", "ids"), "piece").drop("piece")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of all documents lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = _pieces(documents(spark, tables_dir), tokenizer_dir)
    placed = materialize(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return packing.pack_pieces(placed, [F.col("doc_id"), F.col("start")])


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal size."""
    placed = sharding.shard_documents(documents(spark, tables_dir), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts that describe every document's text, and whether the quality rules keep it."""
    return quality.judge_documents(documents(spark, tables_dir), ["doc_id"])


def sentencepiece_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    coded = sentencepiece_codec.encode_and_decode(
        documents(spark, tables_dir), tokenizer_path("piece_bpe_32k.model", tokenizer_dir), ["doc_id"])
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secrets.find_secrets(documents(spark, tables_dir), ["doc_id"])
    spans = F.col("secrets")

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(of):
        return F.concat_ws(",", F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    base = F.filter(spans, lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being toxic, learned from labelled documents that are not held out."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    scorer = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.score_documents(docs, scorer, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over 3-word shingles and its group of near duplicates, 2 bits apart at most."""
    groups = simhash.near_duplicate_groups(documents(spark, tables_dir), radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best other vectors for every 50th vector id."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return vector_search.top_matches(vectors, F.col("vec_id") % 50 == 0, 5)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cleaned = repeated_passages.remove_repeated_passages(documents(spark, tables_dir), ["doc_id"])
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in every document, with its place and how much of the usual wording it has."""
    return licenses.scan_licenses(documents(spark, tables_dir), ["doc_id"])


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run, and digests of all its runs and of its text with them collapsed.

    Of equally long runs the first counts, then the one with the shortest period.
    """
    found = periodic_runs.find_periodic_runs(docs, ["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being good text, learned from labelled good documents that are not held out."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    model = quality_classifier.train(docs, labels.where(~held_out))
    scored = quality_classifier.score_documents(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
