"""Building blocks checked against brute force on small rows built here."""

from pyspark.sql import functions as F

from galley.operators.common import first_per_group, number_within


def test_number_within_spans_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    # Keep the seven range partitions apart, so the large group really spans several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("big", i * 7 % 1000) for i in range(1000)] + [("small", 5), ("small", 1), (None, 3)]
        df = spark.createDataFrame(rows, "g string, v int")
        got = number_within(df, "g", [F.col("v")], "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.v, r.n))
    for group, pairs in by_group.items():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, len(pairs) + 1)), group
    assert len(by_group["big"]) == 1000


def test_first_per_group_matches_sorting(spark):
    rows = [("a", 2, "x"), ("a", None, "y"), ("a", 1, "z"), ("b", 3, "w"), (None, 1, "n"), (None, 0, "m")]
    df = spark.createDataFrame(rows, "k string, o int, c string")
    got = {r.k: r.c for r in first_per_group(df, ["k"], [F.col("o")], ["c"]).collect()}
    # Ascending with nulls first, as Spark sorts.
    assert got == {"a": "y", "b": "w", None: "m"}


def test_number_within_keeps_every_row_under_adaptive_execution(spark):
    """Columns outside the sort key and coalesced partitions must not make numbering and offsets disagree."""
    rows = 120_000
    df = (spark.range(rows).repartition(9)
          .select((F.col("id") % 40).alias("g"), F.hash("id").alias("v"), "id",
                  F.repeat(F.lit("wide "), F.col("id").cast("int") % 50).alias("note")))
    got = number_within(df, "g", [F.col("v"), F.col("id")], "n")
    per_group = got.groupBy("g").agg(F.count("*").alias("rows"), F.countDistinct("n").alias("numbers"),
                                     F.min("n").alias("low"), F.max("n").alias("high")).collect()
    assert len(per_group) == 40
    assert all((r.rows, r.numbers, r.low, r.high) == (3000, 3000, 1, 3000) for r in per_group)
