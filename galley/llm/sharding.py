"""Split a corpus into shards balanced in bytes, tokens and rows at once.

Documents with equal texts form a group, and a group stays in one shard unless it is
too large for that.  Groups with a noticeable share of the corpus are placed one by
one; all others are first hashed into bundles of several sizes.  That leaves a few
thousand items at any corpus size.  Each is a vector of bytes, tokens and rows, and
goes, largest first, where its dot product with the residual capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.operators.common import number_within
from galley.sinks import materialize

# Bytes decide the balance; tokens and rows follow with less weight.
_WEIGHTS = np.array([1.0, 0.1, 0.1])
# Bundles: this many of each size, every size holding half as much as the one before.
_BUNDLES_PER_SIZE, _BUNDLE_SIZES = 1024, 6
# A group with more than this share of one shard is an item of its own,
# and one with more than the second share is split.
_OWN_ITEM, _SPLIT_ABOVE = 1 / 64, 1 / 2


def place_items(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``sizes`` has a row of bytes, tokens and rows per item."""
    items = sizes / np.maximum(sizes.sum(axis=0), 1) * shards * _WEIGHTS
    residual = np.tile(_WEIGHTS, (shards, 1))
    chosen = np.zeros(len(items), dtype=np.int64)
    for item in np.argsort(-items.sum(axis=1), kind="stable"):
        chosen[item] = int((residual @ items[item]).argmax())
        residual[chosen[item]] -= items[item]
    return chosen


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, tokens, shard (from 0) and slot (gapless from 0 in its shard).

    ``size`` is the UTF-8 length of the text plus 8 for the id.  ``tokens`` counts
    space-separated words.  A null text counts as empty, and all such documents form one
    group.  Null and repeated ids are rows like any other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    sized = materialize(docs.select(
        F.col(id_col), (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), (spaces + 1).cast("bigint").alias("tokens"),
        F.xxhash64(text).alias("_group")))
    measures = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    groups = sized.groupBy("_group").agg(*measures)
    total = sized.agg(*measures).first()
    share = F.greatest(*[F.col(c) * shards / F.lit(max(total[c] or 0, 1)) for c in ("size", "tokens", "rows")])
    # At most three groups per share of _OWN_ITEM, so their number depends on the shards alone.
    large = groups.select("_group", share.alias("share")).where(F.col("share") > _OWN_ITEM).collect()
    bundles, own = _BUNDLES_PER_SIZE * _BUNDLE_SIZES, []
    for r in sorted(large, key=lambda r: r["_group"]):
        parts = int(np.ceil(4 * r["share"])) if r["share"] > _SPLIT_ABOVE else 1
        own.append((r["_group"], bundles + sum(o[2] for o in own), parts))
    own_items = F.broadcast(spark.createDataFrame(own, "_group bigint, first int, parts int"))

    # The top bits of the group's hash choose the bundle's size, the rest the bundle.
    draw = F.pmod(F.col("_group"), F.lit(1 << _BUNDLE_SIZES)) + 1
    level = F.least(F.lit(_BUNDLE_SIZES - 1), F.lit(_BUNDLE_SIZES) - F.ceil(F.log2(draw)))
    bundle = level * _BUNDLES_PER_SIZE + F.pmod(F.shiftright(F.col("_group"), 8), F.lit(_BUNDLES_PER_SIZE))
    part = F.col("first") + F.pmod(F.xxhash64(id_col, "text_crc32"), F.col("parts"))
    items = (sized.join(own_items, "_group", "left")
             .withColumn("_item", F.coalesce(part, bundle).cast("int")).drop("_group", "first", "parts"))
    totals = items.groupBy("_item").agg(*measures).orderBy("_item").collect()
    sizes = np.array([[r["size"], r["tokens"], r["rows"]] for r in totals], dtype=float).reshape(-1, 3)
    chosen = [(r["_item"], int(s)) for r, s in zip(totals, place_items(sizes, shards))]
    placed = items.join(F.broadcast(spark.createDataFrame(chosen, "_item int, shard int")), "_item").drop("_item")
    return (number_within(placed, "shard", [F.col(id_col), F.col("text_crc32")], "slot")
            .withColumn("slot", F.col("slot") - 1))
