"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns.  Each turn is reduced to hashes as it is read, and a
prefix to the running sum of its turns' hashes with their places, 128 bits in all, so no text
moves.  A count-min sketch counts the prefixes: two counters per prefix, of which the smaller is never
too low.  Where it is one, the prefix occurs in one conversation only, and so does everything after
it; such tails become nodes where they lie.  Only prefixes that may be shared are shuffled and
grouped exactly, and a sketch too small for its input sends more of them there, with the same result.

Sums over subtrees need no walk through the tree.  Every prefix that a conversation shares with one
of a smaller id comes before all others it has, so one total per conversation gives what the rest
of its path saves from any node on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from galley.sinks import materialize

KEY = ["k1", "k2"]
PARENT = ["p1", "p2"]
_PARTS = ["s1", "s2", "s3", "s4"]
_WORD = r"[^\x20\x09-\x0D]+"
_BITMAP_BITS = 32768


def _running_sums(turns: DataFrame, columns: dict[str, Column], total: str | None = None) -> DataFrame:
    """Replace or add ``columns``, summed over a conversation up to each turn.

    Turns lie in chunks (conv_id, chunk), so a long conversation is summed by many tasks, and
    sums of the chunks before are added.  ``total`` names a column for the last one's sum over all chunks.
    """
    within = Window.partitionBy("conv_id", "chunk").orderBy("turn", "t1", "t2", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = turns.groupBy("conv_id", "chunk").agg(*[F.sum(c).alias(f"_{n}") for n, c in columns.items()])
    offsets = chunks.select("conv_id", "chunk", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}")
                                                  for n in columns],
                            *([F.sum(f"_{[*columns][-1]}").over(Window.partitionBy("conv_id")).alias(total)] if total else []))
    local = turns.withColumns({n: F.sum(c).over(within) for n, c in columns.items()})
    return (local.join(offsets, ["conv_id", "chunk"]).withColumns({n: F.col(n) + F.col(f"_{n}") for n in columns})
            .drop(*[f"_{n}" for n in columns]))


def _key(names: list[str], depth: Column, sums: list[Column]) -> list[Column]:
    return [F.xxhash64(depth, *sums).alias(names[0]), F.xxhash64(*reversed(sums), depth).alias(names[1])]


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the key of the prefix that ends with it, the key of the one before, depth, its words,
    the words up to it, and whether it is the conversation's last."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text).alias("t1"), F.xxhash64(text, F.lit("turn"), role).alias("t2"),
        F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words"))
    chunked = materialize(hashed.repartitionByRange("conv_id", "turn", "t1", "t2")
                          .withColumns({"chunk": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    numbered = _running_sums(chunked, {"depth": F.lit(1)}, total="turns")
    first, second = F.xxhash64("depth", "t1", "t2"), F.xxhash64("t2", "t1", "depth")
    # Halves of 32 bits, so that sums stay within a bigint.
    own = {"o1": first.bitwiseAND(F.lit(0xFFFFFFFF)), "o2": F.shiftrightunsigned(first, 32),
           "o3": second.bitwiseAND(F.lit(0xFFFFFFFF)), "o4": F.shiftrightunsigned(second, 32)}
    summed = _running_sums(numbered.withColumns(own), {**{s: F.col(o) for s, o in zip(_PARTS, own)},
                                                       "words_so_far": F.col("words")})
    return summed.select(
        "conv_id", "depth", *_key(KEY, F.col("depth"), [F.col(s) for s in _PARTS]),
        *_key(PARENT, F.col("depth") - 1, [F.col(s) - F.col(o) for s, o in zip(_PARTS, own)]),
        "words", "words_so_far", (F.col("depth") == F.col("turns")).alias("last"))


def _sketch(found: DataFrame, width: int) -> np.ndarray:
    """One bit per counter of a count-min sketch with two rows of ``width``: whether it counts more than one prefix."""
    counters = F.explode(F.array(F.pmod("k1", F.lit(width)) + 1, F.pmod("k2", F.lit(width)) + width + 1))
    several = found.select(counters.alias("counter")).groupBy("counter").count().where("count > 1")
    bitmaps = several.groupBy(F.bitmap_bucket_number("counter").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("counter")).alias("bits")).collect()
    bits = np.zeros((-(-2 * width // _BITMAP_BITS), _BITMAP_BITS // 8), dtype=np.uint8)
    for row in bitmaps:
        bits[row.block - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.reshape(-1)


def _screened(found: DataFrame, width: int) -> DataFrame:
    """``found`` with shared and parent_shared: false where the sketch proves a prefix to occur once."""
    bits = _sketch(found, width)
    places = [found.columns.index(c) for c in (*KEY, *PARENT, "depth")]
    schema = StructType([*found.schema.fields, StructField("shared", BooleanType()),
                         StructField("parent_shared", BooleanType())])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def several(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            counters = first % width, second % width + width
            return np.logical_and(*(bits[c >> 3] >> (c & 7).astype(np.uint8) & 1 for c in counters))

        for batch in batches:
            k1, k2, p1, p2, depth = (batch.column(c).to_numpy() for c in places)
            # All conversations share the root.
            flags = [pa.array(several(k1, k2)), pa.array(several(p1, p2) | (depth == 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *flags], names=schema.names)

    return found.mapInArrow(screen, schema)


def _joined_digests(endings: DataFrame) -> DataFrame:
    """Per node the SHA-256 of its ``conv_id``s in ascending order, joined by commas, however many there are.

    Ids are joined within ranges first, and the ranges of a node are then hashed one after the other.
    """
    text = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = (endings.repartitionByRange(*KEY, "conv_id").withColumn("chunk", F.spark_partition_id())
              .groupBy(*KEY, "chunk").agg(text.alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])],
                                              names=[*KEY, "ends_sha256"])

        node = state = None
        for batch in batches:
            for k1, k2, ids in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if (k1, k2) != node:
                    if node:
                        yield row()
                    node, state = (k1, k2), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if node:
            yield row()

    ordered = ranges.repartition(*KEY).sortWithinPartitions(*KEY, "chunk").select(*KEY, "ids")
    return ordered.mapInArrow(digest, "k1 bigint, k2 bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = 1 << 22) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, nulls first; those of one number follow an order that depends only on
    their role and text.  A null role or text counts as an empty one, repeated rows are turns of their
    own, and turns without a conv_id are left out.  ``conversations`` (conv_id) adds conversations that
    may have no turns.  Without any conversation there are no nodes.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id), n_convs (members),
    n_children, n_leaves (childless nodes of the subtree), saved_tokens (words of the subtree's nodes, for each
    member but the first) and ends_sha256 (digest of the ids of the members that end here).  ``width`` bounds
    what is sent to every task, a quarter of a byte for each.
    """
    found = materialize(prefixes(turns))
    screened = _screened(found, width)
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    zero = [F.lit(0).cast("bigint")] * 4
    roots = (known.where(F.col("conv_id").isNotNull()).distinct()
             .join(found.where("depth = 1").select("conv_id", F.lit(False).alias("last")), "conv_id", "left")
             .select("conv_id", F.lit(0).cast("bigint").alias("depth"), *_key(KEY, F.lit(0).cast("bigint"), zero),
                     *[F.lit(None).cast("bigint").alias(p) for p in PARENT], F.lit(0).cast("bigint").alias("words"),
                     F.lit(0).cast("bigint").alias("words_so_far"), F.coalesce("last", F.lit(True)).alias("last")))
    shared = materialize(screened.where("shared").select(*found.columns).unionByName(roots))
    single = screened.where("not shared")

    nodes = shared.groupBy(*KEY).agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.min("depth").alias("depth"),
        *[F.min(p).alias(p) for p in PARENT], F.count_if("last").alias("ends"),
        F.min(F.when(F.col("last"), F.col("conv_id"))).alias("first_end"))
    nodes = materialize(nodes)
    to_parent = [F.col(p).alias(k) for p, k in zip(PARENT, KEY)]
    children = (nodes.where("depth > 0").select(*to_parent)
                .unionByName(single.where("parent_shared").select(*to_parent))
                .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_children")))
    nodes = materialize(nodes.join(children, KEY, "left").fillna(0, ["n_children"]))

    own = F.col("conv_id") == F.col("owner")
    paths = shared.join(nodes.select(*KEY, "owner", "n_children"), KEY).groupBy("conv_id").agg(
        F.max(F.when(own, F.lit(0)).otherwise(F.col("words_so_far"))).alias("repeated_words"),
        F.coalesce(F.bool_or(F.when(F.col("last"), own & (F.col("n_children") == 0))), F.lit(True)).alias("leaf"))
    subtrees = shared.join(paths, "conv_id").groupBy(*KEY).agg(
        F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.lit(0), F.col("repeated_words") - F.col("words_so_far") + F.col("words"))).alias("saved_tokens"))
    digests = _joined_digests(shared.where("last").join(nodes.where("ends > 1").select(*KEY), KEY, "left_semi"))
    owners = nodes.select(*[F.col(k).alias(p) for k, p in zip(KEY, PARENT)], F.col("owner").alias("parent_conv_id"))

    def ended_by(conv_id: Column) -> Column:
        """The digest of one id; of the empty text without one."""
        return F.sha2(F.coalesce(conv_id.cast("string"), F.lit("")), 256)

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = (nodes.join(subtrees, KEY).join(digests, KEY, "left").join(owners, PARENT, "left")
             .withColumns({"conv_id": F.col("owner"), "ends_sha256": F.coalesce("ends_sha256", ended_by(F.col("first_end"))),
                           # A parent that the sketch proved to occur once belongs to the same conversation.
                           "parent_conv_id": F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("owner")))}))
    one = F.lit(1).cast("bigint")
    tails = single.select("conv_id", "depth", *PARENT, "parent_shared", one.alias("n_convs"),
                          F.when(F.col("last"), 0).otherwise(1).cast("bigint").alias("n_children"), one.alias("n_leaves"),
                          F.lit(0).cast("bigint").alias("saved_tokens"),
                          ended_by(F.when(F.col("last"), F.col("conv_id"))).alias("ends_sha256"))
    return (inner.select(*columns)
            .unionByName(tails.where("parent_shared").join(owners, PARENT).select(*columns))
            .unionByName(tails.where("not parent_shared").withColumn("parent_conv_id", F.col("conv_id")).select(*columns)))
