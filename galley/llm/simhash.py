"""Group near-duplicate documents by the bit distance of their SimHash fingerprints.

Distinct fingerprints are compared exactly, in tiles, with numpy's exclusive-or and bit
counts.  Fingerprints within a radius also have bit counts within it, in each half of the
bits.  Tiles hold fingerprints with equal counts in both halves, and only pairs of tiles
whose counts differ by no more than the radius ever meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.components import connected_components
from galley.llm.text_batches import with_text_columns
from galley.sinks import materialize

_TILE_ROWS = 16_384
_HALF = 0xFFFFFFFF


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half of their hashes have it.

    A-Z are lowered, words are separated by ASCII white space, and a text with fewer words
    than a shingle is one shingle.  No words give 0.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, joined, last = [0, *ends], b" ".join(words), min(shingle_words, len(words)) - 1
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b - 1], seed) for a, b in zip(starts, ends[last:])], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, columns: Sequence[str], text_col: str = "text",
                     shingle_words: int = 3) -> DataFrame:
    """``columns`` of ``docs`` with fingerprint, as a signed 64-bit integer; a null text counts as empty."""
    def start():
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
                                       .view(np.int64))]

    return with_text_columns(docs, columns, "fingerprint bigint", text_col, start)


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs within ``radius`` bits that connect all such fingerprints of two tiles, without superfluous ones."""
    values, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    group, mine, theirs = np.arange(len(values)), places[:len(left)], places[len(left):]
    links, rows = [], max(1, (1 << 17) // max(len(right), 1))
    for first in range(0, len(left), rows):
        near = np.bitwise_count(left[first:first + rows, None] ^ right[None, :]) <= radius
        for row in np.flatnonzero(near.any(axis=1)):
            me, others = mine[first + row], theirs[near[row]]
            apart = others[group[others] != group[me]]
            if len(apart):
                joined, where = np.unique(group[apart], return_index=True)
                links += [(int(values[me]), int(values[other])) for other in apart[where]]
                group[np.isin(group, joined)] = group[me]
    return links


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the fingerprints of ``distinct`` that connect all pairs within ``radius`` bits."""
    low = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(_HALF))).cast("int")
    cells = distinct.select("fingerprint", low.alias("low"), (F.bit_count("fingerprint") - low).cast("int").alias("high"))
    # At most 33 x 33 counts exist, so this list and the table made from it stay small.
    sizes = {(r["low"], r["high"]): -(-r["count"] // _TILE_ROWS)
             for r in cells.groupBy("low", "high").count().collect()}
    meetings = [(*a, *b, n, m) for a, n in sizes.items() for b, m in sizes.items()
                if a <= b and abs(a[0] - b[0]) + abs(a[1] - b[1]) <= radius]
    spark = distinct.sparkSession
    counts = F.broadcast(spark.createDataFrame([(*cell, n) for cell, n in sizes.items()], "low int, high int, tiles int"))
    near = F.broadcast(spark.createDataFrame(
        meetings, "low int, high int, low2 int, high2 int, tiles_a int, tiles_b int"))
    tiles = (cells.join(counts, ["low", "high"])
             .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
             .groupBy("low", "high", "tile").agg(F.collect_list("fingerprint").alias("members")))
    # Each tile is sent once to every tile that it has to be compared with.
    key = ["low", "high", "tile", "low2", "high2", "tile2"]
    a = (tiles.join(near, ["low", "high"])
         .withColumn("tile2", F.explode(F.sequence(F.lit(0), F.col("tiles_b") - 1)))
         .select(*key, F.col("members").alias("left")))
    b = (tiles.select(F.col("low").alias("low2"), F.col("high").alias("high2"), F.col("tile").alias("tile2"),
                      F.col("members").alias("right")).join(near, ["low2", "high2"])
         .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles_a") - 1)))
         .select(*key, "right"))
    same_cell = (F.col("low") == F.col("low2")) & (F.col("high") == F.col("high2"))
    meeting = a.join(b, key).where(~same_cell | (F.col("tile") <= F.col("tile2"))).select("left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                links = spanning_links(left.values.to_numpy(), right.values.to_numpy(), radius)
                yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in links], pa.int64()),
                                                  pa.array([y for _, y in links], pa.int64())], names=["a", "b"])

    return meeting.mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, radius: int, shingle_words: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint and component_id, the smallest id reachable over links.

    Two documents link if their fingerprints differ in at most ``radius`` bits.  Documents
    without words have fingerprint 0 and link like any other.  A null id is never a
    component_id unless its whole component has none.  Repeated rows stay, and an empty
    table gives no rows.
    """
    prints = materialize(add_fingerprints(docs, [id_col], text_col, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    roots = connected_components(link_fingerprints(distinct, radius))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")
