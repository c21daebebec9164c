"""Remove passages that occur more than once in a corpus, by sorting suffixes to a bounded depth.

Only strings of ``width`` bytes matter, so suffixes are ordered no deeper than that:

1. Suffixes at a difference cover of the positions are sorted by their first bytes and
   named.  For any two positions in a corpus there is a shift below the cover's period that
   takes both into the cover, so two equal strings always share a sampled name.
2. Names that occur once settle all suffixes around them.  The rest are merged: every
   suffix near a shared name is sorted by its first ``width`` bytes.
3. Equal neighbours in that order are strings that start at two places.

Sorting runs on 64-bit fingerprints of the bytes.  Documents travel in blocks, near copies
together, and a block sends each fingerprint once.  Replies are one bit per fingerprint.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PERIOD = 73
# The powers of 2 modulo 73: every difference modulo 73 occurs between two of them.
COVER = tuple(sorted({pow(2, k, PERIOD) for k in range(9)}))
_BLOCK_BYTES, _BUCKET_BYTES = 4 << 20, 16 << 20
# Near copies with a larger share of the corpus than this are spread over several blocks.
_LARGE_SHARE = 1 / 65_536
_NAMES, _STRINGS = 0, 1
_BITS = {_NAMES: 48, _STRINGS: 64}
_BASE = 0x9E3779B97F4A7C15


class Fingerprints:
    """64-bit fingerprints of the bytes from any position on, from one running polynomial sum."""

    def __init__(self, data: np.ndarray):
        digits = np.random.default_rng(73).integers(1, 2**63, 256, dtype=np.uint64)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(digits[data] * self._powers(_BASE, len(data)), out=self._sums[1:])
        # An odd base has an inverse modulo 2**64, which takes a sum back to the power it would start at.
        self._inverse = self._powers(pow(_BASE, -1, 2**64), len(data))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        powers = np.full(count, base, dtype=np.uint64)
        powers[:1] = 1
        return np.cumprod(powers, out=powers)

    def of(self, places: np.ndarray, length: int) -> np.ndarray:
        found = (self._sums[places + length] - self._sums[places]) * self._inverse[places]
        found ^= found >> np.uint64(31)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(29))


class Block:
    """The texts of one block, laid end to end, and what is asked about them."""

    def __init__(self, texts: Sequence[bytes], width: int):
        self.width = width
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self._fingerprints = Fingerprints(self.data)
        self._room = np.repeat(self.ends, lengths) - np.arange(len(self.data))

    def _question(self, places: np.ndarray, length: int, kind: int) -> tuple:
        """The places asked about, their distinct keys in order, each place's key, and which keys recur here."""
        keys = self._fingerprints.of(places, length) >> np.uint64(64 - _BITS[kind])
        distinct, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return places, distinct, which, counts > 1

    def names(self) -> tuple:
        """Question 1: does the start of this sampled suffix occur elsewhere?"""
        length = self.width - PERIOD + 1
        sampled = np.zeros(PERIOD, dtype=bool)
        sampled[list(COVER)] = True
        offset = np.arange(len(self.data)) - np.repeat(self.starts, self.ends - self.starts)
        return self._question(np.flatnonzero(sampled[offset % PERIOD] & (self._room >= length)), length, _NAMES)

    def strings(self, shared: np.ndarray) -> tuple:
        """Question 2: does this whole string occur elsewhere?  Asked where a sampled name is shared."""
        edges = np.zeros(len(self.data) + 1, dtype=np.int32)
        first = shared - PERIOD + 1
        edges[0] += int((first < 0).sum())
        edges[first[first >= 0]] += 1
        edges[shared + 1] -= 1
        near = np.cumsum(edges[:-1]) > 0
        return self._question(np.flatnonzero(near & (self._room >= self.width)), self.width, _STRINGS)

    def covered(self, found: np.ndarray) -> np.ndarray:
        """Which bytes lie in a string that starts at one of the places ``found``."""
        edges = np.zeros(len(self.data) + 1, dtype=np.int32)
        edges[found] += 1
        edges[found + self.width] -= 1
        return np.cumsum(edges[:-1]) > 0


def _ask(question: tuple, block: int, kind: int, buckets: int) -> pa.Table:
    """One row per bucket of keys, the highest byte of all keys first, since it hardly changes."""
    _, keys, _, _ = question
    limits = np.array([(b << _BITS[kind]) // buckets for b in range(buckets)], dtype=np.uint64)
    bounds = np.append(np.searchsorted(keys, limits), len(keys))
    filled = np.flatnonzero(np.diff(bounds))
    wide = keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _BITS[kind] // 8:]
    return pa.table({"bucket": pa.array(filled, pa.int32()), "block": pa.array([block] * len(filled), pa.int32()),
                     "keys": pa.array([wide[bounds[b]:bounds[b + 1]].T.tobytes() for b in filled], pa.binary())})


def _answer(kind: int):
    """Per bucket: which keys were sent by more than one block, as one bit per key."""
    size = _BITS[kind] // 8

    def answer(messages: pa.Table) -> pa.Table:
        parts = []
        for keys in messages["keys"]:
            planes = np.frombuffer(keys.as_buffer(), dtype=np.uint8).reshape(size, -1)
            wide = np.zeros((planes.shape[1], 8), dtype=np.uint8)
            wide[:, 8 - size:] = planes.T
            parts.append(wide.view(">u8").ravel().astype(np.uint64))
        keys = np.concatenate(parts)
        order = np.argsort(keys)
        equal = keys[order][1:] == keys[order][:-1]
        shared = np.zeros(len(keys), dtype=bool)
        shared[order[1:][equal]] = True
        shared[order[:-1][equal]] = True
        pieces = np.split(shared, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"block": messages["block"], "kind": pa.array([kind] * len(parts), pa.int32()),
                         "bucket": messages["bucket"],
                         "bits": pa.array([np.packbits(p).tobytes() for p in pieces], pa.binary()),
                         "n": pa.array([len(p) for p in pieces], pa.int32())})
    return answer


def _settle(question: tuple, replies: pa.Table, kind: int) -> np.ndarray:
    """The places whose key occurs more than once, here or in another block."""
    places, _, which, recurring = question
    rows = sorted((r for r in replies.to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])
    bits = [np.unpackbits(np.frombuffer(r["bits"], dtype=np.uint8), count=r["n"]) for r in rows]
    return places[(np.concatenate(bits).astype(bool) | recurring)[which]] if bits else places[:0]


def remove_repeated_passages(docs: DataFrame, columns: Sequence[str], width: int = 200, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with n_bytes, n_removed, n_spans and kept (the remaining UTF-8 bytes).

    A byte goes if it lies in a string of ``width`` bytes that also starts anywhere else in
    the corpus, in the same document or another; overlaps count, and strings never cross
    documents.  All copies go, the first one included.  A null text counts as empty.  Null
    and repeated ids are rows like any other, an empty table gives no rows, and columns
    named like the added ones are replaced.
    """
    spark = docs.sparkSession
    added = StructType.fromDDL("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    names = [c for c in dict.fromkeys(columns) if c not in added.names]
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Near copies mostly share their longest lines, so the least hash of those brings them together.
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) >= 40)
    sketch = F.coalesce(F.array_min(F.transform(lines, lambda line: F.xxhash64(line))), F.xxhash64(text))
    size = F.octet_length(text).cast("bigint")
    sizes = docs.select(sketch.alias("sketch"), size.alias("size")).groupBy("sketch").agg(F.sum("size").alias("size"))
    total = docs.agg(F.sum(size)).first()[0] or 0
    blocks, buckets = -(-total // _BLOCK_BYTES) or 1, -(-total // _BUCKET_BYTES) or 1
    large = [(r["sketch"], -(-r["size"] // _BLOCK_BYTES)) for r in
             sizes.where(F.col("size") > max(total * _LARGE_SHARE, _BLOCK_BYTES)).collect()]
    parts = F.broadcast(spark.createDataFrame(large, "sketch bigint, parts bigint"))
    spread = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0))
    texts = (docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)], F.col(id_col).alias("id"),
                         text.cast("binary").alias("raw"), sketch.alias("sketch"))
             .join(parts, "sketch", "left")
             .withColumn("block", F.pmod(F.xxhash64("sketch", spread), F.lit(blocks)).cast("int"))
             .drop("sketch", "parts"))

    def load(table: pa.Table) -> tuple[pa.Table, Block]:
        """The block's rows in an order that does not depend on how they arrived."""
        ids, raw = table["id"].to_pylist(), table["raw"].to_pylist()
        order = sorted(range(len(raw)), key=lambda i: (ids[i] is None, ids[i] if ids[i] is not None else 0, raw[i]))
        return table.take(pa.array(order, pa.int64())), Block([raw[i] for i in order], width)

    def ask_names(table: pa.Table) -> pa.Table:
        return _ask(load(table)[1].names(), table["block"][0].as_py(), _NAMES, buckets)

    def ask_strings(table: pa.Table, replies: pa.Table) -> pa.Table:
        _, block = load(table)
        shared = _settle(block.names(), replies, _NAMES)
        return _ask(block.strings(shared), table["block"][0].as_py(), _STRINGS, buckets)

    def finish(table: pa.Table, replies: pa.Table) -> pa.Table:
        rows, block = load(table)
        shared = _settle(block.names(), replies, _NAMES)
        gone = block.covered(_settle(block.strings(shared), replies, _STRINGS))
        removed, spans, kept = [], [], []
        for start, end in zip(block.starts, block.ends):
            own = gone[start:end]
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            kept.append(block.data[start:end][~own].tobytes())
        return pa.table([*[rows[f"c{i}"] for i in range(len(names))],
                         pa.array(block.ends - block.starts, pa.int64()), pa.array(removed, pa.int64()),
                         pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=[*names, *added.names])

    message, reply = "bucket int, block int, keys binary", "block int, kind int, bucket int, bits binary, n int"
    result = StructType([docs.schema[c] for c in names] + added.fields)
    by_block = texts.groupBy("block")
    name_replies = by_block.applyInArrow(ask_names, message).groupBy("bucket").applyInArrow(_answer(_NAMES), reply)
    string_replies = (by_block.cogroup(name_replies.groupBy("block")).applyInArrow(ask_strings, message)
                      .groupBy("bucket").applyInArrow(_answer(_STRINGS), reply))
    return by_block.cogroup(name_replies.unionByName(string_replies).groupBy("block")).applyInArrow(finish, result)
