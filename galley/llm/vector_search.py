"""Exact top-k inner products with a bit-sliced index.

Vectors are quantised to integers and stored in blocks as bitmaps, one per component and
bit.  A query's scores over a block are the weighted sum of those bitmaps, computed with
full adders on whole bitmaps.  The best rows are then selected from the most significant
bitmap of the sum downward, and rows that tie at the boundary are resolved by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galley.sinks import materialize

# Rows per block, and the tasks to use at least: where there are fewer blocks, several tasks share one's queries.
_BLOCK_ROWS, _MIN_TASKS = 65_536, 8


def _slices(values: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of non-negative integers, least significant bit first."""
    width = max(int(values.max(initial=0)).bit_length(), 1)
    padded = np.zeros(-(-len(values) // 64) * 64, dtype=np.int64)
    padded[:len(values)] = values
    return [np.packbits((padded >> bit) & 1 == 1, bitorder="little").view("<u8") for bit in range(width)]


class BitSlicedBlock:
    """The index of one block: ids in ascending order and, per component, its bitmaps."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order].astype(np.int64)
        self._low, self._high = vectors.min(axis=0), vectors.max(axis=0)
        self._rising = [_slices(column - low) for column, low in zip(vectors.T, self._low)]
        # A negative weight turns into a positive one on the distance from the maximum.
        self._falling = [_slices(high - column) for column, high in zip(vectors.T, self._high)]
        self._all = _slices(np.ones(len(ids), dtype=np.int64))[0]

    def _sum(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of every row's score, less a constant, by adding bitmaps of equal weight three at a time."""
        waiting: list[list[np.ndarray]] = [[] for _ in range(64)]
        for weight, rising, falling in zip(query.tolist(), self._rising, self._falling):
            slices, weight = (rising, weight) if weight > 0 else (falling, -weight)
            for shift in range(weight.bit_length()):
                if weight >> shift & 1:
                    for bit, bitmap in enumerate(slices):
                        waiting[shift + bit].append(bitmap)
        result = []
        for level, bitmaps in enumerate(waiting):
            while len(bitmaps) > 1:
                a, b = bitmaps.pop(), bitmaps.pop()
                half = a ^ b
                if bitmaps:
                    c = bitmaps.pop()
                    carry, half = (a & b) | (half & c), half ^ c
                else:
                    carry = a & b
                bitmaps.insert(0, half)
                waiting[level + 1].append(carry)
            result.append(bitmaps[0] if bitmaps else np.zeros_like(self._all))
        while len(result) > 1 and not result[-1].any():
            result.pop()
        return result

    def best(self, query_id: int, query: np.ndarray, count: int) -> list[tuple[int, int]]:
        """(id, score) of the ``count`` best rows, ties to smaller ids, leaving out rows with the query's id."""
        total = self._sum(query)
        tied = self._all.copy()
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            tied[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        chosen, wanted = np.zeros_like(tied), count
        for bitmap in reversed(total):
            upper = tied & bitmap
            found = int(np.bitwise_count(upper).sum())
            if found > wanted:
                tied = upper
            else:
                chosen, tied, wanted = chosen | upper, tied & ~bitmap, wanted - found
                if not wanted:
                    break
        rows = np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little")).tolist()
        if wanted:
            rows += np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))[:wanted].tolist()
        constant = int(np.where(query > 0, query * self._low, query * self._high).sum())
        scores = [constant + sum((int(b[row // 64]) >> row % 64 & 1) << bit for bit, b in enumerate(total))
                  for row in rows]
        return [(int(self.ids[row]), score) for row, score in zip(rows, scores)]


def top_matches(vectors: DataFrame, is_query: Column, count: int, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """Per query row the ``count`` other rows with the highest inner product: query_id, rank, id and score.

    Components become ``floor(scale * x)``, and ``score`` is the exact integer product.
    Ties go to the smaller id.  Rows with a null id or vector, or null or non-finite
    components, take no part, nor do vectors of another length than the query's.  A row
    with the query's own id is never its match.  An empty table gives no rows.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = materialize(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
                         .select(F.col(id_col).cast("bigint").alias("id"), whole.alias("v"),
                                 F.coalesce(is_query, F.lit(False)).alias("asks")))
    blocks = max(1, -(-usable.count() // _BLOCK_ROWS))
    lanes = -(-_MIN_TASKS // blocks)
    block, lane = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit("lane")), F.lit(lanes))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def sent(rows: DataFrame, block: Column, lane: Column, asks: bool) -> DataFrame:
        placed = rows.select("id", "v", block.alias("block"), lane.alias("lane"))
        return placed.select((F.col("block") * lanes + F.col("lane")).cast("int").alias("part"), F.lit(asks).alias("asks"), "id", "v")

    # Each task reads the rows of its block first and then answers the queries as they come.
    meeting = (sent(usable, block, every(lanes), False)
               .unionByName(sent(usable.where("asks"), every(blocks), lane, True))
               .repartitionById(blocks * lanes, "part").sortWithinPartitions("part", "asks"))

    def by_length(rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length of vectors, ids and vectors of that length."""
        ids, lists = rows.column("id").to_numpy(), rows.column("v")
        lengths = pa.compute.list_value_length(lists).to_numpy()
        for n in np.unique(lengths[lengths > 0]).tolist():
            yield n, ids[lengths == n], lists.filter(pa.array(lengths == n)).flatten().to_numpy().reshape(-1, n)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stored, index = None, {}, {}
        for batch in batches:
            keys = 2 * batch.column("part").to_numpy().astype(np.int64) + batch.column("asks").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                here, asks = divmod(int(keys[first]), 2)
                if here != part:
                    part, stored, index = here, {}, {}
                found = []
                for length, ids, values in by_length(batch.slice(first, last - first)):
                    if not asks:
                        stored.setdefault(length, []).append((ids, values))
                        continue
                    if length in stored:
                        index[length] = BitSlicedBlock(*map(np.concatenate, zip(*stored.pop(length))))
                    if length in index:
                        found += [(int(q), i, s) for q, v in zip(ids, values) for i, s in index[length].best(int(q), v, count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[k] for f in found], pa.int64()) for k in range(3)], names=["query_id", "id", "score"])

    matches = meeting.mapInArrow(search, "query_id bigint, id bigint, score bigint")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (matches.withColumn("rank", ranked).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
