"""Pack token sequences of many lengths into fixed windows with little padding.

Documents are cut into pieces of at most one window.  The histogram of piece lengths,
in units of a few tokens, is all the planning needs.  Every combination of up to
``depth`` lengths that fills a window exactly becomes a column of a matrix; non-negative
least squares finds how often to repeat each so that the histogram is used up.  The
repeat counts are rounded down, and what is left over is packed greedily, longest
length first.  The plan is a short table, so Spark assigns pieces to sequences with a
join on (length, rank within that length), whatever the size of the corpus.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galley.llm.text_batches import slices
from galley.operators.common import number_within

# White space as the tokenizer's split pattern sees it, which lacks the \x1c-\x1f of Python's \s.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{_SPACE}]", c))
# A token never reaches from a visible character into white space, so a text can be encoded in these parts.
_PART = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_END_OF_TEXT = "<|endoftext|>"
# Longer runs of white space are encoded without the tokenizer's pattern, which looks back over all of them.
_LONG_SPACE = 1000
# Parts remembered per Python worker, about 60 MB; the store starts anew when full.
_REMEMBERED_PARTS = 400_000


class ByteBpeEncoder:
    """Encodes texts as little-endian 32-bit ids, remembering the ids of parts seen before."""

    def __init__(self, ranks_file: bytes):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks_file.splitlines() if line)}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks,
                                           special_tokens={_END_OF_TEXT: len(ranks)})
        self._known: dict[str, bytes] = {}

    def _encode_part(self, part: str) -> bytes:
        visible = part.lstrip(_SPACES)
        spaces = len(part) - len(visible)
        if spaces > _LONG_SPACE:
            # The last of the white space before a word is split off with the word.
            end = spaces - bool(visible)
            run = self._encoding._encode_single_piece(part[:end])
            return np.array(run, dtype="<u4").tobytes() + (self._encode_part(part[end:]) if visible else b"")
        if _END_OF_TEXT in part:
            ids = self._encoding.encode(part, allowed_special="all")
        else:
            ids = self._encoding.encode_ordinary(part)
        if len(self._known) >= _REMEMBERED_PARTS:
            self._known.clear()
        packed = self._known[part] = np.array(ids, dtype="<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        known, encode_part = self._known.get, self._encode_part
        return b"".join([known(part) or encode_part(part) for part in _PART.findall(text)])


def tokenize_pieces(docs: DataFrame, ranks_path: str, window: int = 2048, end_id: int = 1,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's tokens, followed by ``end_id``, into pieces of at most ``window``.

    Returns ``id_col``, start (tokens of the document before the piece), length,
    doc_tokens and ids (little-endian unsigned 32-bit integers).  A null or empty text
    gives one piece holding only ``end_id``; a null id stays null; repeated rows are
    cut each on their own; other columns are left out.  ``ranks_path`` is the vocabulary
    as a rank file.
    """
    with open(ranks_path, "rb") as handle:
        ranks_file = handle.read()
    last = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpeEncoder(ranks_file)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            rows, starts, lengths, totals, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                packed = encoder.encode(text.as_py() or "") + last
                total = len(packed) // 4
                for start in range(0, total, window):
                    piece = packed[4 * start:4 * (start + window)]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    totals.append(total)
                    ids.append(piece)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                names=[id_col, "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, start bigint, length bigint, doc_tokens bigint, ids binary")


def filling_combinations(units: int, depth: int) -> list[tuple[int, ...]]:
    """Every way to write ``units`` as a sum of at most ``depth`` lengths, longest first."""
    def extend(rest: int, longest: int, parts: int) -> Iterator[tuple[int, ...]]:
        if rest == 0:
            yield ()
        elif parts:
            for first in range(min(rest, longest), -(-rest // parts) - 1, -1):
                for others in extend(rest - first, first, parts - 1):
                    yield first, *others
    return list(extend(units, units, depth))


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least ``|matrix @ x - target|``, by the active-set method."""
    count = matrix.shape[1]
    x, free = np.zeros(count), np.zeros(count, dtype=bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * count):
        gain = np.where(free, -np.inf, matrix.T @ (target - matrix @ x))
        if gain.max(initial=-np.inf) <= tolerance:
            break
        free[int(gain.argmax())] = True
        while True:
            best = np.zeros(count)
            best[free] = np.linalg.lstsq(matrix[:, free], target, rcond=None)[0]
            blocking = free & (best <= tolerance)
            if not blocking.any():
                x = best
                break
            step = np.min(x[blocking] / np.maximum(x[blocking] - best[blocking], tolerance))
            x = np.maximum(x + min(1.0, step) * (best - x), 0)
            free &= ~(blocking & (x <= tolerance))
            x[~free] = 0
            if not free.any():
                return x
    return x


def plan_sequences(histogram: dict[int, int], units: int, depth: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """How often to build which sequence: (lengths, repeats), using up ``histogram`` exactly.

    ``histogram`` counts pieces by length in units, 1 to ``units``.
    """
    left = np.zeros(units + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] += count
    combinations = [c for c in filling_combinations(units, depth) if all(left[length] for length in c)]
    plan = []
    if combinations:
        use = np.zeros((units + 1, len(combinations)))
        for column, combination in enumerate(combinations):
            np.add.at(use[:, column], list(combination), 1)
        repeats = nonnegative_least_squares(use, left.astype(float))
        for column in np.argsort(-repeats, kind="stable"):
            needed = use[:, column].astype(np.int64)
            count = min(int(repeats[column] + 1e-6), int((left[needed > 0] // needed[needed > 0]).min()))
            if count:
                plan.append((combinations[column], count))
                left -= count * needed
    while left.any():
        # Greedy: the longest piece left, then whatever is the longest that still fits.
        needed, room = np.zeros_like(left), units
        while room and (fits := np.flatnonzero((left - needed)[:room + 1] > 0)).size:
            needed[fits[-1]] += 1
            room -= int(fits[-1])
        count = int((left[needed > 0] // needed[needed > 0]).min())
        plan.append((tuple(int(n) for n in np.repeat(np.arange(units + 1), needed)[::-1]), count))
        left -= count * needed
    return plan


def _shares(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Which ranks of each length go to which sequences: one row per length of a planned sequence."""
    shares, taken, sequence = [], {}, 0
    for lengths, repeats in plan:
        for slot, length in enumerate(lengths):
            if slot and lengths[slot - 1] == length:
                continue
            each, start = lengths.count(length), taken.get(length, 0)
            taken[length] = start + each * repeats
            shares.append((length, start, taken[length], each, sequence, slot))
        sequence += repeats
    return shares


def pack_pieces(pieces: DataFrame, order: Sequence[Column], window: int = 2048, unit: int = 16) -> DataFrame:
    """Add sequence_id, and offset within that sequence, to ``pieces`` with a ``length`` of 1 to ``window``.

    Lengths are planned in multiples of ``unit``; offsets use the true lengths and have no
    gaps, so all padding is at a sequence's end.  ``order`` decides which of several pieces
    of one length comes first.  Materialize ``pieces`` if they are costly, as they are read
    more than once.  Columns named like the added ones are replaced.
    """
    spark = pieces.sparkSession
    sized = (pieces.drop("sequence_id", "offset")
             .withColumn("_units", F.ceil(F.col("length") / unit).cast("int")))
    histogram = {r["_units"]: r["count"] for r in sized.groupBy("_units").count().collect()}
    shares = spark.createDataFrame(_shares(plan_sequences(histogram, window // unit)),
                                   "_size int, _low bigint, _high bigint, _each int, _sequence bigint, _first int")
    ranked = number_within(sized, "_units", order, "_rank").withColumn("_rank", F.col("_rank") - 1)
    # A length has a row per planned combination that uses it: hundreds in all, however many pieces there are.
    placed = ranked.join(F.broadcast(shares), (F.col("_units") == F.col("_size")) & (F.col("_rank") >= F.col("_low"))
                         & (F.col("_rank") < F.col("_high")))
    place = F.col("_rank") - F.col("_low")
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("sequence_id", F.col("_sequence") + F.floor(place / F.col("_each")))
            .withColumn("_slot", F.col("_first") + place % F.col("_each"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .drop("_units", "_rank", "_slot", "_size", "_low", "_high", "_each", "_sequence", "_first"))
