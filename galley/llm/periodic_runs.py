"""Find stretches of text that repeat with a fixed period of words, and collapse them.

A run is a stretch of words in which words one period apart are equal, at least two periods
long, that no neighbouring word extends.  Periods below 6 are read off directly.  For longer
ones, at each scale tau = 2, 4, 8, ... a string synchronising set picks positions by the least
hash among the stretches of tau words around them.  The choice depends only on the 2 * tau words
that follow, so a run with a period of 3 * tau to 6 * tau has two chosen positions one period
apart, with equal words after them.  Such pairs propose periods, and each proposal is extended
as far as the words agree.

Where words repeat with a period of a third of tau or less, no position is chosen.  These
regions are runs that smaller scales have found already; where two of them meet, the runs
across the border follow from their common period.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from galley.llm.text_batches import with_text_columns

RUN_TYPE = "struct<start:bigint,length:bigint,period:bigint>"
_SMALL_PERIODS = range(1, 6)
# Two primes below 2**31: products of residues fit 64 bits.
_PRIMES = np.array([[2_147_483_647], [2_147_483_629]], dtype=np.uint64)
_LAST = np.uint64(2**64 - 1)


class _Words:
    """Compares stretches of a word sequence in constant time, by polynomial fingerprints of 62 bits."""

    def __init__(self, ids: np.ndarray, rnd: np.random.Generator):
        self.size = len(ids)
        base = rnd.integers(1 << 20, 1 << 30, size=(2, 1), dtype=np.uint64)
        powers = np.ones((2, 1), dtype=np.uint64)
        while powers.shape[1] <= self.size:
            powers = np.hstack([powers, powers * (powers[:, -1:] * base % _PRIMES) % _PRIMES])
        self._powers = powers[:, :self.size + 1]
        values = rnd.integers(1, 1 << 30, size=(2, int(ids.max(initial=0)) + 1), dtype=np.uint64)[:, ids]
        self._sums = np.zeros((2, self.size + 1), dtype=np.uint64)
        np.cumsum(values * self._powers[:, :-1] % _PRIMES, axis=1, out=self._sums[:, 1:])

    def same(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``left`` equal those from ``right``, which lies behind it."""
        a = (self._sums[:, left + length] - self._sums[:, left]) % _PRIMES
        b = (self._sums[:, right + length] - self._sums[:, right]) % _PRIMES
        return (a * self._powers[:, right - left] % _PRIMES == b).all(axis=0)

    def extend(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """(start, end, period) of the longest stretch around each ``at`` and ``at + period`` with that period."""
        ahead, behind = np.zeros_like(at), np.zeros_like(at)
        for step in (1 << bit for bit in reversed(range(self.size.bit_length()))):
            fits = np.flatnonzero(at + period + ahead + step <= self.size)
            a = at[fits] + ahead[fits]
            ahead[fits[self.same(a, a + period[fits], np.full_like(a, step))]] += step
            fits = np.flatnonzero(behind + step <= at)
            a = at[fits] - behind[fits] - step
            behind[fits[self.same(a, a + period[fits], np.full_like(a, step))]] += step
        return _whole_runs(np.column_stack([at - behind, at + period + ahead, period]))


def _whole_runs(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) at least two periods long; of rows with one extent, the least period."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 2 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _small_runs(ids: np.ndarray, period: int) -> np.ndarray:
    equal = np.zeros(max(len(ids) - period, 0) + 2, dtype=np.int8)
    equal[1:-1] = ids[:-period] == ids[period:] if len(ids) > period else 0
    edges = np.diff(equal)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return np.column_stack([starts, ends + period, np.full_like(starts, period)])


def _across_borders(words: _Words, regions: np.ndarray) -> np.ndarray:
    """Runs of long periods that cross from one highly periodic region into another with the same period."""
    regions = regions[regions[:, 1] - regions[:, 0] >= 9 * regions[:, 2]]
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    left, right = regions[:-1], regions[1:]
    at, periods = [], []
    for (start, _, q), (border, end, _) in zip(*(side[(left[:, 2] == right[:, 2]) & (right[:, 0] <= left[:, 1])].tolist()
                                                 for side in (left, right))):
        shifts = np.arange(q, 2 * q)
        fitting = shifts[words.same(border - shifts, np.full_like(shifts, border), np.full_like(shifts, q))]
        for shift in fitting.tolist():
            # Both regions hold at least one whole period of the run.
            found = np.arange(shift, min(border - start, end - border) + q + 1, q)
            found = found[found >= 9 * q]
            periods.append(found)
            at.append(np.maximum(border - found, start))
    if not at:
        return regions[:0]
    return words.extend(np.concatenate(at), np.concatenate(periods))


def _synchronising_set(names: np.ndarray, tau: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose ``tau`` words, or those ``tau`` further on, have the least name in between.

    ``names`` are hashes of the ``tau`` words from each position; ``periodic`` positions are left out.
    """
    names = np.where(periodic, _LAST, names)
    least, width = names, 1
    while width < tau:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(names) - tau], names[tau:])
    return np.flatnonzero((least != _LAST) & ((names[:-tau] == least) | (names[tau:] == least)))


def _proposals(positions: np.ndarray, contexts: np.ndarray, tau: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``positions`` with equal ``contexts``, 3 to 6 tau apart: the first of each, and the distance."""
    order = np.argsort(contexts, kind="stable")
    positions, contexts = positions[order], contexts[order]
    at, distances, first, step = [], [], np.arange(len(positions)), 1
    while len(first := first[first + step < len(positions)]):
        distance = positions[first + step] - positions[first]
        near = (contexts[first + step] == contexts[first]) & (distance < 6 * tau)
        first, distance = first[near], distance[near]
        far = distance >= 3 * tau
        at.append(positions[first[far]])
        distances.append(distance[far])
        step += 1
    if not at:
        return positions[:0], positions[:0]
    at, distances = np.concatenate(at), np.concatenate(distances)
    order = np.lexsort((at, distances))
    at, distances = at[order], distances[order]
    # Where the contexts of two pairs with one distance touch, both lie in one run.
    new = np.ones(len(at), dtype=bool)
    new[1:] = (distances[1:] != distances[:-1]) | (at[1:] - at[:-1] > 2 * tau)
    return at[new], distances[new]


def find_runs(ids: np.ndarray, longest: int | None = None, seed: int = 0) -> np.ndarray:
    """All runs of a sequence of small integers, as rows (start, end, period) ordered by start.

    ``longest`` bounds the length of a run, where it is known.
    """
    rnd = np.random.default_rng(seed)
    words = _Words(ids, rnd)
    runs = _whole_runs(np.concatenate([_small_runs(ids, p) for p in _SMALL_PERIODS]))
    runs = _whole_runs(np.concatenate([runs, _across_borders(words, runs)]))
    names = rnd.integers(0, 2**64 - 1, size=int(ids.max(initial=0)) + 1, dtype=np.uint64)[ids]
    factors = rnd.integers(0, 2**63, size=2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def joined(parts: np.ndarray, width: int) -> np.ndarray:
        mixed = (parts[:-width] * factors[0] + parts[width:]) * factors[1]
        return mixed ^ (mixed >> np.uint64(32))

    tau, names = 2, joined(names, 1)
    while 6 * tau <= min(len(ids), longest or len(ids)):
        contexts = joined(names, tau)
        edges = np.zeros(len(names) + 1, dtype=np.int64)
        regions = runs[(3 * runs[:, 2] <= tau) & (runs[:, 1] - runs[:, 0] >= tau)]
        np.add.at(edges, regions[:, 0], 1)
        np.add.at(edges, regions[:, 1] - tau + 1, -1)
        chosen = _synchronising_set(names, tau, np.cumsum(edges[:-1]) > 0)
        at, periods = _proposals(chosen, contexts[chosen], tau)
        if len(at):
            runs = _whole_runs(np.concatenate([runs, words.extend(at, periods)]))
        new = runs[(runs[:, 2] >= 3 * tau) & (runs[:, 2] < 6 * tau)]
        if len(new) > 1:
            runs = _whole_runs(np.concatenate([runs, _across_borders(words, new)]))
        tau, names = 2 * tau, contexts
    return runs


def _runs_and_collapsed(texts: Sequence[str], least_words: int) -> list[pa.Array]:
    documents = [t.encode().split() for t in texts]
    sizes = np.array([len(words) + 1 for words in documents], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    # A number of its own ends each document, so no run reaches from one into the next.
    number: dict[bytes, int] = {}
    ids = np.fromiter((n for k, words in enumerate(documents)
                       for n in (*[number.setdefault(w, len(texts) + len(number)) for w in words], k)),
                      dtype=np.int64, count=int(sizes.sum()))
    runs = find_runs(ids, int(sizes.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owners = np.searchsorted(starts, runs[:, 0], side="right") - 1
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    repetitive = set(owners.tolist())
    collapsed = [b" ".join([w for w, keep in zip(words, kept[start:start + len(words)].tolist()) if keep]
                           if k in repetitive else words)
                 for k, (words, start) in enumerate(zip(documents, starts.tolist()))]
    fields = [runs[:, 0] - starts[owners], runs[:, 1] - runs[:, 0], runs[:, 2]]
    structs = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs), pa.array(collapsed, pa.binary()).cast(pa.string())]


def find_periodic_runs(docs: DataFrame, columns: Sequence[str], text_col: str = "text",
                       least_words: int = 12) -> DataFrame:
    """``columns`` of ``docs`` with runs, an array of (start, length, period) in words, and collapsed.

    Words are separated by ASCII white space and numbered from 0; runs of fewer than
    ``least_words`` are left out.  ``collapsed`` is the text with only the first period of each
    run, its words joined by single spaces.  A null or empty text has no runs and an empty
    ``collapsed``.  Null ids, repeated rows and empty tables pass through, and columns named like
    the added ones are replaced.
    """
    def start():
        return lambda texts: _runs_and_collapsed(texts, least_words)

    return with_text_columns(docs, columns, f"runs array<{RUN_TYPE}>, collapsed string", text_col, start)
