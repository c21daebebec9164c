"""Periodic runs against a search of every period at every place."""

import random

import numpy as np
import pytest

from galley.llm.periodic_runs import find_periodic_runs, find_runs
from tests.llm import odd_documents


def plain_runs(words):
    """(start, end, period) of every run, ordered by start."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((*extent, period) for extent, period in found.items())


def made_up_words(rnd):
    """Words with copies of earlier stretches, and pieces of one short cycle that meet out of step."""
    words, cycle = [], [rnd.randrange(3) for _ in range(rnd.randint(1, 5))]
    for _ in range(rnd.randint(0, 8)):
        kind = rnd.random()
        if kind < 0.5:
            first = rnd.randrange(len(cycle))
            words += (cycle * 20)[first:first + rnd.randint(1, 60)]
        elif kind < 0.8:
            first = rnd.randint(0, len(words))
            words += words[first:first + rnd.randint(1, 80)]
        else:
            words += [rnd.randrange(4) for _ in range(rnd.randint(1, 4))]
    return words * rnd.choice([1, 1, 2])


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_plain_search(seed):
    rnd = random.Random(seed)
    for _ in range(100):
        words = made_up_words(rnd)
        assert [tuple(r) for r in find_runs(np.array(words, dtype=np.int64)).tolist()] == plain_runs(words)


def test_many_runs_across_one_border():
    # Two stretches of "0 1 0 1 ..." that meet out of step: every odd length around the border is a run.
    words = [0, 1] * 60 + [0, 0] + [1, 0] * 60
    assert [tuple(r) for r in find_runs(np.array(words)).tolist()] == plain_runs(words)
    assert len(find_runs(np.zeros(300_000, dtype=np.int64))) == 1


def test_runs_of_documents(spark):
    data = odd_documents.rows() + [(90, "x " + "a b c d e f g " * 5 + "a b y", None, None, None)]
    got = {str(r.doc_id): r for r in find_periodic_runs(odd_documents.table(spark, data), ["doc_id", "score"]).collect()}
    for doc_id, text, *_ in data:
        words = (text or "").split()
        runs = [(s, e - s, p) for s, e, p in plain_runs(words) if e - s >= 12] if len(words) < 2000 else [(0, 5000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        found = got[str(doc_id)]
        assert [tuple(r) for r in found.runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        assert found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert [tuple(r) for r in got["90"].runs] == [(1, 37, 7)] and got["90"].collapsed == "x a b c d e f g y"
    assert find_periodic_runs(odd_documents.table(spark, []), ["doc_id"]).count() == 0
