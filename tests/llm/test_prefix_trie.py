"""The trie of conversations against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from galley.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, owner string"


def plain_trie(conversations):
    """Node rows of {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    rows, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1,
                       sum(below[c][1] for c in children[node]) + (len(members[node]) - 1) * words)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations():
    """Made-up chat turns: common openings, exact copies, one very long conversation and some without turns."""
    rnd = random.Random(3)
    turns = [("user", "hello there"), ("assistant", "how can I help"), ("user", ""), ("", "fix my code please")]
    found = {n: [rnd.choice(turns) for _ in range(rnd.randint(0, 5))] for n in range(-5, 60)}
    found |= {n: turns[:2] for n in range(100, 200)}
    found[300] = [turns[n % 3] for n in range(700)]
    found[301] = found[300][:650] + [("user", "another end")]
    return found


@pytest.mark.parametrize("width", [8, 1 << 16])
def test_trie_equals_plain_trie(spark, width):
    conversations = made_up_conversations()
    rows = [(c, turn if turn else None, role or None, text or None, "x", "y")
            for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "a turn of no conversation", "x", "y"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, width).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain_trie(conversations)


def test_turn_taken_for_shared_after_one_that_is_not(spark):
    """In a small sketch a single prefix can share its counters with others, while the one before it does not."""
    # Made-up chat turns, all different.
    conversations = {c: [("user", f"question {c} {n}") for n in range(12)] for c in range(40)}
    rows = [(c, n, *turn, "x", "y") for c, turns in conversations.items() for n, turn in enumerate(turns)]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), width=512).collect()
    assert {tuple(r) for r in got} == plain_trie(conversations)


def test_trie_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
