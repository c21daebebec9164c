"""Operators that compare documents with each other, against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from galley.llm import components, repeated_passages, sharding, simhash, vector_search
from tests.llm import odd_documents


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    # Small blocks and buckets, so that copies meet across them.
    monkeypatch.setattr(repeated_passages, "_BLOCK_BYTES", 4000)
    monkeypatch.setattr(repeated_passages, "_BUCKET_BYTES", 9000)
    data = odd_documents.rows()
    width, seen = 200, {}
    raw = [(r[1] or "").encode() for r in data]
    for d, text in enumerate(raw):
        for i in range(len(text) - width + 1):
            seen.setdefault(text[i:i + width], []).append((d, i))
    gone = [np.zeros(len(t), dtype=bool) for t in raw]
    for places in seen.values():
        for d, i in places if len(places) > 1 else []:
            gone[d][i:i + width] = True
    expected = sorted((r[0] is None, r[0] or 0, len(t), int(g.sum()), int((np.diff(g, prepend=False) & g).sum()),
                       np.frombuffer(t, np.uint8)[~g].tobytes()) for r, t, g in zip(data, raw, gone))
    got = repeated_passages.remove_repeated_passages(odd_documents.table(spark), ["doc_id", "score"]).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                  for r in got) == expected
    assert sum(r.n_removed for r in got) > 1000


def test_cover_has_every_difference():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(odd_documents.table(spark, []), ["doc_id"]).count() == 0


def find(parents, x):
    while parents[x] != x:
        x = parents[x]
    return x


def test_simhash_groups_equal_brute_force(spark):
    data = odd_documents.rows()
    prints = [simhash.fingerprint(r[1] or "") for r in data]
    parents = list(range(len(data)))
    for i in range(len(data)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                parents[find(parents, i)] = find(parents, j)
    lowest = {}
    for i, r in enumerate(data):
        lowest.setdefault(find(parents, i), []).append(r[0])
    expected = sorted((str(r[0]), min((x for x in lowest[find(parents, i)] if x is not None), default=None))
                      for i, r in enumerate(data))
    got = simhash.near_duplicate_groups(odd_documents.table(spark), radius=3).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == expected
    assert len({c for _, c in expected}) < len(data) - 3


def test_links_connect_a_dense_group():
    values = np.array([1 << i for i in range(64)] + [0], dtype=np.uint64).view(np.int64)
    assert len(simhash.spanning_links(values, values, 2)) == 64


def test_components_of_a_long_chain(spark):
    rnd = random.Random(2)
    order = list(range(40))
    rnd.shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(40), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("block_rows", [65_536, 40])
def test_vector_search_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_search, "_BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(8)
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[4][1]) for i in range(9)]
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6), (None, [1.0] * 6), (450, [0.5, 0.5]),
           (500, [float("inf")] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in
           vector_search.top_matches(df, F.col("vec_id") % 50 == 0, 5).collect()}
    ids = np.array([i for i, _ in vectors])
    whole = np.floor(np.array([v for _, v in vectors], dtype=np.float32).astype(float) * 256).astype(np.int64)
    expected = set()
    for q in range(0, len(ids), 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected |= {(int(ids[q]), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(best)}
    assert got == expected


def test_shards_are_gapless_and_even(spark):
    data = [(i, f"{i} " + "word " * (i * 37 % 90 + 1), "", "", "") for i in range(3000)] + [(i, "copy of one text", "", "", "")
                                                                               for i in range(3000, 5000)]
    got = sharding.shard_documents(odd_documents.table(spark, data), 6).collect()
    sizes, slots = [0] * 6, {}
    for r in got:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == 5000 and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_odd_documents(spark):
    got = sharding.shard_documents(odd_documents.table(spark), 24).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in odd_documents.rows())
    assert {r.size for r in got if r.doc_id == 60} == {8}
    assert sharding.shard_documents(odd_documents.table(spark, []), 24).count() == 0
