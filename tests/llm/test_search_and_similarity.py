"""Ranked search, hard negatives and MinHash groups against brute-force versions, on small made-up tables with odd rows."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.llm import hard_negatives, lexical_search, minhash

WORDS = [a + b for a in "river stone window garden market letter".split() for b in ("", "s", "ed", "ing", "less", "ful", "er", "ly")]


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, weights=[1 / (k + 1) for k in range(len(WORDS))], k=n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: ordinary ones, copies, chains of edited copies, very short and long ones, and none."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(5, 90)) for _ in range(60)]
    chain = rng.choices(WORDS, k=120)
    for _ in range(40):  # each version changes a few words of the one before
        chain[rng.randrange(120)] = rng.choice(WORDS)
        texts.append(" ".join(chain))
    return [*texts, texts[0], texts[0].upper(), sentence(rng, 30_000), None, "", " \n\t", "one", "One", "a b", "ñandú Ñandú 😀\x0bx", "- , !"]


# ------------------------------------------------------------ ranked search


def plain_terms(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return [w.translate(lower) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_ranking(docs, queries, k):
    counts = [collections.Counter(plain_terms(t)) for _, t in docs]
    lengths = [sum(c.values()) for c in counts]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    out = []
    for name, query in queries:
        scores = [0] * len(docs)
        for term in set(plain_terms(query)):
            holding = sum(term in c for c in counts)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
            for i, c in enumerate(counts):
                if c[term]:
                    m = 100 - 50 + 50 * lengths[i] * n_docs // total
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 20 * m))
        best = sorted((-s, d[0]) for s, d in zip(scores, docs) if s > 0)[:k]
        out += [(name, r + 1, d, -s) for r, (s, d) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize(("block_terms", "shard_rows", "k"), [(8192, 4096, 50), (10, 7, 3)])
def test_search_matches_a_plain_ranking(spark, texts, monkeypatch, block_terms, shard_rows, k):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "SHARD_ROWS", shard_rows)
    docs, queries = list(enumerate(texts)), [(i, t) for i, t in enumerate([*texts[:12], None, "", "unknown", "rivers Rivers STONE", "rivers stone"])]
    got = lexical_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("score", F.lit("own")),
        spark.createDataFrame(queries, "item_id long, text string"), k=k,
    )
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, queries, k)


def test_search_stops_before_the_end_of_long_lists():
    rng = np.random.default_rng(1)
    rows = 4000
    term, doc = np.repeat([0, 1], rows), np.tile(np.arange(rows), 2)
    impact = (10**6 / (1 + np.concatenate([np.argsort(np.argsort(-rng.random(rows))) for _ in range(2)]))).astype(np.int64)
    shard = lexical_search.Shard(rows, term, doc, impact)
    docs, scores, looked_up = shard.best(np.array([0, 1]), 5, 1)
    total = impact[:rows] + impact[rows:]
    assert list(docs) == list(np.lexsort((np.arange(rows), -total))[:5]) and list(scores) == sorted(total)[::-1][:5]
    assert looked_up < rows / 10


def test_search_takes_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    for docs, queries in ((none, some), (some, none), (none, none)):
        assert lexical_search.search(docs, queries, query_id="doc_id").count() == 0


# ------------------------------------------------------------ hard negatives


def plain_negatives(rows, anchors, positives=5, negatives=10):
    def whole(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and whole(v)]
    out = []
    for a in (r for r in rows if anchors(r[0])):
        scored = sorted((-sum(x * y for x, y in zip(a[2], r[2])), r[0], r[1]) for r in rows if r is not a)
        for p, positive, _ in [s for s in scored if s[2] == a[1]][:positives]:
            fit = [s for s in scored if s[2] != a[1] and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a[0], positive, rank + 1, s[1], -p, -s[0]) for rank, s in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize(("tree_rows", "block", "leaf"), [(8192, 8192, 256), (90, 11, 8)])
def test_negatives_match_a_plain_search(spark, monkeypatch, tree_rows, block, leaf):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", block)
    order = hard_negatives.tile_order
    monkeypatch.setattr(hard_negatives, "tile_order", lambda labels, vectors: order(labels, vectors, leaf))
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.normal(size=6) / 2).round(2).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, [0.5] * 6) for i in range(60)]  # one very common vector
    rows += [(400, None, [1.0] * 6), (401, 1, None), (410, 1, [1.0, None] * 3), (420, 1, [float("nan")] * 6), (430, 1, [float("inf")] * 6)]
    rows += [(440, 1, []), (450, 2, [0.25, -0.5]), (460, 7, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit(0))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_negatives_of_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0


def test_search_leaves_out_boxes_without_better_rows(monkeypatch):
    """Rows in far clusters aren't scored."""
    rng = np.random.default_rng(2)
    vectors = np.repeat(np.eye(8) * 100, 500, axis=0) + rng.integers(0, 5, (4000, 8))
    rows = np.arange(4000)
    merged = []
    merge = hard_negatives._merge
    monkeypatch.setattr(hard_negatives, "_merge", lambda *a: (merged.append(len(a[2])), merge(*a)))
    queries = hard_negatives.Queries(vectors[:1], np.array([0]), rows[:1], np.array([-np.inf]), np.array([np.inf]))
    scores, found = hard_negatives.search(queries, rows, rows, np.zeros(4000, np.int64), vectors, 5, True)
    want = np.lexsort((rows[1:], -(vectors[1:] @ vectors[0])))[:5] + 1
    assert list(found[0]) == list(want) and len(merged) <= 4


# ------------------------------------------------------------ MinHash groups


def plain_groups(docs):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    leader = {r: min(d[0] for d, x in zip(docs, root) if x == r) for r in set(root)}
    return sorted((d[0], len(s), leader[r], d[0] == leader[r]) for d, s, r in zip(docs, sets, root))


@pytest.mark.parametrize("tile_rows", [1024, 5])
def test_groups_match_a_plain_comparison(spark, texts, monkeypatch, tile_rows):
    monkeypatch.setattr(minhash, "TILE_ROWS", tile_rows)
    docs = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("node", F.lit("own"))
    got = minhash.near_duplicate_sets(table)
    assert sorted(map(tuple, got.collect())) == plain_groups(docs)


def test_groups_of_no_rows_and_of_rows_without_ids(spark):
    assert minhash.near_duplicate_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e"), (5, "a b c d e"), (None, "x")], "doc_id long, text string")
    got = minhash.near_duplicate_sets(rows).collect()
    assert collections.Counter((r["doc_id"], r["component_id"], r["kept"]) for r in got) == {(None, 5, False): 1, (5, 5, True): 1, (None, None, False): 1}


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(0)
    for size in (3, 40, 4000):
        same = rng.integers(0, 2**63, size * 4).astype(np.uint64)
        a, b = (np.unique(np.append(same, rng.integers(0, 2**63, size).astype(np.uint64))) for _ in range(2))
        values = minhash.signatures([a, b, a[:0]], 4096)
        assert abs((values[0] == values[1]).mean() - 4 / 6) < (0.35 if size == 3 else 0.06)
        assert not values[2].any()
