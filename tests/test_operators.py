"""Operators checked against brute-force versions on rows built here, hot keys included."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from stowage.operators.graph import connected_components
from stowage.operators.sequence import trailing_count, with_previous
from stowage.plans.retail import association_rules, frequent_itemsets

HOUR = 3_600_000


def _events(n=4000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}"
        # Times cluster so that some keys leave whole hours empty and repeat instants.
        t = rnd.choice([rnd.randrange(0, 50 * HOUR), rnd.randrange(0, 5) * HOUR])
        rows.append((i, key, t, rnd.choice([None, 1, 2, 3])))
    return rows


def test_with_previous_matches_sorted_scan(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id long, k string, t long, v int")
    got = with_previous(df, ["k"], ["t", "id"], ["id", "v"], F.floor(F.col("t") / HOUR))
    got = {r.id: (r.prev_id, r.prev_v, r._has_prev) for r in got.collect()}
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[1]].append(r)
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: (r[2], r[0]))
        for i, r in enumerate(key_rows):
            want = (key_rows[i - 1][0], key_rows[i - 1][3], True) if i else (None, None, False)
            assert got[r[0]] == want


def test_with_previous_breaks_order_ties_by_the_other_columns(spark):
    rows = _events(seed=5)
    df = spark.createDataFrame(rows, "id long, k string, t long, v int").repartition(5)
    out = with_previous(df, ["k"], ["t"], ["id"], F.floor(F.col("t") / HOUR)).collect()
    assert sorted(r.id for r in out) == sorted(r[0] for r in rows)
    got = {r.id: (r.prev_id, r._has_prev) for r in out}
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[1]].append(r)
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: (r[2], r[0]))
        for i, r in enumerate(key_rows):
            assert got[r[0]] == ((key_rows[i - 1][0], True) if i else (None, False))


def test_trailing_count_matches_brute_force(spark):
    rows = _events(seed=7)
    df = spark.createDataFrame(rows, "id long, k string, t long, v int")
    got = {r.id: r.n for r in trailing_count(df, ["k"], "t", HOUR, "n").collect()}
    for r in rows:
        want = sum(1 for o in rows if o[1] == r[1] and r[2] - HOUR <= o[2] <= r[2])
        assert got[r[0]] == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    links = [(f"a{rnd.randrange(300)}", f"ip{rnd.randrange(200)}") for _ in range(500)]
    # One hub shared by many nodes, a long chain, a null hub and a null node.
    links += [(f"a{i}", "shared") for i in range(0, 300, 7)]
    links += [(f"c{i}", f"chain{i}") for i in range(30)] + [(f"c{i + 1}", f"chain{i}") for i in range(29)]
    links += [("lonely", None), (None, "ip1")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    hubs = defaultdict(list)
    for node, hub in links:
        if node is not None and hub is not None:
            hubs[hub].append(node)
            find(node)
    for nodes in hubs.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {n: min(group) for group in members.values() for n in group}
    df = spark.createDataFrame(links, "node string, hub string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_frequent_itemsets_and_rules_match_brute_force(spark):
    rnd = random.Random(2)
    products = [f"P{i}" for i in range(12)] + ["p1"]
    rows = []
    for t in range(400):
        basket = rnd.sample(products, rnd.randrange(1, 5))
        if rnd.random() < 0.3:
            basket += ["P0", "P1"]
        rows += [(f"T{t}", p) for p in basket]
    rows += [("T0", "P0"), (None, "P3"), ("T1", None)]
    items = spark.createDataFrame(rows, "transactionId string, productId string")
    sets, n = frequent_itemsets(items, min_share=0.02, min_count=2)
    baskets = defaultdict(set)
    for t, p in rows:
        if t is not None and p is not None:
            baskets[t].add(p)
    assert n == len(baskets)
    threshold = max(2, -(-2 * n // 100))
    counts = defaultdict(int)
    for b in baskets.values():
        for k in range(1, len(b) + 1):
            for combo in combinations(sorted(b), k):
                counts[combo] += 1
    want = {combo: c for combo, c in counts.items() if c >= threshold}
    got = {tuple(r["items"]): r.freq for r in sets.collect()}
    assert got == want
    rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.support, r.lift)
             for r in association_rules(sets, n, 0.05).collect()}
    expect = {}
    for combo, c in want.items():
        if len(combo) < 2:
            continue
        for y in combo:
            ante = tuple(x for x in combo if x != y)
            conf = c / want[ante]
            if conf >= 0.05:
                expect[(ante, y)] = (conf, c / n, conf / (want[(y,)] / n))
    assert rules.keys() == expect.keys()
    for k, v in expect.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(rules[k], v))
