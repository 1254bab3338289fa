"""Basket jobs without a SQL formulation, checked against brute force on the same tables."""

import numpy as np
import pytest

BASKETS = """
SELECT DISTINCT i.order_id, i.product_id FROM order_items i
JOIN (SELECT DISTINCT order_id FROM shop_orders WHERE status IN ('paid', 'shipped')) o ON i.order_id = o.order_id
WHERE i.product_id IN (SELECT product_id FROM products)
"""
PAIRS = f"""
WITH b AS ({BASKETS})
SELECT x.product_id, y.product_id, COUNT(*) FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2
"""


def components_by_union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        for x in members:
            out[x] = (min(members), len(members))
    return out


def pagerank_by_power_iteration(pairs, damping=0.85):
    nodes = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    index = {p: i for i, p in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, n in pairs:
        w[index[a], index[b]] = n
        w[index[b], index[a]] = n
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        nxt = (1 - damping) / len(nodes) + damping * (r @ p)
        if np.abs(nxt - r).max() < 1e-15:
            break
        r = nxt
    return dict(zip(nodes, nxt))


def test_components_on_long_paths_and_stars(spark):
    """Small made-up graphs: a long path, a star and a separate pair."""
    from cartwheel.functions.graphs import components
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, j) for j in range(200, 230)] + [(9, 8)]
    found = components(spark.createDataFrame(pairs, "u long, v long"), max_rounds=14)  # raises if it takes more
    got = {r.u: r.component_id for r in found.collect()}
    want = components_by_union_find(pairs)
    assert got == {k: v[0] for k, v in want.items()}
