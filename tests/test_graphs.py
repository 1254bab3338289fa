"""Nodes above others are found through long chains, branches and circles."""

from cartwheel.functions.graphs import ancestors, circles


def expected(parents):
    out = {}
    for node in parents:
        seen, at = {node}, parents[node]
        while at in parents and at not in seen:
            seen.add(at)
            at = parents[at]
        out[node] = seen
    return out


def test_ancestors_through_chains_and_circles(spark):
    parents = {n: n - 1 for n in range(2, 40)} | {1: None, 50: 999, 51: 50}  # a chain, and a parent that does not exist
    parents |= {60: 61, 61: 62, 62: 63, 63: 64, 64: 60, 70: 62, 71: 70, 80: 80, 81: 80}  # two circles with nodes below them
    links = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert {r.node: r.circle for r in circles(links).collect()} == {60: 60, 61: 60, 62: 60, 63: 60, 64: 60, 80: 80}
    places, above = ancestors(links)
    place = {r.node: r.place for r in places.collect()}
    pairs = [(r.place, r.top) for r in above.collect()]
    assert len(pairs) == len(set(pairs))
    got = {n: {m for m in parents if (place[n], place[m]) in set(pairs)} for n in parents}
    assert got == expected(parents)


def test_no_nodes(spark):
    places, above = ancestors(spark.createDataFrame([], "node long, parent long"))
    assert places.isEmpty() and above.isEmpty()
