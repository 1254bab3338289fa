"""The prefix tree of conversations against one built turn by turn."""

from collections import defaultdict

import numpy as np
import pytest

from cartwheel.llm import jobs, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, chars string"


def tree_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """(smallest conversation, depth, parent, conversations, children, childless nodes, saved characters, smallest that ends there)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in below[node])
    ends = {node: min((c for c in members[node] if len(conversations[c]) == len(node)), default=None) for node in members}
    return {(min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(below[n]), leaves[n], saved[n], ends[n]) for n in members}


def random_conversations(count: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations from a few short turns, so that many begin alike; most share the first."""
    draw = np.random.default_rng(seed)
    return {c: [("user", "hi")] * int(draw.random() < 0.8) + [("user" if t % 2 else "assistant", "ab" * int(draw.integers(0, 3)))
            for t in range(int(draw.integers(0, 6)))] for c in range(count)}


@pytest.mark.parametrize("keys", [7, 50_000])
def test_tree_equals_one_built_by_hand(spark, monkeypatch, keys):
    monkeypatch.setattr(prefix_tree, "TREE_KEYS", keys)  # with few keys a range, most nodes reach over several
    conversations = random_conversations(400, 1)
    rows = [(c, t, role or None, text or None, "other") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    named = spark.createDataFrame(rows, TURNS)
    keyed = prefix_tree.turn_keys(named)
    empty = spark.createDataFrame([(c, []) for c, turns in conversations.items() if not turns], keyed.schema)
    nodes, endings = prefix_tree.prefix_tree(keyed.unionByName(empty))
    found = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_id").collect()
    want = tree_by_hand(conversations)
    assert len(found) == len(want) and set(map(tuple, found)) == want
    together = defaultdict(list)
    for row in endings.orderBy("part").collect():
        together[row["sequence"]] += row["conv_ids"]
    by_turns = defaultdict(list)
    for c, turns in conversations.items():
        by_turns[tuple(turns)].append(c)
    assert sorted(together.values()) == sorted(by_turns.values())


def test_long_and_odd_conversations(spark):
    # Made up: turns without a number, role or text, a repeated row, and a conversation of 3,000 turns with a shorter copy.
    rows = [(1, None, None, None, ""), (1, 0, "user", "a", ""), (2, 5, "", "", ""), (2, 6, "user", "a", ""), (2, 6, "user", "a", "")]
    rows += [(c, t, "user", str(t), "") for c, size in ((3, 3000), (4, 2000)) for t in range(size)]
    nodes, _ = prefix_tree.prefix_tree(prefix_tree.turn_keys(spark.createDataFrame(rows, TURNS)))
    found = {(r["conv_id"], r["depth"]): r for r in nodes.collect()}
    assert len(found) == 1 + 3 + 3000
    assert found[1, 2]["n_convs"] == 2 and found[2, 3]["parent_conv_id"] == 1 and found[3, 2000]["ends_id"] == 4
    assert found[1, 0]["saved_tokens"] == 1 + sum(len(str(t)) for t in range(2000))


def test_no_conversations(spark):
    assert jobs.conversation_tree(prefix_tree.turn_keys(spark.createDataFrame([], TURNS))).collect() == []


def test_layouts_keep_their_children():
    draw = np.random.default_rng(5)
    root, keys = prefix_tree.Node(b""), sorted({bytes(draw.integers(0, 256, 2, dtype=np.uint8)) for _ in range(5000)})
    for i in draw.permutation(len(keys)):
        prefix_tree.insert(root, keys[i], (keys[i],))
    assert [bytes([b]) + (c.path or bytes([d])) for b, c in root.children() for d, _ in (c.children() or [(0, None)])] == keys
    assert {c.size for _, c in root.children()} <= {4, 16, 48, 256} and root.size == 256
