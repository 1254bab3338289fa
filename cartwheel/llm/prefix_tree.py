"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share the nodes of these turns, so
a model can reuse what it has computed for them.  Every turn gets a 16-byte id,
and a conversation becomes the ids one after another.  These keys are put in
order over the whole cluster; each range of them is gathered in an adaptive
radix tree, whose nodes grow with their children and skip bytes that do not
branch.  Only places between two turns are nodes of the result.  A node that
reaches over several ranges is summed from its parts, so a first turn that most
conversations share is spread like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 16  # bytes of a turn's id
TREE_KEYS = 50_000  # different conversations in one radix tree, on average
PART_BITS = 10  # a row of endings holds the conversations whose ids agree but for so many bits


class Node:
    """A node of an adaptive radix tree: up to 4, 16, 48 or 256 children, each kept in the layout of that size.

    ``path`` holds the bytes between the parent's branch and this node.  ``value``
    belongs to the key that ends here; None if none does.
    """

    __slots__ = ("path", "value", "size", "index", "slots")

    def __init__(self, path: bytes, value: tuple | None = None):
        self.path, self.value = path, value
        self.size, self.index, self.slots = 4, bytearray(), []  # the children's bytes and the children beside them

    def child(self, byte: int) -> Node | None:
        if self.size == 256:
            return self.slots[byte]
        at = self.index[byte] - 1 if self.size == 48 else self.index.find(byte)
        return self.slots[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or take another in the place of the one at ``byte``."""
        if self.size == 256:
            self.slots[byte] = node
        elif (at := self.index[byte] - 1 if self.size == 48 else self.index.find(byte)) >= 0:
            self.slots[at] = node
        elif len(self.slots) == self.size:
            self._enlarge()
            self.put(byte, node)
        else:
            self.slots.append(node)
            if self.size == 48:
                self.index[byte] = len(self.slots)
            else:
                self.index.append(byte)

    def _enlarge(self) -> None:
        children = self.children()
        if self.size == 4:
            self.size = 16
        elif self.size == 16:
            self.size, self.index, self.slots = 48, bytearray(256), [c for _, c in children]
            for i, (byte, _) in enumerate(children):
                self.index[byte] = i + 1
        else:
            self.size, self.index, self.slots = 256, bytearray(), [None] * 256
            for byte, child in children:
                self.slots[byte] = child

    def children(self) -> list[tuple[int, Node]]:
        """The children in the order of their bytes."""
        if self.size == 256:
            return [(b, c) for b, c in enumerate(self.slots) if c is not None]
        if self.size == 48:
            return [(b, self.slots[i - 1]) for b, i in enumerate(self.index) if i]
        return sorted(zip(self.index, self.slots), key=lambda pair: pair[0])


def _shared(a: bytes, b: bytes) -> int:
    """How many leading bytes are equal."""
    size = min(len(a), len(b))
    return size if a[:size] == b[:size] else sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))


def insert(root: Node, key: bytes, value: tuple) -> None:
    """Add a key that the tree does not hold yet; the root's path is empty."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(key[at], Node(key[at + 1:], value))
            return
        rest = at + 1
        if not key.startswith(below.path, rest):
            same = _shared(below.path, key[rest:rest + len(below.path)])
            fork = Node(below.path[:same])
            node.put(key[at], fork)
            fork.put(below.path[same], below)
            below.path = below.path[same + 1:]
            below = fork
        node, at = below, rest + len(below.path)
    node.value = value


class _Totals:
    """What is known of the keys below a place: sums, and the rows that still lack a parent."""

    __slots__ = ("least", "convs", "leaves", "saved", "first", "last", "chars", "loose", "opened")

    def __init__(self, parts: list[_Totals]):
        self.least = min(p.least for p in parts)
        self.convs, self.leaves, self.saved, self.opened = (
            sum(getattr(p, name) for p in parts) for name in ("convs", "leaves", "saved", "opened"))
        self.first, self.last = any(p.first for p in parts), any(p.last for p in parts)
        self.chars = parts[0].chars
        self.loose = parts[0].loose if len(parts) == 1 else [row for p in parts for row in p.loose]


class _Key(_Totals):
    """A key that ends here: ``value`` is its number in the range, its smallest id, its conversations and its turns' lengths."""

    def __init__(self, value: tuple, last: int):
        number, self.least, self.convs, self.chars = value
        self.leaves = self.saved = self.opened = 0
        self.first, self.last, self.loose = number == 0, number == last, []


def _marks(key: bytes, turns: int) -> list[str]:
    """A name for each of the first beginnings of a key, the empty one included, that other ranges give them too."""
    seen, marks = hashlib.sha256(), [""]
    for i in range(turns):
        seen.update(key[i * WIDTH:(i + 1) * WIDTH])
        marks.append(seen.copy().hexdigest())
    return marks


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_id", "mark", "parent_mark"]
ROWS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_id long, mark string, parent_mark string")


def range_nodes(keys: list[tuple], before: int, after: int) -> list[list]:
    """The nodes of one range of keys (in order, each with its smallest id, conversations and lengths), as rows of ``COLUMNS``.

    The range shares ``before`` turns with the key before it and ``after`` turns with the
    one behind it.  Nodes up to there have a ``mark``: their figures are this range's
    part.  A node without a mark is whole; if its parent is not, it has a ``parent_mark``.
    """
    root = Node(b"")
    for number, (key, *value) in enumerate(keys):
        insert(root, key, (number, *value))
    marks = {"first": _marks(keys[0][0], before), "last": _marks(keys[-1][0], after)}
    rows: list[list] = []

    def emit(depth: int, below: list[_Totals], ends: _Totals | None) -> _Totals:
        """The node at ``depth`` turns, from all that lies below it and the key that ends there."""
        total = _Totals([ends, *below] if ends else below)
        mark = marks["first"][depth] if total.first and depth <= before else marks["last"][depth] if total.last and depth <= after else None
        new = not (total.first and 0 < depth <= before)  # the range in which a node begins counts it
        children = sum(p.opened for p in below)
        if not below and not (total.last and depth <= after):
            total.leaves += 1
        length = int(total.chars[depth - 1]) if depth else 0
        total.saved += total.convs * length - (length if new else 0)
        row = [total.least, depth, None, total.convs, children, total.leaves, total.saved, ends.least if ends else None, mark, None]
        for child in total.loose:
            if mark is None:
                child[2] = total.least
            else:
                child[9] = mark
        rows.append(row)
        total.loose, total.opened = [row], int(new)
        return total

    # Children come before their parents; a conversation can be too long for recursion.
    waiting, done = [(root, 0, False)], []
    while waiting:
        node, start, ready = waiting.pop()  # ``start``: bytes before the node's path
        children = node.children()
        if not ready:
            waiting.append((node, start, True))
            waiting += [(child, start + len(node.path) + 1, False) for _, child in reversed(children)]
            continue
        below = done[len(done) - len(children):]
        del done[len(done) - len(children):]
        end = start + len(node.path)
        ends = _Key(node.value, len(keys) - 1) if node.value else None
        total = emit(end // WIDTH, below, ends) if end % WIDTH == 0 else _Totals(below)
        for depth in range((end - 1) // WIDTH, (start - 1) // WIDTH, -1):  # turns that the path skips
            total = emit(depth, [total], None)
        done.append(total)
    return rows


def turn_keys(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (array of ``id``, ``chars``) of each conversation, in the order of ``turn``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A
    missing turn number comes first, a null role or text counts as empty.  Rows
    with the same number, repeated ones too, are turns of their own, by role and id.
    A conversation is one row of about 40 bytes a turn, so its texts are never gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    each = F.struct("turn", role.alias("role"), name.alias("id"), F.length(text).alias("chars"))
    ordered = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(each)).alias("t"))
    return ordered.select("conv_id", F.transform("t", lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars"))).alias("turns"))


def prefix_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    ``conversations`` has a row for each ``conv_id`` as ``turn_keys`` makes it; a
    conversation may have no turns.  A node stands for the conversations that begin with the
    same ``depth`` turns, and ``conv_id`` is the smallest of them.  ``n_convs`` counts
    them, ``n_children`` the node's children and ``n_leaves`` the nodes without
    children in its subtree, itself included.  ``saved_tokens`` adds up, over the
    subtree, the characters of each node's last turn for every conversation but one.
    ``ends_id`` is the smallest conversation that ends at the node, null if none does.

    The second frame has ``sequence``, ``part`` and ``conv_ids``: the conversations that end at
    the same node share a ``sequence``, and their ids ascend within a part and from part to
    part; the very first is the node's ``ends_id``.  Without conversations both frames are empty.
    """
    keyed = conversations.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.chars").alias("chars"))
    parts = keyed.groupBy("key", F.shiftright("conv_id", PART_BITS).alias("part")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids"), F.first("chars").alias("chars")).checkpoint()
    keys = parts.groupBy("key").agg(F.min(F.element_at("conv_ids", 1)).alias("conv_id"), F.sum(F.size("conv_ids")).alias("n"), F.first("chars").alias("chars"))
    ranges = max(1, -(-parts.count() // TREE_KEYS))
    ordered = keys.repartitionByRange(ranges, "key").sortWithinPartitions("key").withColumn("range", F.spark_partition_id()).checkpoint()
    shared, previous = {}, None
    for row in ordered.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").toLocalIterator():
        if previous:  # two numbers a range stay on the driver
            same = _shared(bytes(previous["high"]), bytes(row["low"])) // WIDTH
            shared[previous["range"]][1] = same
            shared[row["range"]] = [same, 0]
        else:
            shared[row["range"]] = [0, 0]
        previous = row

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, number = [], None
        for batch in batches:
            if len(batch):
                number = int(batch["range"].iloc[0])
                held += zip(map(bytes, batch["key"]), batch["conv_id"].tolist(), batch["n"].tolist(), batch["chars"])
        if held:
            frame = pd.DataFrame(range_nodes(held, *shared[number]), columns=COLUMNS)
            for name in ("parent_conv_id", "ends_id"):
                frame[name] = frame[name].astype("Int64")
            yield frame.assign(range=number)

    found = ordered.select("range", "key", "conv_id", "n", "chars").mapInPandas(nodes, ROWS + ", range int").checkpoint()
    whole, cut = found.filter("mark IS NULL"), found.filter("mark IS NOT NULL")
    joined = cut.groupBy("depth", "mark").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.min("ends_id").alias("ends_id"), F.max("parent_mark").alias("parent_mark")).checkpoint()
    names = joined.select((F.col("depth") + 1).alias("depth"), F.col("mark").alias("parent_mark"), F.col("conv_id").alias("above"))
    # Children of a cut node find its name by range, so that no node has them all in one task.
    near = cut.select("range", (F.col("depth") + 1).alias("depth"), F.col("mark").alias("parent_mark")).distinct().join(names, ["depth", "parent_mark"])
    columns = [c for c in COLUMNS if "mark" not in c]
    inner = whole.join(near, ["range", "depth", "parent_mark"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    outer = joined.join(names, ["depth", "parent_mark"], "left").withColumn("parent_conv_id", F.col("above"))
    endings = parts.select(F.sha2("key", 256).alias("sequence"), "part", "conv_ids")
    return inner.select(columns).unionByName(outer.select(columns)), endings
