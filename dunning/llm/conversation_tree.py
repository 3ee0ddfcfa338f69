"""Tree of all prefixes that conversations share, built without comparing conversations in pairs.

1. Each conversation becomes the sequence of its turns' digests.  Sorted by it,
   conversations with a common prefix are neighbours.
2. A task works on chunks of the sorted conversations.  The turns that two neighbours have in
   common are an edge; edges are taken in descending depth, and a union-find joins the
   components at both ends.  Every join makes, or extends, the node where they branch.
3. Only prefixes of a chunk's first and last conversation can go on in other chunks.  All others
   are final; these few are merged with the neighbouring chunk's, then, in groups of
   ``MERGED`` partitions, across partitions until none is left open.

The same conversation under a third of all ids is dealt to many tasks, as the order ends with
the id.  A task holds one chunk and two open paths.  One conversation's digests, 16 bytes a turn,
lie in one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.common import attach_groups, materialise

#: Turns in a chunk, and partitions whose open nodes one task merges.
CHUNK, MERGED = 50_000, 64
_DIGEST = 16
_FIELDS = {
    "key": pa.binary(), "parent_key": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "last_size": pa.int64(),
    "ends_sha256": pa.string(), "shared": pa.bool_(), "on_first": pa.bool_(), "on_last": pa.bool_()}
#: Nodes still open carry their partition; pieces of ``ends`` carry the first id in them.
_SCHEMA = pa.schema([*_FIELDS.items(), ("part", pa.int64()), ("ends", pa.string()), ("ends_from", pa.int64())])
_DDL = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, last_size long, ends_sha256 string, shared boolean, on_first boolean, on_last boolean, part long, "
        "ends string, ends_from long")


@dataclass(slots=True)
class _Node:
    """A prefix; what it counts below itself comes from the children that are final."""
    key: bytes
    parent_key: bytes | None
    depth: int
    conv_id: int
    n_convs: int
    last_size: int
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    parent_conv_id: int | None = None
    ends_sha256: str | None = None
    shared: bool = False
    on_first: bool = False
    on_last: bool = False
    ends: list[int] = field(default_factory=list)

    def absorb(self, other: _Node) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.ends += other.ends
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            setattr(self, name, getattr(self, name) + getattr(other, name))

    def row(self, **more) -> dict:
        return {name: getattr(self, name) for name in _FIELDS} | more


def _common_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return (int(differ.argmax()) if differ.any() else n) // _DIGEST


def _prefix_keys(path: bytes) -> list[bytes]:
    """A digest for each prefix, the empty one included."""
    state, keys = hashlib.md5(), []
    for at in range(0, len(path) + _DIGEST, _DIGEST):
        keys.append(state.digest())
        state.update(path[at:at + _DIGEST])
    return keys


def _grow(convs: list[tuple[int, bytes, list[int]]]) -> dict[bytes, _Node]:
    """All nodes over sorted conversations ``(id, digests, text sizes)``."""
    keys = [_prefix_keys(path) for _, path, _ in convs]
    component, tops, nodes = list(range(len(convs))), [], {}

    def node(i: int, depth: int, conv_id: int, n: int) -> _Node:
        own = keys[i]
        return _Node(own[depth], own[depth - 1] if depth else None, depth, conv_id, n, convs[i][2][depth - 1] if depth else 0)

    for i, (conv_id, _, _) in enumerate(convs):
        tops.append(node(i, len(keys[i]) - 1, conv_id, 1))
        tops[i].ends.append(conv_id)

    def find(i: int) -> int:
        while component[i] != i:
            component[i] = component[component[i]]
            i = component[i]
        return i

    def raised(i: int, depth: int) -> int:
        """The component of ``i``, with nodes down to ``depth``; deeper ones are complete."""
        i = find(i)
        while tops[i].depth > depth:
            below = tops[i]
            nodes[below.key] = below
            tops[i] = node(i, below.depth - 1, below.conv_id, below.n_convs)
        return i

    common = [0, *[_common_turns(a[1], b[1]) for a, b in zip(convs[:-1], convs[1:], strict=True)]]
    for i in sorted(range(1, len(convs)), key=lambda i: -common[i]):
        left, right = raised(i - 1, common[i]), raised(i, common[i])
        tops[left].absorb(tops[right])
        component[right] = left
    top = tops[raised(0, 0)]
    nodes[top.key] = top
    for flag, i in (("on_first", 0), ("on_last", -1)):
        for key in keys[i]:
            setattr(nodes[key], flag, True)
    return nodes


def _settle(nodes: dict[bytes, _Node], open_keys: set[bytes]) -> Iterator[_Node]:
    """Take out the nodes that no other part can extend, and count them in their parents.

    A parent still open is named by its key only.
    """
    for node in sorted(nodes.values(), key=lambda node: -node.depth):
        if node.key in open_keys:
            node.shared = True
            continue
        node.n_leaves = node.n_leaves or 1
        node.saved_tokens += (node.n_convs - 1) * node.last_size
        if node.depth:
            parent = nodes[node.parent_key]
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens
            if node.parent_key not in open_keys:
                node.parent_conv_id, node.parent_key = parent.conv_id, None
        if not node.shared:
            node.ends_sha256 = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
        del nodes[node.key]
        yield node


def _join(nodes: dict[bytes, _Node], others: Iterable[_Node]) -> None:
    for other in others:
        if other.key in nodes:
            nodes[other.key].absorb(other)
        else:
            nodes[other.key] = other


def _chunks(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[list[tuple[int, bytes, list[int]]]]:
    chunk, turns = [], 0
    for batch in batches:
        for conv in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes")], strict=True):
            chunk.append(conv)
            turns += 1 + len(conv[2])
            if turns >= most_turns:
                yield chunk
                chunk, turns = [], 0
    if chunk:
        yield chunk


def _partition_nodes(batches: Iterator[pa.RecordBatch], chunk_turns: int) -> Iterator[pa.RecordBatch]:
    """Final nodes of a sorted partition, then those that its neighbours may extend."""
    part, nodes, first = TaskContext.get().partitionId(), {}, None
    for chunk in _chunks(batches, chunk_turns):
        grown = _grow(chunk)
        first = first or {key for key, node in grown.items() if node.on_first}
        last = {key for key, node in grown.items() if node.on_last}
        rows = [node.row() for node in _settle(grown, {key for key, node in grown.items() if node.on_first or node.on_last})]
        rows += [{"key": node.key, "ends": ",".join(map(str, node.ends)), "ends_from": node.ends[0]}
                 for node in grown.values() if node.ends]
        for node in grown.values():
            node.ends = []
        _join(nodes, grown.values())
        rows += [node.row() for node in _settle(nodes, first | last)]
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
    for key, node in nodes.items():
        node.on_first, node.on_last = key in first, key in last
    yield pa.RecordBatch.from_pylist([node.row(part=part) for node in nodes.values()], _SCHEMA)


def _merge_partitions(rows: pa.Table, merged: int, everything: bool) -> pa.Table:
    """Merge the open nodes of up to ``merged`` neighbouring partitions; if these are all, none stays open."""
    rows, nodes = rows.to_pylist(), {}
    first, last = (end(row["part"] for row in rows) for end in (min, max))
    at_start = {row["key"] for row in rows if row["on_first"] and row["part"] == first}
    at_end = {row["key"] for row in rows if row["on_last"] and row["part"] == last}
    _join(nodes, (_Node(**{name: row[name] for name in _FIELDS}) for row in rows))
    found = [node.row() for node in _settle(nodes, set() if everything else at_start | at_end)]
    for key, node in nodes.items():
        node.on_first, node.on_last = key in at_start, key in at_end
    return pa.Table.from_pylist(found + [node.row(part=first // merged) for node in nodes.values()], _SCHEMA)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each node, read in order and never held together."""
    schema = pa.schema([("key", pa.binary()), ("sha256", pa.string())])
    key, state = None, None
    for batch in batches:
        done = []
        for own, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if own == key:
                state.update(b"," + piece.encode())
                continue
            if state:
                done.append({"key": key, "sha256": state.hexdigest()})
            key, state = own, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if state:
        yield pa.RecordBatch.from_pylist([{"key": key, "sha256": state.hexdigest()}], schema)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, chunk_turns: int = CHUNK, merged: int = MERGED) -> DataFrame:
    """One row per distinct prefix of the conversations' turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``, null
    first, then by role and content.  ``conversations`` names ids that belong to the tree even without
    turns.  A null role or text is empty.  Rows without an id belong to no conversation and are
    left out; repeated rows are turns of their own.  An empty table has no tree.

    Returns, per node: ``conv_id`` (smallest conversation that starts with the prefix), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` below or at the node,
    ``saved_tokens`` (characters that its subtree would store again without sharing) and
    ``ends_sha256`` over the ascending, comma-joined ids that end there.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digests = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", role.alias("role"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"),
                            F.length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        digests = digests.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    sequences = digests.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))
    rows = materialise(sequences.sort("path", "conv_id").mapInArrow(
        lambda batches: _partition_nodes(batches, chunk_turns), _DDL))
    final, open_nodes = [rows.where("part is null and ends is null")], rows.where("part is not null")
    while (last := open_nodes.agg(F.max("part")).first()[0]) is not None:
        everything = last < merged
        wider = materialise(open_nodes.groupBy(F.floor(F.col("part") / merged)).applyInArrow(
            lambda table: _merge_partitions(table, merged, everything), _DDL))
        final.append(wider.where("part is null"))
        open_nodes = wider.where("part is not null")
    nodes = final[0]
    for more in final[1:]:
        nodes = nodes.union(more)
    return _named(nodes, rows.where("ends is not null").select("key", "ends", "ends_from"))


def _named(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add what nodes took from parents or ends beyond their own chunk."""
    hashed = ends.repartition("key").sortWithinPartitions("key", "ends_from").mapInArrow(_hash_ends, "key binary, sha256 string")
    shared = nodes.where("shared").join(hashed, "key", "left").withColumn(
        "ends_sha256", F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256))).select(nodes.columns)
    nodes = nodes.where("not shared").union(shared)
    parents = materialise(nodes.where("shared").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"), "n_children"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = attach_groups(nodes.where("parent_key is not null").drop("parent_conv_id"), parents, "parent_key", "n_children", "key", ["found"])
    return nodes.where("parent_key is null").select(columns).union(
        below.withColumnRenamed("found", "parent_conv_id").select(columns))
