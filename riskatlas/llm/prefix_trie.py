"""Count what conversations share at their start: the tree of all their prefixes.

Sorted conversations are dealt into ranges.  Each range builds a ternary search
tree over the codes of its turns, balanced by inserting medians first, and one
pass from the last node to the root adds up members, leaves and savings.  Only
nodes on the way to a range's first or last conversation can also lie in other
ranges; their parts are merged with joins and sums, the rest is final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.sources.workspace import cut_lineage

#: Turns of one search tree, which bounds a task's memory.
TREE_TURNS = 500_000
#: Conversation ids in one piece of a long list.
LISTED_IDS = 2_000
_NO_IDS = hashlib.sha256(b"").hexdigest()
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PARTS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,"
          " n_leaves long, saved_tokens long, ends_sha256 string, chars long, path array<long>,"
          " parent_path array<long>, ids string")


def turn_sequences(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (``turn_id``, ``chars``) from rows of single turns.

    Turns are ordered by ``turn``, null first, and equal ones by their content;
    repeated rows are turns of their own.  ``turn_id`` is a 64-bit hash of
    ``role`` and ``text``, null counting as empty, and ``chars`` the length of
    the text.  Rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("turn_id"), F.length(text).alias("chars"))
    return (rows.where("conv_id is not null").select("conv_id", turn.alias("row"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
            .select("conv_id", F.transform("rows", lambda r: F.struct(
                r["turn_id"].alias("turn_id"), r["chars"].alias("chars"))).alias("turns")))


def search_tree(sequences: list[list[int]]) -> tuple[list[int], list[int], list[int]]:
    """A ternary search tree of sorted, distinct sequences.

    Returns each node's parent and code, and the node in which each sequence
    ends.  Node 0 is the root; parents come before their children.
    """
    parent, code, first, low, high = [-1], [-1], [0], [0], [0]
    ends = [0] * len(sequences)
    ranges = [(0, len(sequences))]
    while ranges:
        begin, end = ranges.pop()
        if begin == end:
            continue
        middle = (begin + end) // 2
        ranges += [(middle + 1, end), (begin, middle)]
        node = 0
        for turn in sequences[middle]:
            above, links, slot = node, first, node
            node = first[above]
            while node and code[node] != turn:
                links, slot = (low if turn < code[node] else high), node
                node = links[slot]
            if not node:
                node = links[slot] = len(parent)
                parent.append(above)
                code.append(turn)
                for side in (first, low, high):
                    side.append(0)
        ends[middle] = node
    return parent, code, ends


def _range_nodes(convs: np.ndarray, ids: np.ndarray, chars: np.ndarray,
                 bounds: np.ndarray) -> list[dict]:
    """Nodes of one range of sorted conversations; see ``prefix_tree`` for the two kinds."""
    known, example, codes = np.unique(ids, return_index=True, return_inverse=True)
    codes, sizes = codes.tolist(), chars[example].tolist()
    sequences, firsts = [], []
    for row, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        if not sequences or codes[a:b] != sequences[-1]:
            sequences.append(codes[a:b])
            firsts.append(row)
    members_of = np.split(convs, firsts[1:])
    parent, code, ends = search_tree(sequences)

    # Nodes that other ranges may hold too, with their turns.
    paths: dict[int, list[int]] = {}
    for sequence, node in ((sequences[0], ends[0]), (sequences[-1], ends[-1])):
        for depth in range(len(sequence), -1, -1):
            paths[node] = known[sequence[:depth]].tolist()
            node = parent[node]

    n = len(parent)
    convs_in, children, leaves, saved, depth = ([0] * n for _ in range(5))
    smallest = [2**63 - 1] * n
    digest = {}
    rows = []
    for node, members in zip(ends, members_of):
        convs_in[node], smallest[node] = len(members), int(members[0])
        if node not in paths:
            digest[node] = hashlib.sha256(",".join(map(str, members.tolist())).encode()).hexdigest()
            continue
        for at in range(0, len(members), LISTED_IDS):
            piece = members[at:at + LISTED_IDS].tolist()
            rows.append({"path": paths[node], "conv_id": piece[0], "ids": ",".join(map(str, piece))})
    for node in range(1, n):
        depth[node] = depth[parent[node]] + 1
    for node in range(n - 1, 0, -1):
        up = parent[node]
        convs_in[up] += convs_in[node]
        smallest[up] = min(smallest[up], smallest[node])
        if node not in paths:
            leaves[node] = leaves[node] or 1
            saved[node] += (convs_in[node] - 1) * sizes[code[node]]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    for node in range(n):
        shared_parent = paths.get(parent[node]) if node else None
        rows.append({
            "conv_id": smallest[node], "depth": depth[node], "n_convs": convs_in[node],
            "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node],
            "parent_conv_id": smallest[parent[node]] if node and shared_parent is None else None,
            "chars": sizes[code[node]] if node else 0, "path": paths.get(node),
            "parent_path": shared_parent, "ends_sha256": digest.get(node, _NO_IDS)})
    return rows


def _range_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one tree after another from a sorted partition."""
    schema = pa.schema([(name, pa.string() if name in ("ids", "ends_sha256") else
                         pa.list_(pa.int64()) if name.endswith("path") else pa.int64())
                        for name in (field.split()[0] for field in _PARTS.split(", "))])

    def tree(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, chars = (table.column(c).combine_chunks() for c in ("ids", "chars"))
        bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        rows = _range_nodes(table.column("conv_id").to_numpy(), ids.flatten().to_numpy(),
                            chars.flatten().to_numpy(), bounds)
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    held, turns = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch.column("ids").flatten())
        if turns > TREE_TURNS:
            yield tree(held)
            held, turns = [], 0
    if held:
        yield tree(held)


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each path's ids, whose pieces arrive in order."""
    def row(path, digest):
        return pa.RecordBatch.from_pylist([{"path": path, "digest": digest.hexdigest()}], schema=pa.schema(
            [("path", pa.list_(pa.int64())), ("digest", pa.string())]))

    last, digest = None, None
    for batch in batches:
        for path, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
            if path == last:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    yield row(last, digest)
                last, digest = path, hashlib.sha256(ids.encode())
    if digest:
        yield row(last, digest)


def _merged_nodes(parts: DataFrame) -> DataFrame:
    """Put the nodes that several ranges hold together.

    A part has the members of its range, and sums over its subtree without other
    such nodes; these are added here, each to all nodes above it.
    """
    up = F.expr("slice(path, 1, size(path) - 1)")
    own = cut_lineage(parts.where("path is not null and ids is null").groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"),
        *(F.sum(c).alias(c) for c in _COUNTS)))
    below = own.where("size(path) > 0").groupBy(up.alias("path")).agg(F.count("*").alias("more"))
    own = (own.join(below, "path", "left")
           .withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
           .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
           .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")))
    above = F.expr("transform(sequence(0, size(path)), d -> slice(path, 1, d))")
    sums = (own.select(F.explode(above).alias("path"), "n_leaves", "saved_tokens").groupBy("path")
            .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    digests = (parts.where("ids is not null").select("path", "conv_id", "ids").repartition("path")
               .sortWithinPartitions("path", "conv_id").select("path", "ids")
               .mapInArrow(_list_digests, "path array<long>, digest string"))
    return cut_lineage(
        own.drop("n_leaves", "saved_tokens").join(sums, "path").join(digests, "path", "left")
        .select("path", "conv_id", F.size("path").cast("long").alias("depth"), *_COUNTS,
                F.coalesce("digest", F.lit(_NO_IDS)).alias("ends_sha256"),
                F.when(F.size("path") > 0, up).alias("parent_path")))


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """The nodes of the tree of all prefixes of conversations.

    ``sequences`` has a distinct ``conv_id`` and ``turns`` as from
    ``turn_sequences``; a conversation without turns belongs to the root alone.
    A node is a distinct sequence of first turns, its members the conversations
    that start with it.  Returns the smallest member ``conv_id``, ``depth``,
    the parent's ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below it, itself included),
    ``saved_tokens`` (characters that need no second copy below it: of each
    node's last turn, one less than it has members) and ``ends_sha256`` of the
    comma-joined ids of the members that end there.  No conversations, no nodes.

    A conversation's turns, and one range's tree, must fit into a task.  The ids
    that end in one node are digested by one task, piece by piece.
    """
    keys = ["ids", "conv_id"]
    parts = cut_lineage(
        sequences.select("conv_id", F.col("turns.turn_id").alias("ids"),
                         F.col("turns.chars").cast("array<long>").alias("chars"))
        .repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_range_trees, _PARTS))
    merged = _merged_nodes(parts)
    inner = parts.where("path is null")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    heads = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    below = (inner.where("parent_path is not null").drop("parent_conv_id")
             .select("conv_id", "depth", *_COUNTS, "ends_sha256", "parent_path")
             .unionByName(merged.drop("path")).join(heads, "parent_path", "left"))
    return inner.where("parent_path is null").select(*columns).unionByName(below.select(*columns))
