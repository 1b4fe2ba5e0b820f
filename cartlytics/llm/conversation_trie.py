"""Beginnings that conversations share, as the nodes of one prefix trie.

Each distinct sequence of first turns is a node: the root has none, a node of
depth d has d turns. The nodes tell how many conversations go through them,
how they branch, and how many words need not be stored or computed again when
shared turns are kept once.

Conversations become paths of fixed-size keys, one a turn, and are sorted by
path into range shards, so even a conversation that very many others repeat is
split over tasks. In a shard, keys are numbered in order and the distinct paths
inserted into a ternary search tree, the middle one first, which keeps it
balanced. Nodes go on in the next shard only along its border: the last path of
one shard and the first of the next. Each shard knows how many turns these have
in common, so that it counts no border node twice, and the parts of border
nodes are added up afterwards.

Turns are ordered by number, null first; turns with equal numbers have a fixed
order of their own. Null roles and texts count as empty. Rows without a
conversation id are left out. Repeated rows are turns like any other. A table
without rows has no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from cartlytics.llm.mixing import word_count
from cartlytics.llm.storage import written

#: Bytes of a turn in a path: 12 of its digest, 4 for its number of words.
_KEY = 16
#: Turns in a shard, on average.
SHARD_TURNS = 1 << 18
#: Ids in one piece of a list of conversations that end at a border node.
_PIECE = 500
_NOTHING = hashlib.sha256(b"").hexdigest()
_NODES = ("border int, parent_border int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string, shard int, ends array<string>")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Columns conv_id, path (the keys of all turns in order), one row per conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    key = F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(word_count()), 8, "0"))
    paths = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", key.alias("key")).alias("at"))
             .groupBy("conv_id").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("at"))["key"], "")).alias("path")))
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        paths = every.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    return paths


class SearchTree:
    """A ternary search tree: each trie node's children form a binary tree by turn number.

    Node 0 is the root. A node's parent always has a smaller number.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.first, self.higher = [-1], [-1], [-1]

    def insert(self, path: list[int]) -> int:
        """Add the missing nodes of a path; returns its last one."""
        at = 0
        for turn in path:
            links, place, found = self.first, at, self.first[at]
            while found >= 0 and self.turn[found] != turn:
                links = self.lower if turn < self.turn[found] else self.higher
                place, found = found, links[found]
            if found < 0:
                found = links[place] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(at)
                self.depth.append(self.depth[at] + 1)
                for link in (self.lower, self.first, self.higher):
                    link.append(-1)
            at = found
        return at

    def chain(self, node: int) -> list[int]:
        """The nodes from the root to this one."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parent[nodes[-1]])
        return nodes[::-1]


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1: the middle, then the middles of both halves, and so on."""
    open_ = [(0, n)]
    while open_:
        start, end = open_.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            open_ += [(middle + 1, end), (start, middle)]


def _common_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b)) // _KEY
    one, other = (np.frombuffer(x, np.uint8, n * _KEY).reshape(n, _KEY) for x in (a, b))
    apart = np.flatnonzero((one != other).any(axis=1))
    return int(apart[0]) if len(apart) else n


def _borders(shards: DataFrame) -> dict[int, tuple[int, int, int]]:
    """For each shard with rows: turns in common of its first path with the path before it and with
    its own last path, and of its last path with the path after it; -1 where there is none."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                last = batch.column("path")[-1].as_py()
                first = batch.column("path")[0].as_py() if first is None else first
        if first is not None:
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), [first], [last]], names=["shard", "first", "last"])

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, first, last, after = (batch.column(c).to_pylist() for c in ("before", "first", "last", "after"))
            pairs = [[-1 if x is None or y is None else _common_turns(x, y) for x, y in zip(a, b)]
                     for a, b in ((before, first), (first, last), (last, after))]
            yield pa.record_batch([batch.column("shard"), *(pa.array(p, pa.int32()) for p in pairs)], names=["shard", "old", "own", "open"])

    order = Window.orderBy("shard")
    rows = (shards.mapInArrow(ends, "shard int, first binary, last binary")
            .select("shard", "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
            .mapInArrow(common, "shard int, old int, own int, open int"))
    return {r["shard"]: (r["old"], r["own"], r["open"]) for r in rows.collect()}


def _owners(shard: int, borders: dict[int, tuple[int, int, int]]) -> list[int]:
    """For each depth that the shard's first path shares with the path before: the shard where that node begins."""
    old, owners, earlier = borders[shard][0], [], sorted(s for s in borders if s < shard)
    for depth in range(old, -1, -1):
        while min(borders[earlier[-1]][:2]) >= depth:
            earlier.pop()
        owners.append(earlier[-1])
    return owners[::-1]


def shard_nodes(ids: np.ndarray, paths: list[bytes], shard: int, borders: dict[int, tuple[int, int, int]]) -> pa.RecordBatch:
    """The nodes of one shard of sorted paths; those on its borders hold this shard's part only."""
    old, _, open_ = borders[shard]
    keys = np.frombuffer(b"".join(paths), f"S{_KEY}")
    turns, number = np.unique(keys, return_inverse=True)
    words = np.frombuffer(turns.tobytes(), ">u4")[3::4].tolist()
    ends = np.cumsum([len(p) // _KEY for p in paths])
    # Equal paths follow each other, with their ids in order.
    starts = [0, *(i for i in range(1, len(paths)) if paths[i] != paths[i - 1]), len(paths)]
    tree, ending = SearchTree(), {}
    for i in middle_first(len(starts) - 1):
        at = starts[i]
        ending[tree.insert(number[ends[at] - len(paths[at]) // _KEY:ends[at]].tolist())] = (at, starts[i + 1])

    size = len(tree.turn)
    is_old, is_open = bytearray(size), bytearray(size)
    last_node = {at: node for node, (at, _) in ending.items()}
    for node in tree.chain(last_node[0])[:old + 1]:
        is_old[node] = 1
    for node in tree.chain(last_node[starts[-2]])[:open_ + 1]:
        is_open[node] = 1

    members, leaves, saved, children = ([0] * size for _ in range(4))
    least = [np.iinfo(np.int64).max] * size
    for node, (start, end) in ending.items():
        members[node], least[node] = end - start, int(ids[start])
    # Children have larger numbers than their parents, so each node is whole when its turn comes.
    for node in range(size - 1, -1, -1):
        if tree.first[node] < 0 and not is_open[node]:
            leaves[node] = 1
        if node:
            saved[node] += (members[node] - (not is_old[node])) * words[tree.turn[node]]
            up = tree.parent[node]
            members[up] += members[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            children[up] += not is_old[node]
            least[up] = min(least[up], least[node])

    owners = _owners(shard, borders) if old >= 0 else []
    border = [owners[tree.depth[v]] if is_old[v] else shard if is_open[v] else None for v in range(size)]
    digests, lists = [_NOTHING] * size, [None] * size
    for node, (start, end) in ending.items():
        names = list(map(str, ids[start:end].tolist()))
        if border[node] is None:
            digests[node] = hashlib.sha256(",".join(names).encode()).hexdigest()
        else:
            lists[node] = [",".join(names[i:i + _PIECE]) for i in range(0, len(names), _PIECE)]
    up = [max(p, 0) for p in tree.parent]
    whole = [None if v == 0 or border[p] is not None else least[p] for v, p in enumerate(up)]
    columns = [pa.array(border, pa.int32()), pa.array([border[p] if v else None for v, p in enumerate(up)], pa.int32()),
               *(pa.array(c, pa.int64()) for c in (tree.depth, least, whole, members, children, leaves, saved)),
               pa.array(digests), pa.array([shard] * size, pa.int32()), pa.array(lists, pa.list_(pa.string()))]
    return pa.record_batch(columns, names=[field.split()[0] for field in _NODES.split(", ")])


def _joined_ends(nodes: DataFrame) -> DataFrame:
    """Columns border, depth, digest of the ids that end at each border node, from pieces in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            for border, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("border", "depth", "ids"))):
                if (border, depth) == at:
                    digest.update(b",")
                else:
                    if at:
                        yield row(at, digest)
                    at, digest = (border, depth), hashlib.sha256()
                digest.update(ids.encode())
        if at:
            yield row(at, digest)

    def row(at: tuple[int, int], digest) -> pa.RecordBatch:
        return pa.record_batch([pa.array([at[0]], pa.int32()), [at[1]], [digest.hexdigest()]], names=["border", "depth", "digest"])

    return (nodes.where("border is not null").select("border", "depth", "shard", F.posexplode("ends").alias("piece", "ids"))
            .repartition("border", "depth").sortWithinPartitions("border", "depth", "shard", "piece")
            .mapInArrow(run, "border int, depth long, digest string"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations.

    ``turns`` has columns conv_id, turn, role, text; ``conversations`` may list
    ids (column conv_id) so that those without turns count at the root.

    Columns: conv_id (smallest id through the node), depth (turns),
    parent_conv_id (the parent's conv_id; null at the root), n_convs
    (conversations through the node), n_children, n_leaves (nodes without
    children from here on, itself included), saved_tokens (from here on, the
    words of each node's last turn times the conversations beyond the first)
    and ends_sha256 (digest of the ids of conversations that end here, in
    numeric order with commas between).
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    size = paths.agg(F.sum(F.length("path") + _KEY)).first()[0] or 0
    parts = 1 + size // (_KEY * shard_turns)
    shards = paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    borders = _borders(shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("conv_id", pa.int64()), ("path", pa.binary())]))
        if table.num_rows:
            nodes = shard_nodes(table["conv_id"].to_numpy(), table["path"].to_pylist(), TaskContext.get().partitionId(), borders)
            for start in range(0, nodes.num_rows, 10_000):
                yield nodes.slice(start, 10_000)

    nodes = written(shards.mapInArrow(run, _NODES), "conversation-nodes")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = (nodes.where("border is not null").groupBy("border", "depth")
              .agg(F.min("conv_id").alias("conv_id"), F.max("parent_border").alias("parent_border"), *(F.sum(c).alias(c) for c in counts))
              .join(_joined_ends(nodes), ["border", "depth"], "left"))
    merged = written(merged.withColumn("ends_sha256", F.coalesce("digest", F.lit(_NOTHING))), "border-nodes")
    above = merged.select(F.col("border").alias("above"), (F.col("depth") + 1).alias("below"), F.col("conv_id").alias("above_conv_id"))
    columns = ["conv_id", "depth", "parent_border", "parent_conv_id", *counts, "ends_sha256"]
    return (nodes.where("border is null").select(columns)
            .unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
            .join(above, (F.col("parent_border") == F.col("above")) & (F.col("depth") == F.col("below")), "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"), *counts, "ends_sha256"))
