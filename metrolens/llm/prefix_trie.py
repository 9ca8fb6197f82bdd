"""The prefix trie of a table of conversations: which beginnings are shared, and what sharing them saves.

A node stands for a sequence of turns that some conversation starts with. Its id is a
chained hash of these turns, so that only hashes travel, never texts. Nodes that a large share
of all conversations pass through form the crown, whose size has a fixed bound. Below it the
trie falls apart into branches of bounded size, which are dealt over shards. Each shard gives
its nodes the slots of a minimal perfect hash, fills flat arrays by slot, and adds the nodes
up into their parents' slots, the deepest first. The branches' sums then go to the crown.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.corpus import written
from metrolens.llm.mixing import word_count
from metrolens.llm.recurring import bucket_count
from metrolens.llm.slots import SlotTable
from metrolens.workspace import checkpointed

#: The crown holds nodes that more than one in so many steps of all conversations go through, so it has fewer nodes than this.
CROWN_NODES = 100_000
#: In a small table, nodes of no more conversations than this stay out of the crown.
BRANCH_CONVERSATIONS = 100
#: Steps per shard, on average.
SHARD_STEPS = 500_000
ROOT = bytes(16)
NO_ENDS = hashlib.sha256(b"").digest()
_STEPS = "conv_id long, depth int, node binary, parent binary, words long, ends boolean"
_NODES = {name: pa.int64() for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")} | {"ends": pa.binary(), "above": pa.binary()}
_NODE_COLUMNS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary, above binary"


def conversation_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's way down the trie, from the root to its last turn, in order and never split over partitions."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    said = F.concat(F.char_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.unhex(F.substring(F.sha2(said, 256), 1, 32)).alias("code"), word_count(F.col("text").cast("string")).alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "code")
    names = [field.split()[0] for field in _STEPS.split(", ")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = None
        for batch in batches:
            out = []
            for conv_id, code, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "code", "words")), strict=True):
                if step is None or step[0] != conv_id:
                    if step is not None:
                        out.append((*step, True))
                    step = (conv_id, 0, ROOT, None, 0)
                if code is not None:
                    out.append((*step, False))
                    node = hashlib.blake2b(step[2] + code, digest_size=16).digest()
                    step = (conv_id, step[1] + 1, node, step[2], words)
            yield _batch(out, names)
        if step is not None:
            yield _batch([(*step, True)], names)

    return ordered.select("conv_id", "code", "words").mapInArrow(walk, _STEPS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_(), pa.int32())
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds[: len(names)], strict=True)], names)


def _keys(ids: Iterable[bytes | None]) -> np.ndarray:
    """Node ids as rows of two numbers; the root's missing parent becomes a key that no node has."""
    return np.frombuffer(b"".join(i or b"\xff" * 16 for i in ids), np.uint64).reshape(-1, 2)


def add_up(depth: np.ndarray, parent: np.ndarray, *values: np.ndarray) -> None:
    """Add every node's values to its parent's, the deepest first; a parent of -1 lies outside."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        inner = level[parent[level] >= 0]
        for value in values:
            np.add.at(value, parent[inner], value[inner])


def _id_text(ids: Iterable[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def branch_nodes(steps: pa.Table, crown: dict[bytes, int]) -> pa.Table:
    """The nodes of whole branches from all steps in them. `above` is the crown node that a branch hangs from."""
    rows = _keys(steps.column("node").to_pylist())
    order = np.lexsort((rows[:, 1], rows[:, 0]))
    new = np.append(True, (np.diff(rows[order].view(np.int64), axis=0) != 0).any(axis=1))
    first = order[new]
    table = SlotTable(rows[first])
    slot = np.empty(len(rows), np.int64)
    slot[order] = table.slots[np.cumsum(new) - 1]
    # One step of each node tells what all of them agree on.
    one = np.empty(len(first), np.int64)
    one[table.slots] = first
    conv_ids = steps.column("conv_id").to_numpy()
    convs = np.bincount(slot)
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, slot, conv_ids)
    depth, words = (steps.column(c).to_numpy()[one].astype(np.int64) for c in ("depth", "words"))
    parent_ids = steps.column("parent").take(pa.array(one)).to_pylist()
    parent = table.find(_keys(parent_ids))
    children = np.bincount(parent[parent >= 0], minlength=len(first))
    leaves, saved = (children == 0).astype(np.int64), (convs - 1) * words
    add_up(depth, parent, leaves, saved)
    ends = [NO_ENDS] * len(first)
    last = np.flatnonzero(steps.column("ends").to_numpy(zero_copy_only=False))
    last = last[np.lexsort((conv_ids[last], slot[last]))]
    for at, ids in groupby(zip(slot[last].tolist(), conv_ids[last].tolist(), strict=True), key=lambda pair: pair[0]):
        ends[at] = hashlib.sha256(_id_text(i for _, i in ids)).digest()
    above = [None if inside else node for inside, node in zip(parent >= 0, parent_ids, strict=True)]
    parent_conv = [int(least[p]) if p >= 0 else crown[node] for p, node in zip(parent.tolist(), parent_ids, strict=True)]
    columns = (least, depth, parent_conv, convs, children, leaves, saved, ends, above)
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(_NODES.items(), columns, strict=True)})


def crown_ends(steps: DataFrame, crown: DataFrame) -> DataFrame:
    """For crown nodes at which conversations end: `node` and the hash of these conversations' ids.

    Any share of all conversations may end at one node. Their ids are therefore ordered by range over
    many tasks and packed into short texts; one task then reads a node's texts in order, one after another.
    """
    rows = steps.where("ends").join(F.broadcast(crown), "node", "left_semi").select("node", "conv_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for node, pairs in groupby(zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True), key=lambda pair: pair[0]):
                ids = [i for _, i in pairs]
                out += [(node, ids[at], _id_text(ids[at : at + 512])) for at in range(0, len(ids), 512)]
            nodes, firsts, texts = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.binary()), "first": pa.array(firsts, pa.int64()), "ids": pa.array(texts, pa.binary())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        done = lambda: pa.RecordBatch.from_pydict({"node": pa.array([current], pa.binary()), "ends": pa.array([state.digest()], pa.binary())})
        for batch in batches:
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if node != current:
                    if current is not None:
                        yield done()
                    current, state = node, hashlib.sha256(ids)
                else:
                    state.update(b"," + ids)
        if current is not None:
            yield done()

    packed = rows.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(pack, "node binary, first long, ids binary")
    return packed.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digest, "node binary, ends binary")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    `turns` has conv_id, turn, role and text; `conversations` may list further conv_ids, also
    of conversations without turns. Turns come by number, null first, and within one number by
    their hashes. A null role or text counts as an empty one, and repeated rows are turns of
    their own. Rows without a conv_id are left out; other columns are ignored. Without any
    conversation there is no node, not even the root.

    Returns conv_id (the smallest of the conversations that start so), depth (turns), parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (childless nodes in the subtree),
    saved_tokens (words that need not be stored or read again, summed over the subtree) and
    ends_sha256 (hash of the ascending, comma-joined ids of the conversations that end here).
    """
    spark = turns.sparkSession
    steps = checkpointed(conversation_steps(turns, conversations))
    total = steps.count()
    limit = max(BRANCH_CONVERSATIONS, total // CROWN_NODES)
    passed = steps.groupBy("node", "parent", "depth", "words").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    # Steps add up to `total`, so fewer than CROWN_NODES nodes can have more than `limit` of them.
    top = passed.where((F.col("n_convs") > limit) | (F.col("depth") == 0)).collect()
    crown = {bytes(r["node"]): r["conv_id"] for r in top}
    shards = bucket_count(turns) + total // SHARD_STEPS
    names = [field.split()[0] for field in _STEPS.split(", ")]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each step below the crown the shard of its branch, which the first such step of a conversation names."""
        shard = -1
        for batch in batches:
            dealt = []
            for node in batch.column("node").to_pylist():
                if node in crown:
                    shard = -1
                elif shard < 0:
                    shard = int.from_bytes(node[:8], "little") % shards
                dealt.append(shard)
            part = pa.array(dealt, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, part], [*names, "shard"]).filter(pc.greater_equal(part, 0))

    branches = steps.mapInArrow(deal, f"{_STEPS}, shard int").groupBy("shard").applyInArrow(lambda table: branch_nodes(table, crown), _NODE_COLUMNS)
    nodes = written(branches, "trie-branches")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.lower(F.hex("ends")).alias("ends_sha256")]
    if not top:
        return nodes.select(columns)
    below = {bytes(r["above"]): r for r in nodes.where("above is not null").groupBy("above").agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).collect()}
    ends = {bytes(r["node"]): bytes(r["ends"]) for r in crown_ends(steps, spark.createDataFrame([(n,) for n in crown], "node binary")).collect()}
    return nodes.select(columns).unionByName(spark.createDataFrame(_crown_nodes(top, below, ends), _NODE_COLUMNS.removesuffix(", above binary")).select(columns))


def _crown_nodes(top: list, below: dict, ends: dict[bytes, bytes]) -> list[tuple]:
    """The crown's own rows: what hangs below each node, added up like the branches."""
    slot = {bytes(r["node"]): i for i, r in enumerate(top)}
    parent = np.array([-1 if r["parent"] is None else slot[bytes(r["parent"])] for r in top])
    hanging = lambda name: np.array([below[node][name] if node in below else 0 for node in slot], np.int64)
    children = np.bincount(parent[parent >= 0], minlength=len(top)) + hanging("children")
    leaves = hanging("leaves") + (children == 0)
    saved = hanging("saved") + np.array([(r["n_convs"] - 1) * r["words"] for r in top], np.int64)
    add_up(np.array([r["depth"] for r in top]), parent, leaves, saved)
    sums = zip(children.tolist(), leaves.tolist(), saved.tolist(), strict=True)
    return [
        (r["conv_id"], r["depth"], top[p]["conv_id"] if p >= 0 else None, r["n_convs"], *own, ends.get(node, NO_ENDS))
        for r, p, own, node in zip(top, parent.tolist(), sums, slot, strict=True)
    ]
