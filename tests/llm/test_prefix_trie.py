import hashlib

import numpy as np
import pytest

from metrolens.llm import prefix_trie
from metrolens.llm.slots import SlotTable
from tests.llm.conftest import clash

TURNS = "conv_id long, turn long, role string, text string"
NAMES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(conversations):
    """The nodes by looking at every prefix of every conversation, a dict of conv_id to its (role, text) turns."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        children = [other for other in subtree if len(other) == len(node) + 1]
        leaves = [other for other in subtree if not any(o[:-1] == other for o in subtree if o)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode().split()) for o in subtree if o)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(trie):
    assert tuple(trie.columns) == NAMES
    return sorted((tuple(r) for r in trie.collect()), key=str)


@pytest.mark.parametrize("branch", [0, 3, 10_000])
def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch, branch):
    monkeypatch.setattr(prefix_trie, "BRANCH_CONVERSATIONS", branch)
    random = np.random.default_rng(branch)
    # Turns made up for the test; a third of all conversations are one, and few different turns make many shared beginnings.
    conversations = {int(i): [(["user", "assistant", ""][random.integers(3)], "w " * int(random.integers(4))) for _ in range(random.integers(1, 6))] for i in random.choice(500, 120, replace=False) - 50}
    for conv_id in list(conversations)[:40]:
        conversations[conv_id] = [("user", "same  words here"), ("assistant", "yes")]
    rows = [(i, t, role or None, text or None) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    silent = {1000: [], 1001: []}
    table = clash(spark.createDataFrame(rows, TURNS).repartition(5), "node", "shard", "words", "depth")
    listed = spark.createDataFrame([(i, "x") for i in [*silent, next(iter(conversations)), None]], "conv_id long, turn string").select("conv_id")
    assert found(prefix_trie.prefix_trie(table, listed)) == expected(conversations | silent)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, "user", "a b"), (1, 0, "user", "a b"), (None, 0, "user", "lost"), (2, 5, "user", "first"), (3, 1, None, None), (4, 1, "", "long " * 200_000)]
    rows += [(5, t, "user", "deep") for t in range(3000)] + [(6, t, "user", "deep") for t in range(2999)]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).toPandas()
    assert len(trie) == 1 + 3 + 1 + 1 + 3000
    root = trie[trie["depth"] == 0].iloc[0]
    assert (root["n_convs"], root["n_children"], root["n_leaves"], root["saved_tokens"]) == (6, 4, 4, 1 + 2999)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_every_key_has_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (50_000, 2), dtype=np.uint64)
    table = SlotTable(keys[:40_000])
    assert np.array_equal(np.sort(table.slots), np.arange(40_000))
    assert np.array_equal(table.find(keys), np.append(table.slots, np.full(10_000, -1)))
    assert len(SlotTable(keys[:0]).find(keys[:3])) == 3
