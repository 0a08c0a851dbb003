"""The prefix tree against a plain dictionary of prefixes, on made-up conversations."""

import random
from hashlib import sha256

import pandas as pd

from logsieve.llm import prefix_trie


def plain_tree(said):
    """Node rows of {conv_id: [(role, text), ...]}, by listing every prefix."""
    members, ends = {}, {}
    for conv in sorted(said):
        turns = tuple(said[conv])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    children, leaves, saved = ({node: 0 for node in members} for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1]) if node else 0)
    digest = lambda node: sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
    return sorted(((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node],
                    saved[node], digest(node)) for node, convs in members.items()), key=repr)


def tree_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_tree_equals_listed_prefixes(spark):
    draw = random.Random(5)
    # Made-up turns from a small vocabulary, so that many beginnings are shared.
    said = {conv: [(draw.choice(["user", ""]), draw.choice(["héllo", "", "ok 𝄞"])) for _ in range(draw.randrange(6))]
            for conv in range(-3, 400)}
    said[401] = said[402] = [("user", "again")] * 300
    rows = [(conv, None if i == 0 else 10 * i, role or None, text or None, "x", 1)
            for conv, turns in said.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)],
                                  "conv_id long, turn long, role string, text string, ends string, depth int").repartition(4)
    ids = spark.createDataFrame([(conv,) for conv in said], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # so that there are several blocks
    try:
        assert tree_rows(prefix_trie.prefix_trie(table, ids)) == plain_tree(said)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_blocks_keep_conversations_whole(monkeypatch):
    monkeypatch.setattr(prefix_trie, "CONVERSATIONS", 3)
    monkeypatch.setattr(prefix_trie, "TURNS", 20)
    frame = pd.DataFrame([(conv, turn, turn + 1, 4) for conv in range(10) for turn in range(conv)], columns=["conv_id", "a", "b", "chars"])
    blocks = list(prefix_trie.in_blocks(iter(frame.iloc[at:at + 4] for at in range(0, len(frame), 4))))
    assert all(b["conv_id"].nunique() <= 3 for b in blocks)
    roots = pd.concat(b[b["depth"] == 0] for b in blocks)
    assert roots["members"].sum() == 9 and roots["block"].is_unique
    # Conversations are prefixes of each other here, so a block is a chain as long as its longest one.
    assert [len(b) for b in blocks] == [b["depth"].max() + 1 for b in blocks]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0
