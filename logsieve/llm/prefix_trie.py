"""The tree of conversation prefixes, to see how many tokens shared beginnings could save.

Conversations are dealt in blocks of neighbouring conv_ids.  A block indexes each
(position, turn) by a bitset of the conversations that have it.  A depth-first walk
intersects a node's bitset with the index: every intersection is a child, its set
bits are its members, and those as long as the node is deep end there.  Where one
member is left, the rest of its turns follow without further intersections.

Blocks meet only in short rows, one for each node and block, however many
conversations share a beginning.  Totals over subtrees are taken inside blocks too:
each node counts in the first block that has it, where all its ancestors are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.corpus import stored
from logsieve.llm.shingles import mixed

#: A block's most conversations, and the turns that are read before blocks are cut.
CONVERSATIONS, TURNS = 4096, 200_000
PATH = ["path_a", "path_b"]
LOCAL = ("block long, place int, up int, path_a long, path_b long, depth long, conv_id long, members long, "
         "chars long, inner boolean, ends string")
STEP = np.uint64(0x9E3779B97F4A7C15)


def turn_rows(conversations: DataFrame, also: DataFrame | None) -> DataFrame:
    """conv_id, turn, a 128-bit hash of role and text, and the text's code points; rows of `also` have -1 of those."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
                                F.length(text).cast("long").alias("chars"))
    if also is not None:
        rows = rows.unionByName(also.selectExpr("cast(conv_id as long) as conv_id", "0L as turn", "0L as a", "0L as b", "-1L as chars"))
    return rows.where("conv_id is not null")


def path_hashes(turns: np.ndarray, place: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash for the beginning up to each turn: the sum of its turns' hashes, each mixed with its place."""
    total = np.concatenate([np.zeros(1, "u8"), mixed(turns.view("u8") + (place + 1).astype("u8") * STEP).cumsum(dtype="u8")])
    return (total[1:] - total[first]).view("i8")


def block_nodes(frame: pd.DataFrame) -> pd.DataFrame:
    """The prefix tree of whole conversations, sorted by conv_id and turn, parents before children."""
    ids, start = np.unique(frame["conv_id"].to_numpy("i8"), return_index=True)
    real = frame["chars"].to_numpy() >= 0
    before = np.concatenate([[0], real.cumsum()])
    first = before[start]
    length = np.diff(np.append(first, before[-1]))
    frame = frame[real]
    a, b, chars = (frame[c].to_numpy("i8") for c in ("a", "b", "chars"))
    place = np.arange(len(frame)) - np.repeat(first, length)
    paths = [path_hashes(turns, place, np.repeat(first, length)) for turns in (a, b)]

    # The index: which conversations have a turn at a place, as bits of whole numbers.
    _, posting = np.unique(mixed(a.view("u8") + (place + 1).astype("u8") * STEP), return_inverse=True)
    having, ended = [0] * (posting.max() + 1 if len(posting) else 0), {}
    for i, (at, n) in enumerate(zip(first.tolist(), length.tolist())):
        for p in posting[at:at + n].tolist():
            having[p] |= 1 << i
        ended[n] = ended.get(n, 0) | 1 << i

    member, depth, size, up, inner, ends = [], [], [], [], [], {}
    todo = [((1 << len(ids)) - 1, 0, -1)]
    while todo:
        members, deep, parent = todo.pop()
        here, i = len(member), (members & -members).bit_length() - 1
        if members.bit_count() == 1:
            left = int(length[i]) - deep
            member += [i] * (left + 1)
            depth += range(deep, deep + left + 1)
            size += [1] * (left + 1)
            up += [parent, *range(here, here + left)]
            inner += [True] * left + [False]
            ends[here + left] = str(ids[i])
            continue
        stop = members & ended.get(deep, 0)
        rest = members ^ stop
        member.append(i), depth.append(deep), size.append(members.bit_count()), up.append(parent), inner.append(rest > 0)
        if stop:
            bits = np.frombuffer(stop.to_bytes(len(ids) // 8 + 1, "little"), "u1")
            ends[here] = ",".join(map(str, ids[np.flatnonzero(np.unpackbits(bits, bitorder="little"))].tolist()))
        while rest:
            child = members & having[posting[first[(rest & -rest).bit_length() - 1] + deep]]
            todo.append((child, deep + 1, here))
            rest &= ~child

    member, depth = np.array(member), np.array(depth)
    last = first[member] + depth - 1  # a node's last turn, by any of its members
    turned = lambda values: np.where(depth > 0, values[last] if len(values) else 0, 0)
    return pd.DataFrame({"block": ids[0], "place": np.arange(len(member)), "up": up, "path_a": turned(paths[0]), "path_b": turned(paths[1]),
                         "depth": depth, "conv_id": ids[member], "members": size, "chars": turned(chars), "inner": inner,
                         "ends": [ends.get(k) for k in range(len(member))]})


def in_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The trees of blocks of whole conversations, from frames sorted by conv_id and turn."""
    held = []
    for frame in frames:
        if not len(frame):
            continue
        held.append(frame)
        last = frame["conv_id"].iloc[-1]
        if sum(map(len, held)) < TURNS or held[0]["conv_id"].iloc[0] == last:
            continue
        whole = pd.concat(held)
        done = whole["conv_id"] < last  # the last conversation may go on
        yield from cut(whole[done])
        held = [whole[~done]]
    if held:
        yield from cut(pd.concat(held))


def cut(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    number = np.unique(frame["conv_id"], return_inverse=True)[1]
    for _, part in frame.groupby(number // CONVERSATIONS):
        yield block_nodes(part)


def below(frame: pd.DataFrame) -> pd.DataFrame:
    """What one block adds to each of its nodes: children, leaves and saved tokens of the nodes that count here."""
    frame = frame.sort_values("place")
    up, mine = frame["up"].to_numpy(), frame["mine"].to_numpy()
    leaves = (mine & ~frame["inner"]).astype("i8").tolist()
    saved = np.where(mine, (frame["n_convs"] - 1) * frame["chars"], 0).tolist()
    children = np.bincount(up[mine & (up >= 0)], minlength=len(up))
    for i, parent in zip(range(len(up) - 1, 0, -1), up[:0:-1].tolist()):
        leaves[parent] += leaves[i]
        saved[parent] += saved[i]
    above = pd.arrays.IntegerArray(frame["first"].to_numpy("i8")[up], ~mine | (up < 0))
    return pd.DataFrame({"path_a": frame["path_a"].to_numpy(), "path_b": frame["path_b"].to_numpy(), "depth": frame["depth"].to_numpy(),
                         "parent_conv_id": above, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def end_checksums(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each node's ends, piece by piece in the order of blocks, so that no list is held whole."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, so_far = None, None
        for frame in frames:
            done = []
            for a, b, depth, ends in zip(*(frame[c] for c in (*PATH, "depth", "ends"))):
                if (a, b, depth) == node:
                    so_far.update(b"," + ends.encode())
                    continue
                if node:
                    done.append((*node, so_far.hexdigest()))
                node, so_far = (a, b, depth), sha256(ends.encode())
            yield pd.DataFrame(done, columns=[*PATH, "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, so_far.hexdigest())], columns=[*PATH, "depth", "ends_sha256"])

    key = [*PATH, "depth"]
    return pieces.repartition(*key).sortWithinPartitions(*key, "block").select(*key, "ends").mapInPandas(
        run, "path_a long, path_b long, depth long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning (node) of the conversations, from the empty one on.

    Returns conv_id (the smallest conversation that begins so), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (characters that
    need not be repeated below, if every node is kept once) and ends_sha256 (of the
    conv_ids that end here, ascending, joined by commas).

    Turns follow their number, null first; equal numbers are ordered by a hash of
    role and text.  Null roles and texts are empty, and repeated rows are turns of
    their own.  `also` may name conversations (conv_id) that can be without turns.
    Rows without conv_id are left out, and no conversations give no rows.  One
    conversation's turns, without their texts, must fit into a task's memory.
    """
    rows = turn_rows(conversations, also)
    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions(
        "conv_id", F.col("chars") < 0, F.col("turn").asc_nulls_first(), "a", "b").select("conv_id", "a", "b", "chars")
    local = stored(ordered.mapInPandas(in_blocks, LOCAL), "prefix_tree_blocks")
    key = [*PATH, "depth"]
    nodes = local.groupBy(*key).agg(F.sum("members").alias("n_convs"), F.min("conv_id").alias("first"),
                                    F.max("inner").alias("inner"), F.min("block").alias("home"))
    nodes = stored(nodes, "prefix_tree_nodes")
    parts = local.select("block", "place", "up", *key, "chars").join(nodes, key).withColumn("mine", F.expr("block = home")).drop("home")
    totals = parts.groupBy("block").applyInPandas(
        below, "path_a long, path_b long, depth long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long")
    totals = totals.groupBy(*key).agg(F.max("parent_conv_id").alias("parent_conv_id"), *[
        F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    ends = end_checksums(local.where("ends is not null").select(*key, "block", "ends"))
    return nodes.join(totals, key).join(ends, key, "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
