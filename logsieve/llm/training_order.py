"""Token sequences written in training order, as fixed-stride binary shards.

Documents are encoded and cut into sequences of `length` ids.  A sequence's
number follows from its partition and its place there, so all are numbered in
one pass.  A keyed Feistel permutation of the numbers (cycle-walking keeps it
within their range) gives each sequence its place in the training order; no
table of the permutation exists anywhere.  Each shard is a range of places,
written in order; counting on from shard to shard gives the global slots.  All
records have the same size, so a trainer that stopped after any slot continues
at a computed file and byte.

A record is `length` little-endian unsigned 16-bit ids and a line end.  Null and
empty texts leave their end id only; an empty table leaves no shard.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.corpus import texts

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Without two white-space characters in a row, every space starts a new split.
RUN = re.compile(r"\s\s")
#: Words kept per task; beyond it the store starts anew.
MOST_WORDS = 600_000
ROUNDS = 4
SHARD_CHARACTERS = 32_000_000
#: Numbers set aside for the sequences of one partition.
PER_PART = 1 << 32


class ByteTokenizer:
    """Encodes texts to 16-bit ids with a rank file; words that repeat are encoded once."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.model.encode_ordinary(text), "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        if RUN.search(text):
            return self.ids(text)
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        first, *words = text.split(" ")
        known, out = self.known, [self.ids(first)]
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self.ids(" " + word)
            out.append(ids)
        return b"".join(out)


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of range(size), applied to `numbers`.

    A balanced Feistel network permutes the next power of four; results outside
    the range go through it again until they fall inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [np.uint64(zlib.crc32(f"{key} {i}".encode()) | 1) for i in range(ROUNDS)]
    out = numbers.astype("u8")
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mix = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mix = (mix ^ (mix >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mix >> np.uint64(32) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype("i8")


def sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int, pad: int) -> DataFrame:
    """part, nth and ids (a full record) of each sequence.

    A partition's documents, each closed by the end id, form one stream that is
    cut every `length` ids; only its last sequence is padded.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, end = ByteTokenizer(tokenizer), np.array([end_id], "<u2").tobytes()
        stride, nth, rest, part = 2 * length, 0, b"", 0
        for frame in frames:
            part = int(frame["part"].iloc[0])
            for at in range(0, len(frame), 1000):
                stream = rest + b"".join(model.encode(text) + end for text in frame["text"].iloc[at:at + 1000])
                full = len(stream) // stride
                yield pd.DataFrame({"part": part, "nth": np.arange(nth, nth + full),
                                    "ids": [stream[i * stride:(i + 1) * stride] for i in range(full)]})
                nth, rest = nth + full, stream[full * stride:]
        if rest:
            filler = np.full((stride - len(rest)) // 2, pad, "<u2").tobytes()
            yield pd.DataFrame({"part": [part], "nth": [nth], "ids": [rest + filler]})

    return texts(docs).select("text", F.spark_partition_id().alias("part")).mapInPandas(cut, "part long, nth long, ids binary")


def write_training_order(docs: DataFrame, tokenizer: str, path: str, length: int = 2048, end_id: int = 50256,
                         pad: int = 50256, key: int = 1, shards: int | None = None) -> None:
    """Write all sequences of `docs` in a random but reproducible order, one file per shard, in folders shard=k.

    By default there is a shard for every 32 million characters, so that one fits a task at any size.
    """
    if shards is None:
        shards = 1 + (docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // SHARD_CHARACTERS
    rows = sequences(docs, tokenizer, length, end_id, pad)
    size = docs.rdd.getNumPartitions() * PER_PART

    @F.pandas_udf("long")
    def place(part: pd.Series, nth: pd.Series) -> pd.Series:
        return pd.Series(permuted((part * PER_PART + nth).to_numpy(), size, key))

    per_shard = -(-size // shards)
    ordered = rows.select(place("part", "nth").alias("place"), "ids").withColumn("shard", F.expr(f"place div {per_shard}"))
    (ordered.repartition("shard").sortWithinPartitions("shard", "place")
     .select("shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").text(path))


def read_training_order(spark: SparkSession, path: str, length: int = 2048, first_slot: int = 0) -> DataFrame:
    """slot, shard, position (byte in the shard's file) and ids of the sequences from `first_slot` on.

    Only shards that hold such slots are read.
    """
    stride = 2 * length + 1
    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # nothing was written
        return spark.createDataFrame([], "slot long, shard int, position long, ids binary")
    sizes = sorted((int(r.shard), r.length // stride) for r in files.select("shard", "length").collect())  # one row per shard
    starts = dict(zip((k for k, _ in sizes), np.cumsum([0] + [n for _, n in sizes]).tolist()))
    wanted = [(k, starts[k], max(0, first_slot - starts[k]), n) for k, n in sizes if starts[k] + n > first_slot]
    if not wanted:
        return spark.createDataFrame([], "slot long, shard int, position long, ids binary")
    # Records are cut out one by one, so a task holds one file and never a second copy of it.
    ranges = spark.createDataFrame(wanted, "of int, start long, low long, high long")
    chosen = files.where(F.col("shard").isin([k for k, *_ in wanted])).join(F.broadcast(ranges), F.col("shard") == F.col("of"))
    return chosen.select("shard", "start", "content", F.explode(F.expr("sequence(low, high - 1)")).alias("nth")).select(
        (F.col("start") + F.col("nth")).alias("slot"), F.col("shard").cast("int").alias("shard"),
        (F.col("nth") * stride).alias("position"), F.expr(f"substring(content, int(nth * {stride} + 1), {stride - 1})").alias("ids"))
