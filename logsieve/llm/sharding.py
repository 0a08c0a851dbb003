"""Consistent placement of rows on shards by a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming its next preferred free slot, until the
table is full; all shards then own nearly equal parts, and adding or removing
one moves few rows besides its own.  A row's key hashes to a slot, and a
broadcast of the table (its size is fixed) gives the shard.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.corpus import fresh


def is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: list[str], slots: int) -> np.ndarray:
    """The number of the owning shard for each slot; `slots` is prime and at least the number of shards."""
    if not is_prime(slots) or not 0 < len(shards) <= slots:
        raise ValueError("slots must be a prime number, and there must be 1 to that many shards")
    first = [zlib.crc32(name.encode()) % slots for name in shards]
    step = [zlib.crc32(b"step " + name.encode()) % (slots - 1) + 1 for name in shards]
    owner = np.full(slots, -1)
    nth = [0] * len(shards)
    filled = 0
    while True:
        for shard in range(len(shards)):
            while owner[slot := (first[shard] + nth[shard] * step[shard]) % slots] >= 0:
                nth[shard] += 1
            owner[slot] = shard
            filled += 1
            if filled == slots:
                return owner


def place_on_shards(rows: DataFrame, key: Column, shards: list[str], slots: int = 65_537) -> DataFrame:
    """The rows with two more columns, slot and shard (the name).

    Equal keys share a shard; null keys share one too.  If the rows have columns
    of these names, the new ones get an underscore.
    """
    slot, shard = fresh("slot", rows), fresh("shard", rows)
    table = [(i, shards[n]) for i, n in enumerate(lookup_table(shards, slots))]
    owners = rows.sparkSession.createDataFrame(table, f"`{slot}` int, `{shard}` string")
    placed = rows.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(owners), slot).select(*rows.columns, slot, shard)
