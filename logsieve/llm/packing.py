"""Pack tokenized documents into training sequences of a fixed length.

Shortest-pack-first over the length histogram: documents are cut into pieces
of at most `capacity` ids, and only the histogram of piece lengths (at most
`capacity` rows) comes to the driver.  Lengths are placed longest first, each
into the shortest pack so far; if it doesn't fit there, it fits nowhere and
opens new packs.
Packs of the same make-up are one pattern with a count, so the work follows
the number of lengths, not of documents.  Patterns are then joined back to the
pieces by each piece's rank among those of its length.

Null and empty texts become one piece that holds the end id alone.  Repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from bisect import insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.corpus import stored, texts
from logsieve.llm.tokens import word_tokenizer

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, nth long, ids binary"
PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")
#: Texts encoded together; bounds a task's memory.
BATCH = 500


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Cut documents every `capacity` ids; nth counts pieces of one length within a partition."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, end = word_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        seen = np.zeros(capacity + 1, "int64")
        for frame in frames:
            for at in range(0, len(frame), BATCH):
                part, rows = frame.iloc[at:at + BATCH], []
                for doc, pid, ids in zip(part["doc_id"], part["part"], model.encode(part["text"].tolist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        piece = ids[4 * start:4 * (start + capacity)]
                        length = len(piece) // 4
                        rows.append((doc, start, length, zlib.crc32(piece), total, pid, seen[length],
                                     piece if keep_ids else None))
                        seen[length] += 1
                yield typed(pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]))

    return texts(docs).withColumn("part", F.spark_partition_id()).mapInPandas(cut, PIECES)


def typed(frame: pd.DataFrame) -> pd.DataFrame:
    """Document ids may be null."""
    return frame.assign(doc_id=frame["doc_id"].astype("Int64"))


def packs(histogram: Iterable[tuple[int, int]], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns as ({length: times in a pack}, number of packs) for (length, count) rows."""
    open_packs: dict[int, list[tuple[dict[int, int], int]]] = {}  # by room left
    rooms: list[int] = []
    done: list[tuple[dict[int, int], int]] = []

    def put(pattern: dict[int, int], count: int, room: int) -> None:
        if not room:
            done.append((pattern, count))
            return
        if room not in open_packs:
            open_packs[room] = []
            insort(rooms, room)
        open_packs[room].append((pattern, count))

    for length, left in sorted(histogram, reverse=True):
        while left:
            if not rooms or rooms[-1] < length:  # no room anywhere: open packs of this length alone
                each = min(left, capacity // length)
                number = left // each
                put({length: each}, number, capacity - each * length)
                left -= number * each
                continue
            room = rooms[-1]
            pattern, count = open_packs[room].pop()
            if not open_packs[room]:
                del open_packs[room], rooms[-1]
            number = min(count, left)
            if count > number:
                put(pattern, count - number, room)
            put({**pattern, length: pattern.get(length, 0) + 1}, number, room - length)
            left -= number
    return done + [p for of_room in open_packs.values() for p in of_room]


def slots(patterns: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Where ranks go: rows (length, first rank, pieces per pack, first sequence, first offset).

    Each row holds from its first rank up to the next row of the same length.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length, each in pattern.items():
            rows.append((length, used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + count * each
            offset += length * each
        sequence += count
    return np.array(sorted(rows), "int64").reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
                   keep_ids: bool = True) -> DataFrame:
    """One row per piece: its place in its document and in its packed sequence.

    ids holds the piece's little-endian 32-bit ids (null without `keep_ids`).
    A sequence's pieces, by offset, leave no gap from 0; what remains up to
    `capacity` is padding.
    """
    cut = stored(pieces(docs, tokenizer, capacity, end_id, keep_ids), "packing_pieces")
    counts = cut.groupBy("part", "length").count()
    histogram = counts.groupBy("length").agg(F.sum("count")).collect()  # at most `capacity` rows
    table = slots(packs([tuple(r) for r in histogram], capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = (table[:, 0] << 48) + table[:, 1]
        for frame in frames:
            length, rank = frame["length"].to_numpy(), (frame["nth"] + frame["earlier"]).to_numpy()
            _, first, each, sequence, offset = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            turn = rank - first
            yield typed(frame.assign(sequence_id=sequence + turn // each, offset=offset + turn % each * length)[
                [c.split()[0] for c in PACKED.split(", ")]])

    return cut.join(offsets, ["part", "length"]).mapInPandas(place, PACKED)
