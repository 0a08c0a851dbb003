"""Compress vectors to a byte for each of a few parts, with codebooks trained on all rows.

Each part position has a codebook of up to 256 entries.  Every round assigns each
part to its nearest entry and moves the entries to the means of their parts.
Entries move little after the first rounds, so most comparisons can be skipped:
a row keeps, for each group of entries, a lower bound of its distance to them and
the round in which that bound was measured.  All codebooks so far are retained, so
the bound loses only the net way that an entry has gone since then, which is never
more than the sum of its steps.  Groups that the bound can't rule out are scanned
again exactly.

Components are integers and squared distances exact, so results don't depend on
how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.corpus import stored

#: Entries that share one lower bound.
GROUP = 16
#: Components must stay below this, so that sums of squares are exact in doubles.
MOST = 1 << 22
STATE = "vec_id long, label string, vector array<int>, codes array<int>, bounds array<float>, stamps array<int>, error long"


def usable_rows(table: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector = floor(scale * x) of the rows that can be compressed."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                        F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    # Larger values than an int holds end up at its limit, which the first assignment refuses.
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(2**31 - 1)), F.lit(-2**31)).cast("int"))
    return rows.where(F.size("embedding") == (usual.n if usual else 0)).select("vec_id", "label", whole.alias("vector"))


def lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow list column."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype="i4") * values.shape[1], values.ravel())


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def net_moves(history: list[np.ndarray], part: int) -> np.ndarray:
    """For each past round and group: the furthest that an entry of the group lies from its place in that round."""
    gone = np.sqrt(((np.stack(history)[:, part] - history[-1][part]) ** 2).sum(axis=2))
    return np.maximum.reduceat(gone, np.arange(0, gone.shape[1], GROUP), axis=1)


def assign_part(vectors: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray,
                book: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Set each row's nearest entry of one part's codebook, ties to the lower index; returns squared distances.

    codes, bounds and stamps are changed in place.  A group's bound is the
    distance to its nearest entry other than the row's own.
    """
    now = len(moves) - 1
    nearest, found = np.full(len(vectors), np.inf), np.zeros(len(vectors), "i4")
    second = np.zeros(len(vectors))  # next to the nearest, in the nearest one's group
    squares = (vectors**2).sum(axis=1)

    def scan(group: int, rows: np.ndarray) -> None:
        entries = book[group * GROUP:(group + 1) * GROUP]
        away = squares[rows, None] - 2 * (vectors[rows] @ entries.T) + (entries**2).sum(axis=1)
        best = away.argmin(axis=1)
        at = np.arange(len(rows))
        low = away[at, best]
        away[at, best] = np.inf
        bounds[rows, group], stamps[rows, group] = np.sqrt(low) * (1 - 1e-6), now
        entry = best + group * GROUP
        wins = (low < nearest[rows]) | ((low == nearest[rows]) & (entry < found[rows]))
        won = rows[wins]
        nearest[won], found[won], second[won] = low[wins], entry[wins], away.min(axis=1)[wins]

    own = codes // GROUP
    groups = range(bounds.shape[1])
    for group in groups:
        if len(rows := np.flatnonzero(own == group)):
            scan(group, rows)
    reach = np.sqrt(nearest) * (1 + 1e-6)
    for group in groups:
        left = bounds[:, group] - moves[stamps[:, group], group]
        if len(rows := np.flatnonzero((own != group) & (left <= reach))):
            scan(group, rows)
    at = np.arange(len(vectors))
    bounds[at, found // GROUP] = np.minimum(np.sqrt(second) * (1 - 1e-6), np.finfo("f4").max)
    codes[:] = found
    return nearest


def assigned(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The rows with codes, bounds and error by the last codebooks of `history` (part, entry, component)."""
    parts, entries, width = history[-1].shape
    groups = -(-entries // GROUP)
    moves = [net_moves(history, part) for part in range(parts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch, "vector")
            if len(history) == 1:
                if np.abs(vectors.astype("i8")).max() >= MOST:
                    raise ValueError(f"scaled components must lie below {MOST}")
                codes = np.zeros((batch.num_rows, parts), "i4")
                bounds, stamps = np.zeros((2, batch.num_rows, parts * groups))
                bounds, stamps = bounds.astype("f4"), stamps.astype("i4")
            else:
                codes, bounds, stamps = (matrix(batch, c).copy() for c in ("codes", "bounds", "stamps"))
            error = np.zeros(batch.num_rows)
            for part in range(parts):
                own, wide = slice(part * groups, (part + 1) * groups), slice(part * width, (part + 1) * width)
                error += assign_part(vectors[:, wide].astype("f8"), codes[:, part], bounds[:, own], stamps[:, own],
                                     history[-1][part], moves[part])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["vector"], lists(codes), lists(bounds), lists(stamps),
                 pa.array(error.astype("i8"))], ["vec_id", "label", "vector", "codes", "bounds", "stamps", "error"])

    return stored(rows.mapInArrow(run, STATE), "vector_codes")


def moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts assigned to them; unused entries stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1))  # the last place counts
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, codes = matrix(batch, "vector").reshape(batch.num_rows, parts, width), matrix(batch, "codes")
            for part in range(parts):
                of = (codes[:, part, None] == np.arange(entries)).astype("f8")
                total[part, :, :width] += of.T @ vectors[:, part]
                total[part, :, width] += of.sum(axis=0)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells].astype("i8"))], ["cell", "total"])

    sums = rows.select("vector", "codes").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(parts * entries * (width + 1), "i8")
    total[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def compress_vectors(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, codes and error of every usable row, and the codebooks (part, entry, component).

    table has vec_id, embedding and label; other columns are ignored.  Left out
    are rows without vec_id and vectors that are null, empty, of another length
    than most, or hold null or non-finite components.  Repeated rows each count.
    Codebooks start as the rows of the smallest vec_ids (fewer than `entries`, if
    the table has fewer).  error is the squared distance between the scaled
    vector and its decoded codes.  An empty table gives no rows.
    """
    rows = usable_rows(table, scale)
    first = np.array([r.vector for r in rows.orderBy("vec_id", "vector").limit(entries).collect()], "i8")
    if not len(first):
        return table.sparkSession.createDataFrame([], "vec_id long, label string, codes array<int>, error long"), np.zeros((parts, 0, 0), "i8")
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    history = [first.reshape(len(first), parts, -1).swapaxes(0, 1)]
    for _ in range(rounds):
        rows = assigned(rows, history)
        history.append(moved(rows, history[-1]))
    return assigned(rows, history).select("vec_id", "label", "codes", "error"), history[-1]


def decoded(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The scaled vectors that rows of codes stand for."""
    return np.concatenate([books[part][codes[:, part]] for part in range(len(books))], axis=1)
