"""Near-duplicate documents by weighted Jaccard similarity of shingle bags.

BagMinHash: every shingle owns one Poisson process for each dyadic range of
weights ([0, 1), [1, 2), [2, 4), ...).  A shingle that occurs w times uses the
points whose weight is below w; each point falls on one of the signature's
components, which keeps its earliest.  Two bags then agree in a component with
a probability equal to their weighted Jaccard similarity, and the number of
points drawn follows the signature's size, not the counts.

Steps: equal bags share a class from the start, so thousands of copies cost one
comparison at most.  Signatures are cut into bands, and each band value has a pivot.  In
each turn a document is compared with one pivot of another class, on the bags themselves;
turns go on while they link many documents, so groups of near copies never become all
their pairs.  Documents that still share a band value but no class are then joined
exactly, by the rarest shingles of their bags: two bags as similar as asked have one of
them in common.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.corpus import fresh, stored, texts
from logsieve.llm.shingles import bag, mixed
from logsieve.operators.graph import connected_components, narrow

BAGS = "doc_id long, shingles long, bag_key binary, bag binary, bands array<long>"
GAMMA = np.uint64(0x9E3779B97F4A7C15)
#: Pivots go on while a turn links more than this share of the documents compared.
WORTHWHILE = 0.01
#: Bits of a shingle hash by which its frequency is counted.
SLOT_BITS = 20


def processes(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each shingle and dyadic range below its weight: seed, range start, range width, weight."""
    parts = [(mixed(hashes), np.zeros(len(hashes)), np.ones(len(hashes)), counts)]
    start = 1
    while (more := counts > start).any():
        hashes, counts = hashes[more], counts[more]
        parts.append((mixed(hashes ^ np.uint64(start)), np.full(len(hashes), float(start)),
                      np.full(len(hashes), float(start)), counts))
        start *= 2
    return tuple(np.concatenate(x) for x in zip(*parts))


def signature(hashes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """`size` earliest points, one for each component, as floats; equal floats are the same point."""
    seeds, start, width, weight = processes(hashes, counts)
    until = size * (np.log(size) + 4) / counts.sum()
    while True:
        # So many points that each process passes `until`, but for one in many millions.
        expected = until * width.max()
        turns = np.arange(1, int(expected + 6 * np.sqrt(expected) + 16), dtype="u8")
        earliest = np.full(size, np.inf)
        block = max(1, 4_000_000 // len(turns))  # bounds the memory of long texts
        for at in range(0, len(seeds), block):
            part = slice(at, at + block)
            random = mixed(seeds[part, None] + turns * GAMMA)
            times = (-np.log1p((random >> np.uint64(11)) * -2.0**-53) / width[part, None]).cumsum(axis=1)
            row, turn = np.nonzero(times < until)
            point = mixed(random[row, turn] ^ GAMMA)
            level = start[part][row] + (point >> np.uint64(32)) * 2.0**-32 * width[part][row]
            kept = level < weight[part][row]
            np.minimum.at(earliest, ((point & np.uint64(0xFFFFFFFF)) % np.uint64(size))[kept].astype("i8"),
                          times[row, turn][kept])
        if np.isfinite(earliest).all():
            return earliest
        until *= 2


def band_keys(points: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of the signature, different between bands."""
    rows = points.view("u8").reshape(bands, -1)
    key = np.arange(bands, dtype="u8") * GAMMA
    for i in range(rows.shape[1]):
        key = mixed(key + rows[:, i])
    return key.view("i8")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags."""
    _, i, j = np.intersect1d(a[0], b[0], return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return shared / (a[1].sum() + b[1].sum() - shared)


def packed(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """A bag in few bytes: its size, 32 bits of each shingle hash, then the counts if any is over 1."""
    parts = [[len(hashes)], hashes >> np.uint64(32), counts if counts.max() > 1 else []]
    return np.concatenate([np.asarray(p, "<u4") for p in parts]).tobytes()


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(data, "<u4")
    size, values = values[0], values[1:]
    return values[:size], values[size:] if len(values) > size else np.ones(size, "u4")


def bags(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Bag and band keys of each document; documents without words have null ones."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                out = []
                for doc, text in frame.iloc[at:at + 1000].itertuples(index=False):
                    hashes, counts = bag(text, words)
                    if not len(hashes):
                        out.append((doc, 0, None, None, None))
                        continue
                    data = packed(hashes, counts)
                    key = mixed(hashes * counts.astype("u8")).sum(dtype="u8").tobytes() + zlib.crc32(data).to_bytes(4, "little")
                    out.append((doc, int(counts.sum()), key, data,
                                band_keys(signature(hashes, counts, bands * rows), bands)))
                yield pd.DataFrame(out, columns=["doc_id", "shingles", "bag_key", "bag", "bands"]).astype(
                    {"doc_id": "Int64"})

    return texts(docs).mapInPandas(sign, BAGS)


def with_shared_shingles(compared: DataFrame, least: float) -> DataFrame:
    """Those bags of which at least the share `least` occurs in other bags too; no others can be as similar.

    Shingles whose 32 bits agree count as one, so a bag is never left out by mistake.
    """

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at:at + 1000]
                found = [unpacked(data) for data in part["bag"]]
                yield pd.DataFrame({"shingle": np.concatenate([h for h, _ in found]).view("i4"), "n": np.concatenate([n for _, n in found]),
                                    "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(h) for h, _ in found])})

    alone = compared.select("doc_id", "bag").mapInPandas(listed, "shingle int, n long, doc_id long").groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.sum("n").alias("n")).where("doc_id = last")
    alone = alone.groupBy("doc_id").agg(F.sum("n").alias("alone"))
    return compared.join(alone, "doc_id", "left").where(
        F.coalesce("alone", F.lit(0)) <= (1 - least) * F.col("shingles") + 1e-6).drop("alone")


def verified(pairs: DataFrame, of: DataFrame, least: float) -> DataFrame:
    """Those (a, b) of `pairs` whose bags in `of` reach the similarity."""
    side = lambda name: of.select(F.col("doc_id").alias(name), F.col("bag").alias(f"bag_{name}"),
                                  F.col("shingles").alias(f"n_{name}"))
    near = F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b")  # else out of reach by size alone

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            alike = [similarity(unpacked(x), unpacked(y)) >= least for x, y in
                     zip(frame["bag_a"], frame["bag_b"])]
            yield frame.loc[alike, ["a", "b"]]

    return pairs.join(side("a"), "a").join(side("b"), "b").where(near).mapInPandas(compare, "a long, b long")


def pairs_with_pivots(own: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of documents in different classes that share a band value, at most one for each document.

    own has band, doc_id and own (the class so far).  One document stands for each
    class of a band value, and the first of these, its pivot, is offered to the
    others.  A document takes the pivot that most of its band values offer, which is
    likely the most similar one.  The order is another one each turn, but one for all
    band values, so that many of them have the same pivot.
    """
    order = F.xxhash64("doc_id", F.lit(turn)) if turn else F.col("doc_id")
    standing = own.groupBy("band", "own").agg(F.min(F.struct(order.alias("order"), "doc_id")).alias("first"))
    pivots = standing.groupBy("band").agg(F.min("first").alias("pivot"), F.count("*").alias("classes")).where("classes > 1")
    offered = standing.join(pivots, "band").where("first != pivot").selectExpr("first.doc_id", "pivot.doc_id as other")
    taken = offered.groupBy("doc_id").agg(F.mode("other", deterministic=True).alias("other"))
    return taken.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def with_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """`members` (band, doc_id) with own, the class so far."""
    return stored(members.join(classes.withColumnRenamed("first", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("own")), "near_duplicate_components")


def merged(links: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes (first, component) after the new links (a, b)."""
    return connected_components(links.unionByName(classes.toDF("a", "b")), "a", "b").toDF("first", "component").checkpoint()


def frequencies(bags: DataFrame) -> np.ndarray:
    """How often shingles occur in the bags, by the first SLOT_BITS bits of their hashes."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SLOT_BITS, "i8")
        for frame in frames:
            hashes = np.concatenate([np.empty(0, "u4"), *(unpacked(data)[0] for data in frame["bag"])])
            total += np.bincount(hashes >> (32 - SLOT_BITS), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    counted = narrow(bags.select("bag")).mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(1 << SLOT_BITS, "i8")
    often[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return often


def rarest(data: bytes, often: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a bag of which a bag as similar as `least` has one, rarest first, and how many are left from each on.

    The k-th occurrence of a shingle is an element of its own, so bags compare like sets.
    """
    hashes, counts = (x.astype("i8") for x in unpacked(data))
    elements = np.repeat(hashes, counts)
    size = len(elements)
    nth = np.arange(size) - np.repeat(counts.cumsum() - counts, counts)
    elements += nth << 32
    order = np.lexsort((elements, np.repeat(often[hashes >> (32 - SLOT_BITS)], counts)))
    kept = elements[order[:size - int(np.ceil(least * size - 1e-6)) + 1]]
    return kept, size - np.arange(len(kept))


def pairs_by_rarest(apart: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of different classes that can reach the similarity, and few others.

    apart has doc_id, own (the class so far) and bag.  With elements in one order
    for all bags, the first one that two bags share bounds what they share by the
    elements left from there on.  The bound includes that of the sizes.
    """
    often = frequencies(apart)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at:at + 1000]
                found = [rarest(data, often, least) for data in part["bag"]]
                lengths = [len(kept) for kept, _ in found]
                yield pd.DataFrame({"element": np.concatenate([kept for kept, _ in found]),
                                    "doc_id": np.repeat(part["doc_id"].to_numpy(), lengths),
                                    "own": np.repeat(part["own"].to_numpy(), lengths),
                                    "size": np.repeat([left[0] for _, left in found], lengths),
                                    "left": np.concatenate([left for _, left in found])})

    rows = stored(apart.select("doc_id", "own", "bag").mapInPandas(cut, "element long, doc_id long, own long, size long, left long"),
                  "near_duplicate_rarest")
    main = (rows.groupBy("element", "own").agg(F.count("*").alias("n")).groupBy("element")
            .agg(F.max_by("own", F.struct("n", "own")).alias("main"), F.count("*").alias("classes")).where("classes > 1"))
    rows = stored(rows.join(main.drop("classes"), "element"), "near_duplicate_shared_elements")
    # The smaller bag shares an earlier element than the larger one needs.  An element's largest class never meets itself.
    share = least / (1 + least)
    small = rows.where(F.col("left") >= 2 * share * F.col("size") - 1e-6).selectExpr(
        "element", "int(own != main) as part", "doc_id as a", "own as own_a", "size as size_a", "left as left_a")
    large = rows.selectExpr("element", "explode(if(own = main, array(1), array(0, 1))) as part",
                            "doc_id as b", "own as own_b", "size as size_b", "left as left_b")
    return small.join(large, ["element", "part"]).where(
        (F.col("own_a") != F.col("own_b")) & (F.struct("size_a", "a") < F.struct("size_b", "b"))
        & (F.least("left_a", "left_b") >= share * (F.col("size_a") + F.col("size_b")) - 1e-6)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, least: float = 0.8, words: int = 5, bands: int = 32, rows: int = 4) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest doc_id of its class.

    A class holds documents linked, directly or through others, by a weighted
    Jaccard similarity of at least `least` over their bags of `words`-word
    shingles.  A pair at 0.8 is missed by all bands once in 20 million times.
    Documents without words (null, empty) are each a class of their own.  Rows
    that repeat a doc_id are one document; rows without doc_id have no class.
    """
    spark = docs.sparkSession
    signed = stored(bags(docs, words, bands, rows), "near_duplicate_bags")
    equal = signed.where("bag_key is not null and doc_id is not null").groupBy("bag_key").agg(F.min("doc_id").alias("first"))
    equal = stored(equal, "near_duplicate_equals")

    # Of equal bags one is compared.
    banded = signed.select("doc_id", "bag_key", "bands").join(
        equal.withColumnRenamed("first", "doc_id"), ["bag_key", "doc_id"], "left_semi").select("doc_id", F.explode("bands").alias("band"))
    banded = stored(banded.distinct(), "near_duplicate_bands")
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    members = stored(banded.join(shared.select("band"), "band", "left_semi"), "near_duplicate_members")
    compared = stored(signed.select("doc_id", "shingles", "bag").join(members.select("doc_id").distinct(), "doc_id", "left_semi"),
                      "near_duplicate_sharing")
    compared = stored(with_shared_shingles(compared, least), "near_duplicate_compared")
    members = stored(members.join(compared.select("doc_id"), "doc_id", "left_semi"), "near_duplicate_members")

    enough = WORTHWHILE * compared.count()

    classes, turn, linked = spark.createDataFrame([], "first long, component long"), 0, 0
    while turn < 2 or linked > enough:
        own = with_classes(members, classes)
        links = stored(narrow(verified(pairs_with_pivots(own, turn), compared, least)), "near_duplicate_links")
        linked, turn = links.count(), turn + 1
        classes = merged(links, classes)
    own = with_classes(members, classes)
    split = own.groupBy("band").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high")
    apart = stored(compared.join(own.join(split, "band", "left_semi").select("doc_id", "own").distinct(), "doc_id"), "near_duplicate_apart")
    links = stored(narrow(verified(pairs_by_rarest(apart, least), apart, least)), "near_duplicate_links")
    classes = merged(links, classes)
    return (signed.select("doc_id", "bag_key").join(equal, "bag_key", "left").join(classes, "first", "left")
            .select("doc_id", F.coalesce("component", "first", "doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, with all its columns; rows without doc_id stay."""
    copies = near_duplicates(docs).where("doc_id != class_id").select(F.col("doc_id").alias(of := fresh("copy_of", docs)))
    return docs.join(copies, docs["doc_id"] == copies[of], "left_anti")
