"""Documents linked by the Jaccard similarity of their shingle sets, exactly.

Jaccard distance is a metric, so distances to a few pivots tell which documents can
be close.  But unrelated texts are all at distance 1, on every pivot's boundary at
once.  So documents are first told apart by what a link needs:

* most shingles of a linked document occur in others too, which few documents meet;
* two linked documents share one of their rarest shingles.  Those that share one form
  a region.

A region too large for a task is split by pivots: each document goes to its nearest
pivot, and into every other pivot's region whose boundary is within reach of a link,
by the triangle inequality.  That repeats until regions are small.  In a region, one
document after another is compared with all others until a single class is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.corpus import stored, texts
from logsieve.llm.shingles import mixed, run_hashes, shingled
from logsieve.operators.graph import connected_components, narrow

DIGESTS = "doc_id long, size long, key_a long, key_b long, sample array<long>"
BETWEEN = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], "u1")
#: Share of all possible shingles by which documents without any link are told at first.
SAMPLED = 0.3
#: Bits of a shingle hash by which its frequency is counted.
SLOT_BITS = 20
#: Pivots that split a region, and shingles of a region that one task joins.
PIVOTS, MOST = 8, 1_000_000


def shingle_set(text: str, words: int) -> np.ndarray:
    """The distinct shingles as 64-bit hashes, ascending.

    Words are parted by ASCII white space, and A-Z count as a-z.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), "u1")
    return np.unique(shingled(run_hashes(LOWER[data], ~BETWEEN[data]), words).view("i8"))


def as_lists(sets: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum([len(s) for s in sets])).astype("i4"), np.concatenate(sets))


def set_digests(docs: DataFrame, words: int) -> DataFrame:
    """The size of each document's set, two hashes that are equal for equal sets, and the shingles of a fixed share of all."""
    below = int((SAMPLED - 0.5) * 2**64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(text, words) for text in part["text"].to_pylist()]
                totals = [[len(s), s.sum(), mixed(s.view("u8")).view("i8").sum()] for s in sets]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, np.array(totals, "i8").T),
                                                  as_lists([s[:np.searchsorted(s, below)] for s in sets])],
                                                 ["doc_id", "size", "key_a", "key_b", "sample"])

    return texts(docs).mapInArrow(run, DIGESTS)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, size and shingles of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(text, words) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([len(s) for s in sets], "i8"), as_lists(sets)],
                                                 ["doc_id", "size", "shingles"])

    return texts(docs).mapInArrow(run, "doc_id long, size long, shingles array<long>")


def linkable(sets: DataFrame, name: str, shingles: str, percent: int) -> DataFrame:
    """The `name` of each set in which few enough of the given shingles occur in no other set."""
    single = sets.select(name, F.explode(shingles).alias("shingle")).groupBy("shingle").agg(
        F.min(name).alias(name), F.max(name).alias("last")).where(F.col(name) == F.col("last"))
    single = single.groupBy(name).agg(F.count("*").alias("alone"))
    return sets.select(name, "size").distinct().join(single, name, "left").where(
        100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("size")).select(name)


def frequencies(sets: DataFrame) -> np.ndarray:
    """How often shingles occur in the sets, by the lowest SLOT_BITS bits of their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, "i8")
        for batch in batches:
            total += np.bincount(batch["shingles"].flatten().to_numpy() & ((1 << SLOT_BITS) - 1), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    counted = narrow(sets.select("shingles")).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(1 << SLOT_BITS, "i8")
    often[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return often


def first_regions(sets: DataFrame, percent: int) -> DataFrame:
    """(region, doc_id): documents that share one of their rarest shingles, each group of them once."""
    often = frequencies(sets)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.empty(0, "i8")]
            for hashes in batch["shingles"]:
                hashes = hashes.values.to_numpy()
                order = np.lexsort((hashes, often[hashes & ((1 << SLOT_BITS) - 1)]))
                kept.append(hashes[order[:len(hashes) - -(-percent * len(hashes) // 100) + 1]])
            docs = np.repeat(batch["doc_id"].to_numpy(), [len(k) for k in kept[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept)), pa.array(docs)], ["region", "doc_id"])

    rows = stored(sets.select("doc_id", "shingles").mapInArrow(rarest, "region long, doc_id long"), "metric_join_rarest")
    groups = rows.groupBy("region").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("a"),
                                        F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("b")).where("n > 1")
    return rows.join(groups.groupBy("n", "a", "b").agg(F.min("region").alias("region")), "region", "left_semi")


def sharing(frame: pd.DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A function that counts the shingles which a set shares with every set of the frame."""
    start = np.append(0, frame["size"].to_numpy().cumsum()[:-1])
    known, flat = np.unique(np.concatenate(frame["shingles"].to_numpy()), return_inverse=True)

    def common(other: np.ndarray) -> np.ndarray:
        at = np.searchsorted(known, other).clip(max=len(known) - 1)
        marked = np.zeros(len(known), "i4")
        marked[at[known[at] == other]] = 1
        return np.add.reduceat(marked[flat], start)

    return common


def by_pivots(large: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """(region, doc_id, part): each document of a region in the parts of its nearest pivot and of those within reach."""
    reach = 2 * (1 - percent / 100) + 1e-9

    def place(members: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(pivots):
            return pd.DataFrame({"region": [], "doc_id": [], "part": []}, dtype="i8")
        size, common = members["size"].to_numpy(), sharing(members)
        away = np.stack([1 - (n := common(pivot)) / (size + len(pivot) - n) for pivot in pivots["shingles"]])
        pivot, doc = np.nonzero(away <= away.min(axis=0) + reach)
        return pd.DataFrame({"region": members["region"].iloc[0], "doc_id": members["doc_id"].to_numpy()[doc],
                             "part": pivots["doc_id"].to_numpy()[pivot]})

    # Each task meets some of a region's documents and all of its pivots.
    chunked = large.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("weight") / most)))
    drawn = [F.min(F.struct(F.xxhash64("doc_id", "region", F.lit(i)), "doc_id"))["doc_id"] for i in range(PIVOTS)]
    pivots = large.groupBy("region", "weight").agg(F.array_distinct(F.array(*drawn)).alias("drawn")).select(
        "region", F.explode("drawn").alias("doc_id"), F.sequence(F.lit(0).cast("long"), F.ceil(F.col("weight") / most) - 1).alias("chunks"))
    pivots = pivots.join(sets, "doc_id").withColumn("chunk", F.explode("chunks")).drop("chunks")
    return chunked.join(sets, "doc_id").groupBy("region", "chunk").cogroup(pivots.groupBy("region", "chunk")).applyInPandas(
        place, "region long, doc_id long, part long")


def small_regions(regions: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Regions of at most `most` shingles that together hold every pair that the given ones hold and that can link.

    A region whose documents are about equally far from each other can't be
    split by pivots.  It is cut into blocks instead, and each two blocks meet.
    """
    sizes = sets.select("doc_id", "size")
    weighed = lambda rows, *key: rows.join(rows.join(sizes, "doc_id").groupBy(*key).agg(F.sum("size").alias("weight")), list(key))
    done, rows = [], stored(weighed(regions, "region"), "metric_join_regions")
    while True:
        done.append(rows.where(F.col("weight") <= most).select("region", "doc_id"))
        large = rows.where(F.col("weight") > most)
        if large.isEmpty():
            break
        parts = stored(weighed(by_pivots(large, sets, percent, most), "region", "part").withColumnRenamed("weight", "held"), "metric_join_parts")
        apart = parts.groupBy("region").agg(F.max("held").alias("held")).join(large.select("region", "weight").distinct(), "region").where(
            "held <= 0.7 * weight").select("region")
        blocks = large.join(apart, "region", "left_anti").withColumn("blocks", F.ceil(2 * F.col("weight") / most)).withColumn(
            "block", F.pmod(F.xxhash64("doc_id", F.lit(0)), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        done.append(blocks.select(F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("region"), "doc_id"))
        rows = stored(parts.join(apart, "region", "left_semi").select(
            F.xxhash64("region", "part").alias("region"), "doc_id", F.col("held").alias("weight")), "metric_join_regions")
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    return whole


def merged_classes(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Merge the classes (own) of a region's documents that are linked; returns each class (a) and its new name (b)."""
    size, common = frame["size"].to_numpy(), sharing(frame)
    names, own = np.unique(frame["own"].to_numpy(), return_inverse=True)
    before, open_ = own.copy(), np.ones(len(frame), bool)
    while True:
        count = np.bincount(own[open_], minlength=len(names))
        if (count > 0).sum() < 2:
            return pd.DataFrame({"a": names[before], "b": names[own]}).drop_duplicates()
        # Those in small classes first: most pairs of a large class are never compared.
        pivot = int(np.where(open_, count[own], len(own) + 1).argmin())
        n = common(frame["shingles"].iloc[pivot])
        near = np.unique(own[100 * n >= percent * (size + size[pivot] - n)])
        own[np.isin(own, near)] = near[0]
        open_[pivot] = False


def links_within(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all documents linked within a region, directly or through others.

    A document's set goes to its largest region first.  Regions whose documents
    met there, or are in one class since, need no other look.
    """
    merge = lambda rows: rows.join(sets, "doc_id").groupBy("region").applyInPandas(
        lambda frame: merged_classes(frame, percent), "a long, b long")
    sizes = regions.groupBy("region").agg(F.count("*").alias("n"))
    homes = regions.join(sizes, "region").groupBy("doc_id").agg(F.max(F.struct("n", "region"))["region"].alias("region"))
    homes = stored(homes.withColumn("own", F.col("doc_id")), "metric_join_homes")
    first = stored(merge(homes), "metric_join_first_links")
    classes = homes.select("doc_id", F.col("region").alias("home")).join(first.toDF("doc_id", "own"), "doc_id")
    placed = stored(regions.join(classes, "doc_id"), "metric_join_placed")
    unsettled = placed.groupBy("region").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("home", "own")]).where(
        "min_home != max_home and min_own != max_own")
    return first.unionByName(merge(placed.drop("home").join(unsettled.select("region"), "region", "left_semi"))).where("a != b")


def linked_documents(docs: DataFrame, percent: int = 80, words: int = 5, most: int = MOST) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when they share at least `percent` hundredths of the
    distinct `words`-word shingles that they have together.  A text with fewer
    words has one shingle of all of them.  Texts without words, null ones too, have
    none and link with nothing.  Rows that repeat a doc_id are one document; rows
    without doc_id have no component.  No documents give no rows.
    """
    digests = stored(set_digests(docs, words), "metric_join_digests")
    key = ["size", "key_a", "key_b"]
    real = digests.where("size > 0 and doc_id is not null")
    firsts = stored(real.groupBy(*key).agg(F.min("doc_id").alias("first")), "metric_join_firsts")
    # Few texts pass the sampled shingles; only theirs are compared whole.
    passed = firsts.join(linkable(real, "key_a", "sample", percent), "key_a", "left_semi").select(F.col("first").alias("doc_id"))
    sets = stored(shingle_sets(docs.join(passed, "doc_id", "left_semi"), words), "metric_join_sets")
    near = stored(sets.join(linkable(sets, "doc_id", "shingles", percent), "doc_id", "left_semi"), "metric_join_linkable")
    regions = small_regions(first_regions(near, percent), near, percent, most)
    links = stored(links_within(regions, near, percent).distinct(), "metric_join_links")
    components = connected_components(links, "a", "b").toDF("first", "component")
    return digests.select("doc_id", *key).join(firsts, key, "left").join(components, "first", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id"))
