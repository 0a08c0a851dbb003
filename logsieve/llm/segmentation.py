"""Distinct random segmentations of texts into vocabulary pieces.

All ways to spell a text with the pieces of a SentencePiece vocabulary form a
lattice, with a probability for each path.  Perturbing every path's log
probability with Gumbel noise and taking the k largest samples k distinct
segmentations without replacement.  The paths are never listed: a best-first
search splits the lattice into parts (a fixed beginning, some next pieces ruled
out, everything after free), draws the largest perturbed value of each part
directly, and opens the most promising part next.

Each word is a lattice of its own, since pieces never reach across the start of
a word; a text's lattice is their chain.  So the words of many texts are drawn
side by side, a piece of each at a time, and a word that repeats among them has
its lattice built once.  A draw is a hash of the row's key, the seed and the
place in the text, so a rerun task gives the same segmentations.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.corpus import texts

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
SAMPLED = "doc_id long, sample int, ids array<int>, log_probability double, inclusion double, text_crc32 long"
#: Log weight of a character that has no piece, for each of its bytes.
BYTE_WEIGHT = -12.0
#: Characters of texts drawn side by side, unless one text has more; bounds a task's memory.
BATCH_CHARACTERS = 250_000


class Lattice(NamedTuple):
    """Word lattices: a row for each character, where column k stands for the piece of k + 1 characters from there."""

    sizes: np.ndarray  #: characters of each word
    rows: np.ndarray  #: row of each character, word by word
    share: np.ndarray  #: probability of each piece, given that a path comes by
    upto: np.ndarray  #: shares added up from the left
    piece: np.ndarray  #: id of each piece, -1 for a character spelled in bytes
    spelled: np.ndarray  #: ids of that character's bytes, then -1


class Lattices:
    """Word lattices of a vocabulary; pieces weigh 1 / rank, as words in texts do."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = {model.id_to_piece(i): (i, 1 / (rank + 2)) for rank, i in enumerate(plain)}
        self.longest = max(map(len, pieces))
        letters = {c: n for n, c in enumerate(sorted(set("".join(pieces))), 1)}
        self.letter = np.zeros(0x110000, "int32")
        self.letter[[ord(c) for c in letters]] = list(letters.values())
        # Beginnings of pieces by number, and the letters that continue each.
        begun, continued = {"": 0}, {0: []}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in begun:
                    begun[piece[:end]] = len(begun)
                    continued.setdefault(begun[piece[:end - 1]], []).append((letters[piece[end - 1]], begun[piece[:end]]))
        # Each beginning gets a place in one table where its letters hit free slots.
        slots, place, start = {}, np.zeros(len(begun), "int32"), 0
        for number, found in sorted(continued.items(), key=lambda c: -len(c[1])):
            while any(start + letter in slots for letter, _ in found):
                start += 1
            slots.update((start + letter, (number, longer)) for letter, longer in found)
            place[number], start = start, (start + 7919) % (4 * len(begun))
        self.place = place
        self.owner, self.leads = np.full((2, 4 * len(begun) + 2 * len(letters) + 2), -1, "int32")
        self.owner[list(slots)], self.leads[list(slots)] = np.array(list(slots.values())).T
        self.piece = np.array([pieces.get(b, (-1, 0))[0] for b in begun], "int32")
        self.weight = np.array([pieces.get(b, (-1, 0))[1] for b in begun], "float64")

    def of(self, *words: str) -> Lattice:
        """The lattices of `words`."""
        sizes = np.array([len(w) for w in words])
        # Rows go by the distance from the word's end, so that all words move backwards side by side.
        order = np.argsort(-sizes, kind="stable")
        alive = np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), "right")
        levels = np.concatenate([[0], np.cumsum(alive)])
        nth = np.empty(len(words), "int64")
        nth[order] = np.arange(len(words))
        back = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
        rows = levels[back - 1] + np.repeat(nth, sizes)

        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        letter = np.concatenate([self.letter[codes], np.zeros(self.longest, "int32")])
        piece = np.full((len(codes), self.longest), -1, "int32")
        share = np.zeros((self.longest, len(codes)))  # weights at first
        at, begun = np.arange(len(codes)), np.zeros(len(codes), "int32")
        for k in range(self.longest):
            slot = self.place[begun] + letter[at + k]
            longer = np.flatnonzero((self.owner[slot] == begun) & (back[at] > k))
            at, begun = at[longer], self.leads[slot[longer]]
            row = rows[at]
            piece[row, k], share[k, row] = self.piece[begun], self.weight[begun]
        spelled = np.full((len(codes), 4), -1, "int32")
        bare = rows[piece[rows, 0] < 0]
        if len(bare):
            of_row = np.empty(len(codes), "<u4")
            of_row[rows] = codes
            found, which = np.unique(of_row[bare], return_inverse=True)
            ids = [[self.bytes[b] for b in chr(code).encode()] for code in found]
            spelled[bare] = np.array([i + [-1] * (4 - len(i)) for i in ids])[which]
            share[0, bare] = np.exp(BYTE_WEIGHT * np.array([len(i) for i in ids]))[which]
        # What may follow each of the next characters, as a multiple of what may follow the first of them.
        follows = np.zeros((self.longest, len(words)))
        follows[0] = 1
        for low, high in zip(levels, levels[1:]):
            part = share[:, low:high]
            part *= follows[:, :high - low]
            total = part.sum(axis=0)
            part /= total
            follows = np.concatenate([np.ones((1, high - low)), np.minimum(follows[:-1, :high - low] / total, 1e290)])
        upto = share.copy()
        for k in range(1, self.longest):
            upto[k] += upto[k - 1]
        upto /= upto[-1]
        return Lattice(sizes, rows, share.T.copy(), upto.T.copy(), piece, spelled)


@lru_cache(maxsize=1)
def lattices_of(path: str) -> Lattices:
    """The vocabulary of this process, loaded once for all its tasks."""
    return Lattices(path)


def hashed(numbers: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers for 64-bit numbers (SplitMix64)."""
    x = numbers * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def uniform(numbers: np.ndarray) -> np.ndarray:
    """A draw above 0 and up to 1 for each number."""
    return ((hashed(numbers) >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53


def sampled_paths(lattice: Lattice, words: np.ndarray, counts: np.ndarray, most: int,
                  keys: np.ndarray) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to `most` distinct paths through each text's chain of word lattices, by falling perturbed value.

    words names the lattices of all texts' words, counts how many each text has.
    Gives ids, log probability and inclusion: the chance that a path as likely
    as this one is among the sampled ones.
    """
    sizes = lattice.sizes[words]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    rows = lattice.rows[np.repeat((np.cumsum(lattice.sizes) - lattice.sizes)[words] - starts, sizes) + np.arange(sizes.sum())]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    text = np.repeat(np.arange(len(counts)), counts)  # of each word
    columns = np.arange(lattice.share.shape[1])
    keys = hashed(keys)
    # A part: its largest perturbed value (negative), the path it starts like, up to where, and the columns barred there.
    parts = [[(value, 0, start, 0)] for value, start in zip(np.log(-np.log(uniform(keys))).tolist(), bounds.tolist())]
    paths = [[] for _ in counts]  # of each text, the places of a path's pieces, their log shares and ids
    for turn in range(most):
        opened = {t: heappop(heap) for t, heap in enumerate(parts) if heap}
        if not opened:
            break
        # Places count from the start of their text.
        drawn, noise = (hashed(keys + np.uint64(2 * turn + i)) - bounds[:-1].astype("u8") for i in (1, 2))
        taken = np.zeros(len(rows), "int8")  # the length of the piece that starts at a character
        free = np.full(len(counts), len(rows))  # words that start here or later are drawn whole
        for t, (_, _, start, barred) in opened.items():
            free[t] = start + bool(barred)
        whole = starts >= free[text]
        at, end, key = starts[whole], ends[whole], drawn[text[whole]]
        split = np.array([(t, start, barred) for t, (_, _, start, barred) in opened.items() if barred], "int64").reshape(-1, 3)
        if len(split):
            of, start, barred = split.T
            upto = (lattice.share[rows[start]] * (barred[:, None] >> columns & 1 == 0)).cumsum(axis=1)
            taken[start] = (upto >= uniform(drawn[of] + start.astype("u8"))[:, None] * upto[:, -1:]).argmax(axis=1) + 1
            at, key = np.concatenate([at, start + taken[start]]), np.concatenate([key, drawn[of]])
            end = np.concatenate([end, ends[np.searchsorted(ends, start, "right")]])
        while len(at):
            going = at < end
            at, end, key = at[going], end[going], key[going]
            taken[at] = step = (lattice.upto[rows[at]] >= uniform(key + at.astype("u8"))[:, None]).argmax(axis=1) + 1
            at = at + step
        place = np.flatnonzero(taken)
        row, column, cuts, each = rows[place], taken[place] - 1, np.searchsorted(place, bounds), np.arange(len(place))
        shares = lattice.share[row]
        logs, ids = np.log(shares[each, column]), lattice.piece[row, column]
        shares[each, column] = 0
        shares[np.searchsorted(place, split[:, 1])] *= split[:, 2:] >> columns & 1 == 0
        waits = -np.log(uniform(np.repeat(noise, np.diff(cuts)) + place.astype("u8")))
        with np.errstate(divide="ignore"):
            others = np.log(shares @ np.ones(len(columns)))
            for t, (value, like, start, barred) in opened.items():
                part = slice(cuts[t], cuts[t + 1])
                path = place[part], logs[part], ids[part]
                # What remains splits by the first step that differs from this path.
                mass = path[1].cumsum() - path[1] + others[part]
                if barred:
                    earlier = [of_path[:np.searchsorted(paths[t][like][0], start)] for of_path in paths[t][like]]
                    mass += earlier[1].sum()
                    path = tuple(map(np.concatenate, zip(earlier, path)))
                paths[t].append(path)
                largest = mass - np.log(np.exp(np.minimum(mass + value, 700)) + waits[part])
                wanted = most - turn  # one more than needed bounds the inclusion
                for i in np.argpartition(-largest, wanted)[:wanted] if len(largest) > wanted else range(len(largest)):
                    if mass[i] > -np.inf:
                        step = cuts[t] + int(i)
                        heappush(parts[t], (-float(largest[i]), turn, int(place[step]), 1 << int(column[step]) | (0 if i else barred)))

    def spelled(place: np.ndarray, ids: np.ndarray) -> np.ndarray:
        bare, lengths = np.flatnonzero(ids < 0), np.ones(len(ids), "int64")
        with_bytes = lattice.spelled[rows[place[bare]]]
        lengths[bare] = (with_bytes >= 0).sum(axis=1)
        out = np.repeat(ids, lengths)
        out[out < 0] = with_bytes[with_bytes >= 0]
        return out

    out = []
    for found, heap in zip(paths, parts):
        least = -heap[0][0] if heap else -np.inf
        totals = [float(log.sum()) for _, log, _ in found]
        out.append([(spelled(place, ids), total, float(-np.expm1(-np.exp(min(total - least, 700)))))
                    for (place, _, ids), total in zip(found, totals)])
    return out


def distinct_paths(words: list[Lattice], most: int, random: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
    """`sampled_paths` of a single text, given the lattice of each of its words."""
    before = np.cumsum([0] + [len(w.rows) for w in words])
    chain = Lattice(*map(np.concatenate, zip(*(w._replace(rows=w.rows + n) for w, n in zip(words, before)))))
    return sampled_paths(chain, np.arange(len(words)), np.array([len(words)]), most, random.integers(2**63, size=1, dtype="u8"))[0]


def sample_segmentations(docs: DataFrame, model: str, most: int = 2, seed: int = 1) -> DataFrame:
    """`most` distinct segmentations of each whole text, most favoured first.

    Texts with fewer segmentations give all they have; null and empty texts have
    one, without ids.  Rows that repeat a doc_id and text repeat their samples.
    text_crc32 is the checksum of the text, to compare with what ids decode to.
    """

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattices = lattices_of(model)
        for frame in frames:
            batch = frame["text"].str.len().cumsum() // BATCH_CHARACTERS
            for _, part in frame.groupby(batch):
                known: dict[str, int] = {}
                split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in part["text"]]
                words = np.array([known.setdefault(w, len(known)) for of_text in split for w in of_text], "int64")
                keys = np.array([seed << 32 | zlib.crc32(f"{doc}".encode()) for doc in part["doc_id"]], "u8")
                found = sampled_paths(lattices.of(*known or [SPACE]), words, np.array([len(s) for s in split]), most, keys)
                rows = [(doc, n, *path, zlib.crc32(text.encode("utf-8", "replace")))
                        for doc, text, paths in zip(part["doc_id"], part["text"], found) for n, path in enumerate(paths)]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in SAMPLED.split(", ")]).astype({"doc_id": "Int64"})

    # Drawing costs far more than moving a text, so texts are dealt out evenly first.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts(docs).repartition(tasks).mapInPandas(sample, SAMPLED)


def decoded(ids: Column, model: str) -> Column:
    """The text of each array of ids, exactly as it was but for the marker character itself, read as a space.

    No ids give an empty text, null gives null.  Ids that are control pieces or
    outside the vocabulary spell nothing; bytes that are no valid text become U+FFFD.
    """

    @F.pandas_udf("string")
    def decode(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        silent = {i for i in range(len(pieces)) if pieces.is_control(i) or pieces.is_unknown(i)}
        spelled = defaultdict(bytes, {i: bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.encode()
                                      for i in range(len(pieces)) if i not in silent for p in [pieces.id_to_piece(i)]})

        def text(array: np.ndarray | None) -> str | None:
            if array is None:
                return None
            joined = b"".join(map(spelled.__getitem__, array.tolist())).decode("utf-8", "replace")
            return joined.replace(SPACE, " ").removeprefix(" ")

        for part in arrays:
            yield part.map(text)

    return decode(ids)
