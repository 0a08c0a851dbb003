"""Toxicity scores from a weighted finite-state grammar over clauses.

Five transducers read a clause word by word and run in step as one machine: the
first two mark insults and threats, the others keep what surrounds them (a
person aimed at, a negation shortly before, reported speech).  Each marked word
leaves the machine as one of 16 patterns, such as "insult, aimed, not negated,
not reported".  A document's score is a logistic function of how strongly each
pattern occurs in its whole text, so an isolated or quoted word counts as what
it is, not as an attack.

The insults are learned: words and word beginnings that documents labelled
toxic use far more often than others.  Pattern weights start at the grammar's
own and are refitted to the labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.corpus import fresh, stored
from logsieve.llm.shingles import shingle_hashes

#: Words of the fixed transducers, in English, German, French and Spanish.
THREATS = frozenset("kill hurt destroy punch stab shoot burn töten verletzen vernichten tuer frapper détruire matar herir destruir".split())
TARGETS = frozenset("you your yourself u they them du dich dein ihr euch tu toi vous te tú usted ustedes".split())
NEGATIONS = frozenset("not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca".split())
REPORTS = frozenset("said says quoted wrote called claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
#: Words after a negation that it still covers.
NEGATION_REACH = 3
#: Words, and the marks that end a clause.
TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;\n]")
ENDS = frozenset(".!?;\n")
#: Lengths of the word beginnings that are learned besides whole words.
STEMS = (4, 5, 6)
#: Starting weight of each pattern: threat, aimed, negated, reported add their part.
PRIOR = np.array([1.5 + 0.5 * threat + 0.5 * aimed - 0.7 * negated - 0.7 * reported
                  for threat in (0, 1) for aimed in (0, 1) for negated in (0, 1) for reported in (0, 1)])


@dataclass
class Grammar:
    """Insult strengths (whole words start with '=') and the weight of each pattern; the last is the bias."""

    insults: dict[str, float]
    weights: np.ndarray


def entries(word: str) -> list[str]:
    """What the lexicon may know of a word, most exact first."""
    return ["=" + word, *(word[:n] for n in reversed(STEMS) if len(word) >= n)]


def clause_patterns(words: list[str], insults: dict[str, float]) -> Iterator[tuple[int, float]]:
    """Run the composed transducers over one clause: (pattern, strength) of each marked word."""
    aimed = any(w in TARGETS for w in words)
    negated, reported = 0, False
    for word in words:
        strength = next((insults[e] for e in entries(word) if e in insults), 0.0)
        threat = word in THREATS
        if strength or threat:
            yield 8 * threat + 4 * aimed + 2 * (negated > 0) + reported, max(strength, 1.0)
        negated = NEGATION_REACH if word in NEGATIONS else max(0, negated - 1)
        reported = reported or word in REPORTS


def features(text: str, insults: dict[str, float], heads: frozenset[str]) -> np.ndarray:
    """Summed strength of each pattern, damped, and 1 for the bias.

    heads holds the first letters of every insult and threat; only clauses with
    such a word run through the grammar.
    """
    out = np.zeros(len(PRIOR) + 1)
    tokens = TOKEN.findall(text.lower())
    done = -1
    for at in [i for i, w in enumerate(tokens) if w[:STEMS[0]] in heads]:
        if at <= done:
            continue
        start = at
        while start and tokens[start - 1] not in ENDS:
            start -= 1
        done = at
        while done < len(tokens) and tokens[done] not in ENDS:
            done += 1
        for pattern, strength in clause_patterns(tokens[start:done], insults):
            out[pattern] += strength
    out = np.log1p(out)
    out[-1] = 1
    return out


def heads_of(insults: dict[str, float]) -> frozenset[str]:
    return frozenset(e.lstrip("=")[:STEMS[0]] for e in [*insults, *THREATS])


def learn_insults(sample: DataFrame, least: float = 24.0) -> dict[str, float]:
    """Entries over-used by toxic documents, with their log odds.

    least bounds the likelihood-ratio statistic of an entry from below.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = {w for w in TOKEN.findall(text.lower()) if w not in ENDS}
                seen[toxic].update({"", *(e for w in words for e in entries(w))})
        rows = [(e, toxic * n, (1 - toxic) * n) for toxic, of in seen.items() for e, n in of.items()]
        yield pd.DataFrame(rows, columns=["entry", "toxic", "clean"])

    counts = sample.mapInPandas(count, "entry string, toxic long, clean long").groupBy("entry").agg(
        F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    found = stored(counts.where("t >= 3"), "toxicity_counts")
    all_t, all_c = found.where("entry = ''").agg(F.sum("t"), F.sum("c")).first()
    if not all_t or not all_c:
        return {}
    share = all_t / (all_t + all_c)
    plus = lambda n, of: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("t") + F.col("c")) * F.lit(of)))).otherwise(0.0)
    odds = F.log((F.col("t") + 0.5) / (all_t + 1)) - F.log((F.col("c") + 0.5) / (all_c + 1))
    rows = (found.where("entry != ''").withColumn("odds", odds)
            .where((2 * (plus("t", share) + plus("c", 1 - share)) >= least) & (F.col("odds") >= 2))
            .select("entry", "odds").collect())
    return {r.entry: r.odds for r in rows}


def fit(x: np.ndarray, y: np.ndarray, start: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, held near the starting weights."""
    w, keep = start.copy(), np.full(len(start), strength)
    keep[-1] = 1e-3  # the bias is free
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (y - p) - keep * (w - start))
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_grammar(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Grammar:
    """Fit insults and pattern weights on labelled documents.

    docs has doc_id and text, labels has doc_id and toxic (0 or 1; others are
    left out).  At most `most` labelled documents are used, chosen by a hash of
    doc_id; of near copies among them only one.  Without labels of both kinds
    the grammar keeps its starting weights.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most)
    same = F.pandas_udf(lambda t: t.map(lambda s: int(min(shingle_hashes(s, 5), default=0) >> np.uint64(1))), "long")
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = stored(sample.withColumn("same", same("text")).dropDuplicates(["same", "toxic"]), "toxicity_sample")
    insults = learn_insults(sample.select("text", "toxic"))
    heads = heads_of(insults)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"x": [features(t, insults, heads) for t in frame["text"]], "y": frame["toxic"]})

    rows = sample.select("text", "toxic").mapInPandas(read, "x array<double>, y int").collect()
    start = np.append(PRIOR, -3.0)
    y = np.array([r.y for r in rows], float)
    if not len(rows) or y.min() == y.max():
        return Grammar(insults, start)
    return Grammar(insults, fit(np.array([r.x for r in rows]), y, start))


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score of a text without patterns."""
    heads = heads_of(grammar.insults)

    def score(column: pd.Series) -> pd.Series:
        x = np.array([features(t or "", grammar.insults, heads) for t in column]).reshape(-1, len(PRIOR) + 1)
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ grammar.weights, -30, 30))))

    return F.pandas_udf(score, "double")(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score below `least`, with all their columns."""
    name = fresh("toxicity", docs)
    return docs.withColumn(name, toxicity(docs["text"], learn_grammar(docs, labels))).where(F.col(name) < least).drop(name)
