"""Linked documents against a comparison of all pairs, on made-up texts."""

import random
import re

import pytest

from logsieve.llm.metric_join import linked_documents


def plain_groups(texts, percent=80, size=5):
    """{doc_id: (shingles, smallest linked doc_id)} by comparing every pair."""
    sets = {}
    for doc, text in texts.items():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    word = lambda: "w%d" % draw.randrange(5000)
    texts = {}
    for family in range(60):
        base = [word() for _ in range(draw.choice([3, 30, 120]))]
        for _ in range(draw.choice([1, 2, 30])):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy)
            if draw.random() < 0.3:
                base = copy  # chains of small changes
    passage = " ".join(word() for _ in range(40))
    for _ in range(60):  # a passage that many otherwise different documents share
        texts[len(texts)] = passage + " " + " ".join(word() for _ in range(draw.randrange(5, 60)))
    n = len(texts)
    return texts | {n: None, n + 1: " \t\n", n + 2: "One", n + 3: "one\n", n + 4: "one two É", n + 5: "one two é",
                    n + 6: "again " * 3000, n + 7: "AGAIN " * 9}


@pytest.mark.parametrize("most", [1_000_000, 2000])
def test_groups_equal_all_pairs(spark, texts, most):
    rows = [(doc, text, 1, "x") for doc, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5], (None, "lost", 1, "x")], "doc_id long, text string, size int, region string").repartition(4)
    found = linked_documents(docs, most=most).where("doc_id is not null").distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(texts)


def test_no_documents(spark):
    assert linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
