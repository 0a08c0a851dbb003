"""Corpus operators on small rows made up for these tests, odd ones included."""

import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logsieve.llm import bag_minhash
from logsieve.llm.bag_minhash import drop_near_duplicates, near_duplicates, packed, signature, similarity, unpacked, verified
from logsieve.llm.chat import chat_texts
from logsieve.llm.packing import pack_documents, packs
from logsieve.llm.personal_data import base_spans, mask_personal_data, personal_data, scan, span_digest
from logsieve.llm.segmentation import SPACE, WORD, Lattices, decoded, distinct_paths, sample_segmentations, sampled_paths
from logsieve.llm.sharding import lookup_table, place_on_shards
from logsieve.llm.shingles import bag
from logsieve.llm.tokens import WordTokenizer, tokenizer_file
from logsieve.llm.toxicity import drop_toxic
from logsieve.llm.training_order import PER_PART, ByteTokenizer, permuted, read_training_order, write_training_order

WORDS = [f"word{i}" for i in range(4000)]


def text_of(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = text_of(1, 300)
    rows = [(1, base), (2, base), (3, base.replace(" ", "  ", 9)), (4, base + " one more"), (5, text_of(2, 300)),
            (6, None), (7, ""), (8, "short"), (9, "Short!"), (10, text_of(3, 9000)), (None, base), (11, " \n\t "),
            (12, base[: len(base) // 2] + text_of(4, 150)), (5, text_of(2, 300))]
    return spark.createDataFrame([(i, t, "kept", 0.5) for i, t in rows], "doc_id long, text string, bands string, toxicity double")


def test_near_duplicates(docs):
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, 12: 12, None: found[None]}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 5, 6, 7, 8, 10, 11, 12, None}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_within_a_family_of_forms(spark):
    """Made-up forms are 0.77 alike; only the two that also share entries reach 0.8."""
    form, forms, pairs = text_of(6, 175), 1000, 1
    entry = lambda i, k: f"entry{i % (forms - pairs) if k < 4 else i}x{k}"
    rows = [(i, " ".join([form, *(entry(i, k) for k in range(25))])) for i in range(forms)]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i % (forms - pairs) for i in range(forms)}


def test_each_turn_compares_a_document_with_one_pivot(spark, monkeypatch):
    """Made-up forms that share many band values, but are not alike enough to link."""
    form, compared = text_of(6, 175), []
    rows = [(i, " ".join([form, *(f"entry{i}x{k}" for k in range(25))])) for i in range(200)]

    def counted(pairs, of, least):
        compared.append(pairs.count())
        return verified(pairs, of, least)

    monkeypatch.setattr(bag_minhash, "verified", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(r.doc_id == r.class_id for r in found.collect())
    *turns, _ = compared
    assert 0 < max(turns) <= len(rows)


def test_signature_estimates_weighted_similarity():
    random = np.random.default_rng(5)
    agree, true = [], []
    for _ in range(80):
        shingles = np.sort(random.integers(0, 2**63, 150).astype("u8"))
        a, b = (shingles[:120], random.integers(1, 9, 120)), (shingles[30:], random.integers(1, 9, 120))
        agree.append((signature(*a, 128) == signature(*b, 128)).mean())
        true.append(similarity(a, b))
    assert abs(np.mean(agree) - np.mean(true)) < 0.02


def test_bags_survive_packing():
    for text in ("a b c d e f g h a b c d e f g h", "a b", "x y z x y z x y z x y z"):
        hashes, counts = bag(text, 5)
        again = unpacked(packed(hashes, counts))
        assert again[1].tolist() == counts.tolist() and (again[0] == hashes >> np.uint64(32)).all()


def test_packing_keeps_every_id_once(docs):
    path = tokenizer_file("word_bpe_49k.json")
    rows = pack_documents(docs.where("doc_id is not null and doc_id != 5"), path, capacity=64).toPandas()
    model = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc, part in rows.groupby("doc_id"):
        ids = [*model.encode(texts[doc], add_special_tokens=False).ids, 2]
        part = part.sort_values("start")
        assert b"".join(map(bytes, part["ids"])) == np.array(ids, "<u4").tobytes()
        assert set(part["doc_tokens"]) == {len(ids)} and (part["ids"].map(zlib.crc32) == part["ids_crc32"]).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 64


def test_packs_hold_the_histogram():
    random = np.random.default_rng(3)
    histogram = {int(n): int(c) for n, c in zip(random.integers(1, 513, 200), random.integers(1, 900, 200))}
    patterns = packs(histogram.items(), 512)
    placed = {n: sum(c * p.get(n, 0) for p, c in patterns) for n in histogram}
    assert placed == histogram and all(sum(n * k for n, k in p.items()) <= 512 for p, _ in patterns)


def test_a_length_goes_into_the_shortest_pack():
    assert sorted(packs([(6, 1), (5, 1), (3, 1), (1, 1)], 10), key=repr) == [({5: 1, 3: 1}, 1), ({6: 1, 1: 1}, 1)]


def test_words_encode_as_the_whole_text_does():
    """Deliberately odd texts, made up for the test."""
    path, random = tokenizer_file("word_bpe_49k.json"), np.random.default_rng(5)
    parts = [*"aB9' \x00\x7f\x1c\x85\u0301éİΣςK½٣,.-!<|\n\t", "'S", "'Re", "<|endoftext|>", "don'T", "</w>"]
    odd = ["".join(random.choice(parts, n)) for n in random.integers(0, 15, 5000)]
    odd += [a + chr(c) + b for c in range(33, 600) for a, b in (("", ""), ("a", "B"), ("'", "s"), ("É", "'S"))]
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    want = [np.array(e.ids, "<u4").tobytes() for e in model.encode_batch_fast(odd, add_special_tokens=False)]
    assert WordTokenizer(path).encode(odd) == want


# Addresses and numbers below are made up.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"][::-1]
            if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            if kind == "card" and (not 16 <= len(digits) <= 19 or (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10):
                continue
            yield kind, *m.span()


def test_personal_data_matches_plain_patterns():
    random = np.random.default_rng(2)
    parts = ["1", "12", "255", "300", ".", ".", "-", " ", "+", "+1", "@", "a", "b.c", "%", "(", ")", "5555555", "x@y.z", "é", "4111111111111111", "\n"]
    for _ in range(5000):
        text = "".join(random.choice(parts, random.integers(1, 18)))
        assert base_spans(text) == list(plain_spans(text)), text


def test_contexts_find_unusual_forms(spark, docs):
    rows = [(i, f"x call me +1 (555) 555-01{i:02d} then") for i in range(20)] + [(50, "é call me 555-0177 now"), (51, "size was 555-0177 now"), (52, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in span_digest(personal_data(table)).collect()}
    assert found[50].spans == "phone:10:18" and found[50].n_phone == 0 and found[51].spans == "" and found[0].n_phone == 1
    masked = {r.doc_id: r.text for r in mask_personal_data(table).collect()}
    assert masked[50] == "é call me [PHONE] now" and masked[3] == "x call me [PHONE] then" and masked[52] is None
    assert mask_personal_data(docs).columns == docs.columns and mask_personal_data(docs).count() == docs.count()


def test_labelled_lines_and_spelled_addresses_are_found(spark):
    """All numbers and addresses are made up for this test."""
    texts = [f"Note {i}\nPhone: +49 30 12345{i:02}\nMail: user{i}@example.org" for i in range(30)]
    texts += ["Phone: 030 1234567", "Hello\nMail: jane [at] example.org", "Mail: Joe AT Example DOT org"]
    found = mask_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in found.orderBy("doc_id").collect()][30:] == ["Phone: [PHONE]", "Hello\nMail: [EMAIL]", "Mail: [EMAIL]"]


def test_patterns_do_not_confirm_themselves(spark):
    """Five phone numbers do not make phones of seven order numbers after the same words; all are made up."""
    texts = [f"the number is +49 30 123450{i}" for i in range(5)] + [f"the number is 700-100{i}" for i in range(7)]
    found = mask_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in found.orderBy("doc_id").collect()] == ["the number is [PHONE]"] * 5 + texts[5:]


def test_toxic_documents_are_learned_and_dropped(spark, docs):
    # "blorp..." stands for an insult; its endings in the last rows are not among the labelled ones.
    rows = [(i, text_of(i, 60) + (f" you blorp{'abcdefgh'[i % 8]} " if i % 4 == 0 else " ") + text_of(900 + i, 20)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1000, None)], "doc_id long, toxic int")
    kept = drop_toxic(spark.createDataFrame([*rows, (1000, None), (1001, ""), (1002, "you blorpzz")], "doc_id long, text string"), labels)
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4} | {1000, 1001}
    assert drop_toxic(docs, labels.limit(0)).columns == docs.columns


def test_chat_keeps_maximal_conversations(spark):
    # Chat turns made up for this test.
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    turns = [(c, t, *said[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    turns += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (None, 0, "user", "x")]
    turns += [(6, 0, "user", "hi"), (6, None, "user", "first"), (7, 5000, "user", "late"), (7, 0, "user", "early")]
    found = {(r.conv_id, r.part): (r.turns, r.text) for r in chat_texts(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), "<", ">").collect()}
    assert found == {(2, 0): (4, "<user\nhi><assistant\nhello><user\n><unknown\nbye>"), (5, 0): (2, "<user\nhi><assistant\nother>"),
                     (6, 0): (2, "<user\nfirst><user\nhi>"), (7, 0): (1, "<user\nearly>"), (7, 5): (1, "<user\nlate>")}


def test_shards_are_even_and_stable(spark, docs):
    names = [f"s{i}" for i in range(10)]
    table, fewer = lookup_table(names, 4099), lookup_table(names[:9], 4099)
    assert set(np.bincount(table)) <= {409, 410}
    assert (table != fewer).mean() < 0.3
    placed = place_on_shards(docs.withColumnRenamed("bands", "slot"), docs["doc_id"], names)
    assert placed.columns == ["doc_id", "text", "slot", "toxicity", "slot_", "shard"] and placed.count() == docs.count()


def test_training_order_round_trip(spark, docs, scratch):
    for n in (1, 2, 3, 17, 1000, 4097):
        assert sorted(permuted(np.arange(n), n, 5)) == list(range(n))
    path, model = tokenizer_file("byte_bpe_50k.tiktoken"), ByteTokenizer(tokenizer_file("byte_bpe_50k.tiktoken"))
    for text in ("a\n b", "  x", "x ", "a \nb", "it's  a", " ", "a   b"):
        assert model.encode(text) == model.ids(text)
    one = docs.coalesce(1)
    write_training_order(one, path, scratch + "/order", length=32, shards=5)
    rows = read_training_order(spark, scratch + "/order", length=32).toPandas()
    stream = b"".join(model.ids(r.text or "") + np.array([50256], "<u2").tobytes() for r in one.collect())
    records = [stream[i:i + 64].ljust(64, b"\0") for i in range(0, len(stream), 64)]
    records[-1] = (stream[64 * (len(records) - 1):] + np.full(32, 50256, "<u2").tobytes())[:64]
    assert sorted(rows["slot"]) == list(range(len(records))) and sorted(map(bytes, rows["ids"])) == sorted(records)
    # Sequences lie in the order of the permuted numbers that they had in the only partition.
    places = permuted(np.arange(len(records)), PER_PART, 1)
    assert rows.sort_values("slot")["ids"].map(bytes).tolist() == [records[i] for i in places.argsort()]
    later = read_training_order(spark, scratch + "/order", length=32, first_slot=10).toPandas()
    assert later.sort_values("slot")["ids"].map(bytes).tolist() == rows.sort_values("slot")["ids"].map(bytes).tolist()[10:]


def test_no_documents_leave_no_shard(spark, docs, scratch):
    write_training_order(docs.limit(0), tokenizer_file("byte_bpe_50k.tiktoken"), scratch + "/none")
    assert read_training_order(spark, scratch + "/none").count() == 0


def test_spans_of_a_long_text_take_linear_time():
    # Made-up addresses and order numbers, 100,000 lines of each.
    text = "".join(f"from 10.{i % 256}.0.{i % 251}\nat last {1000000 + i}\n" for i in range(100_000))
    start = time.monotonic()
    base, found = scan(text)
    assert len(base) == 100_000 and sum(not seed for *_, seed in found) == 100_000
    assert time.monotonic() - start < 60


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(6)
    word = lambda: "w%d" % draw.randrange(3000)
    texts = []
    for family in range(12):  # from a few copies to many, most of which are less similar to each other than asked
        base = [word() for _ in range(100)]
        for _ in range(draw.choice([1, 3, 60])):
            copy = list(base)
            for _ in range(draw.randrange(7)):
                copy[draw.randrange(100)] = word()
            texts.append(" ".join(copy))
    bags = [bag(text, 5) for text in texts]
    group = list(range(len(texts)))
    for a in group[:]:
        for b in range(a):
            if group[a] != group[b] and similarity(bags[a], bags[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.class_id for r in found] == group


def test_decoding_odd_ids(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = ["Hello  there, Zoë \U0001f600", ""]
    rows = [(0, None), (1, [model.piece_to_id("<0xC3>")]), (2, [-1, 10**6, 0, 1, 2])]
    rows += [(3 + i, model.encode(t)) for i, t in enumerate(texts)]
    ids = spark.createDataFrame(rows, "n int, ids array<int>")
    found = [r[0] for r in ids.orderBy("n").select(decoded(F.col("ids"), path)).collect()]
    assert found == [None, "\ufffd", "", *texts]


def test_segmentations_follow_gumbel_top_k(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    lattices = Lattices(path)
    words = [lattices.of(w) for w in WORD.findall(SPACE + f"the{SPACE}Xé")]
    every = {tuple(p[0]): p[1] for p in distinct_paths(words, 999, np.random.default_rng(0))}
    assert abs(np.exp(list(every.values())).sum() - 1) < 1e-9
    drawn = [distinct_paths(words, 3, np.random.default_rng(s)) for s in range(3000)]
    noise = np.array(list(every.values())) + np.random.default_rng(1).gumbel(size=(3000, len(every)))
    expected = np.bincount(np.argsort(-noise)[:, :3].ravel(), minlength=len(every)) / 3000
    share = np.array([sum(k in {tuple(p[0]) for p in d} for d in drawn) / 3000 for k in every])
    assert np.abs(share - expected).max() < 0.05
    sampled = sample_segmentations(docs.where("doc_id in (1, 6, 7, 8, 11)"), path)
    rows = sampled.withColumn("text", decoded(F.col("ids"), path)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(r.text == texts[r.doc_id] and zlib.crc32(r.text.encode()) == r.text_crc32 for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows) == 8


def test_a_million_characters_are_segmented_within_seconds():
    lattices, draw = Lattices(tokenizer_file("piece_bpe_32k.model")), np.random.default_rng(2)
    known = ["".join(map(chr, draw.integers(97, 123, size=7))) for _ in range(20_000)]  # made-up words
    words, counts = draw.integers(len(known), size=150_000), np.full(300, 500)
    start = time.process_time()
    found = sampled_paths(lattices.of(*known), words, counts, 2, np.arange(300, dtype="u8"))
    assert time.process_time() - start < 6
    # A text's segmentations are the same without the others beside it.
    alone = sampled_paths(lattices.of(*(known[w] for w in words[500:1000])), np.arange(500), counts[:1], 2, np.array([1], "u8"))[0]
    assert [ids.tolist() for ids, *_ in alone] == [ids.tolist() for ids, *_ in found[1]]


def test_shards_are_read_without_python_workers(spark, docs, scratch):
    write_training_order(docs.coalesce(1), tokenizer_file("byte_bpe_50k.tiktoken"), scratch + "/order", length=32, shards=1)
    rows = read_training_order(spark, scratch + "/order", length=32)
    assert rows.inputFiles()  # rows made in Python have none
    assert read_training_order(spark, scratch + "/order", length=32, first_slot=rows.count()).count() == 0
