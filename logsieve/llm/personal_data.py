"""Find personal data in texts: fixed patterns, widened by learned contexts.

Emails, IP addresses, card numbers and phone numbers in their usual forms are
found by rule.  They are also the seeds of a bootstrapped extraction: the two
words before a seed (or the line's start and its only word, as in "Phone: ...")
are a lexical pattern for its kind, and identifiers in
unusual forms (a phone number without its country code, an address spelled
"name at host dot org") that follow the same words are candidates.  Spark
scores patterns by their instances and instances by their patterns in turns;
instances of high-confidence patterns join the result.

All positions are code points of the whole text, ends exclusive.  Null and
empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.corpus import fresh, stored, texts

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Any IP address or card number lies within one such stretch.
NUMBERS = re.compile(r"[0-9][0-9. -]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Unusual forms that count only after a learned context.
LOOSE_NUMBER = re.compile(r"(?<![\w+.])\(?[0-9][0-9 ().-]{5,22}[0-9](?!\w)")
SPELLED_EMAIL = re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]|\bat\b) ?[A-Za-z0-9-]{1,63}"
                           r"(?:(?:\.| ?(?:\(dot\)|\[dot\]|\bdot\b) ?)[A-Za-z0-9-]{1,63})+", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")
#: Characters before a span in which its context words are looked for.
CONTEXT_REACH = 40

FOUND = "array<struct<kind:string,start:int,end:int,context:string,value:long,seed:boolean>>"
SCANNED = f"doc_id long, text_key long, base array<string>, found {FOUND}"


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = before = 0
    at = text.find("@")
    while at >= 0:
        part = text[max(end, before):at]
        local = len(part) - len(part.rstrip(LOCAL_PART))
        if local and (m := DOMAIN.match(text, at + 1)):
            yield at - local, (end := m.end())
        before, at = at + 1, text.find("@", at + 1)


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the usual forms, by kind as listed, then start."""
    spans = [("email", *s) for s in emails(text)]
    ips, cards = [], []
    for stretch in NUMBERS.finditer(text):
        at, to = stretch.span()
        if to - at < 7:
            continue
        for m in IP.finditer(text, at, to):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
                ips.append(("ip", *m.span()))
        for m in CARD.finditer(text, at, to):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                cards.append(("card", *m.span()))
    phones = [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans + ips + cards + phones


def loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Candidates in unusual forms; one number can be a candidate of two kinds."""
    for m in LOOSE_NUMBER.finditer(text):
        digits = sum(map(str.isdigit, m[0]))
        if 7 <= digits <= 15:
            yield "phone", *m.span()
        if 13 <= digits <= 19:
            yield "card", *m.span()
    for m in SPELLED_EMAIL.finditer(text):
        yield "email", *m.span()


def context(text: str, start: int) -> str | None:
    """The two words before `start` on its line, of which the first may be the line's start (^)."""
    _, newline, line = text[max(0, start - CONTEXT_REACH):start].rpartition("\n")
    words = WORD.findall(line.lower())
    if words and (newline or start <= CONTEXT_REACH):
        words.insert(0, "^")
    return " ".join(words[-2:]) if len(words) > 1 else None


def value_key(value: str) -> int:
    """A 64-bit hash, by which equal values are recognised."""
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def scan(text: str) -> tuple[list[str], list[tuple]]:
    """Base spans as kind:start:end, and what the context graph needs of every seed and candidate."""
    base = base_spans(text)
    starts, ends = [], []  # of stretches without a gap between spans
    for start, end in sorted((start, end) for _, start, end in base):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start), ends.append(end)
    # The first stretch that ends after a candidate's start is the only one that can begin before its end.
    free = lambda start, end: (at := bisect_right(ends, start)) == len(ends) or starts[at] >= end
    loose = [s for s in loose_spans(text) if free(*s[1:])]
    found = []
    for seed, spans in ((True, base), (False, loose)):
        for kind, start, end in spans:
            if words := context(text, start):
                found.append((kind, start, end, words, value_key(text[start:end]), seed))
    return [f"{k}:{a}:{b}" for k, a, b in base], found


def scanned(docs: DataFrame) -> DataFrame:
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc, key, *scan(text)) for doc, text, key in frame.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "base", "found"]).astype({"doc_id": "Int64"})

    return texts(docs).withColumn("text_key", F.xxhash64("text")).mapInPandas(read, SCANNED)


def trusted_instances(found: DataFrame, least: float, support: int, turns: int) -> DataFrame:
    """(kind, context, value) of candidates that reach the confidence `least`.

    A pattern's confidence is the mean score of its distinct instances; it needs
    `support` different seeds.  An instance's score is 1 for seeds, else its
    best pattern's confidence.  Towards a pattern a candidate counts only by what
    other patterns give it, so no pattern raises its own confidence.
    """
    edges = found.groupBy("kind", "context", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    # Only patterns with enough seeds can ever count, and only they are scored.
    strong = edges.groupBy("kind", "context").agg(F.sum("seed").alias("seeds"), F.count("*").alias("n")).where(
        (F.col("seeds") >= support) & (F.col("n") > F.col("seeds")))
    edges = stored(edges.join(strong.select("kind", "context"), ["kind", "context"]), "personal_data_graph")
    value = ["kind", "value"]
    given = edges.join(edges.groupBy(value).agg(F.max("seed").alias("known")), value).withColumn("score", F.col("known"))
    for _ in range(turns):
        patterns = given.groupBy("kind", "context").agg(F.avg("score").alias("confidence"))
        rated = given.drop("score").join(patterns, ["kind", "context"])
        best = rated.groupBy(value).agg(F.max(F.struct("confidence", "context")).alias("best"))
        rated = stored(rated.join(best, value), "personal_data_rated")
        second = rated.where("context != best.context").groupBy(value).agg(F.max("confidence").alias("second"))
        given = rated.join(second, value, "left").select("kind", "context", "value", "seed", "known", F.greatest(
            "known", F.expr("if(context = best.context, coalesce(second, 0), best.confidence)")).alias("score"))
    return rated.where((F.col("seed") == 0) & (F.greatest("known", "best.confidence") >= least)).select("kind", "context", "value")


def personal_data(docs: DataFrame, least: float = 0.8, support: int = 5, turns: int = 3) -> DataFrame:
    """One row per document: doc_id, text_key (a hash of the text), base and added.

    base and added are arrays of kind:start:end: the usual forms by kind and
    start, and those that learned contexts add.  Repeated rows repeat their result.
    """
    rows = stored(scanned(docs), "personal_data_scan")
    found = rows.select("doc_id", "text_key", F.explode("found").alias("f")).select("doc_id", "text_key", "f.*")
    trusted = trusted_instances(found, least, support, turns)
    added = (found.where("not seed").join(trusted, ["kind", "context", "value"])
             .select(F.coalesce("doc_id", F.lit(-1)).alias("of"), "text_key", F.concat_ws(":", "kind", "start", "end").alias("span"))
             .groupBy("of", "text_key").agg(F.collect_set("span").alias("added")))  # at most one document's spans
    return (rows.drop("found").withColumn("of", F.coalesce("doc_id", F.lit(-1))).join(added, ["of", "text_key"], "left")
            .select("doc_id", "text_key", "base", F.coalesce("added", F.array().cast("array<string>")).alias("added")))


def span_order(span: str) -> tuple[int, int, int]:
    kind, start, end = span.split(":")
    return KINDS.index(kind), int(start), int(end)


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per kind of the usual forms, their SHA-256, and all spans as one string."""
    count = lambda kind: F.size(F.filter("base", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), F.split_part(s, F.lit(":"), F.lit(1)))
    key = lambda s: F.struct(place(s), F.split_part(s, F.lit(":"), F.lit(2)).cast("int"), s.alias("span"))
    every = F.transform(F.array_sort(F.transform(F.concat("base", "added"), key)), lambda x: x["span"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join(F.when(F.size("added") > 0, every).otherwise(F.col("base")), ",").alias("spans"))


def masked(text: str, spans: list[str]) -> str:
    """The text with each span replaced by its kind; of spans that overlap, the first names the kind."""
    parts, done = [], 0
    for kind, start, end in sorted((s.split(":") for s in spans), key=lambda s: (int(s[1]), -int(s[2]))):
        if int(start) >= done:
            parts += [text[done:int(start)], f"[{kind.upper()}]"]
        done = max(done, int(end))
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data in `text` replaced by [EMAIL], [IP], [CARD] or [PHONE].

    All columns stay; null texts stay null.
    """
    names = {c: fresh(c, docs) for c in ("of_doc", "of_text", "spans")}
    found = personal_data(docs).where((F.size("base") > 0) | (F.size("added") > 0)).select(
        F.coalesce("doc_id", F.lit(-1)).alias(names["of_doc"]), F.col("text_key").alias(names["of_text"]),
        F.concat("base", "added").alias(names["spans"])).dropDuplicates([names["of_doc"], names["of_text"]])
    replace = F.pandas_udf(lambda t, s: pd.Series([x if x is None or y is None else masked(x, list(y)) for x, y in zip(t, s)]), "string")
    keyed = docs.withColumns({names["of_doc"]: F.coalesce(docs["doc_id"].cast("long"), F.lit(-1)),
                              names["of_text"]: F.xxhash64(docs["text"])})
    joined = keyed.join(found, [names["of_doc"], names["of_text"]], "left")
    return joined.withColumn("text", F.when(F.col(names["spans"]).isNull(), F.col("text")).otherwise(
        replace("text", names["spans"]))).select(docs.columns)
