"""Personal data in text: known forms, and the words around them that give their owners away.

Masking an e-mail address is not enough if other words occur almost only in documents with that address. How strongly a
word discloses a protected value is estimated from the corpus: the share of the documents with the word that hold the
value too. Words above a threshold are removed as well, wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.corpus import documents, map_rows
from panelkit.sources.storage import materialize

KINDS = ("email", "ip", "card", "phone", "term")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits does, so later digits of the run need no attempt.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
NOT_DIGIT = re.compile(r"[^0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses. Each @ is tried once, with the longest name before it that no earlier match holds."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every e-mail address, IP address, card number and phone number, in that order."""
    out = [(0, *span) for span in emails(text)]
    if "." in text:
        out += [(1, *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in _parts(m[0]))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        out += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return out


def _parts(address: str) -> list[str]:
    """The parts of a dotted address without leading zeros; a long part is cut, as it is over 255 anyway."""
    return [p.lstrip("0")[:4] or "0" for p in address.split(".")]


def _key(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode("utf-8", "replace")) - 2**63


def values(text: str, spans: list[tuple[int, int, int]], reach: int) -> dict[int, int]:
    """The protected values of a text by key, each with its setting.

    The setting identifies the text within ``reach`` characters, so that copies of one passage count as one observation.
    """
    out: dict[int, int] = {}
    for kind, start, end in spans:
        value = text[start:end].lower() if kind < 2 else NOT_DIGIT.sub("", text[start:end])
        key, setting = _key(f"{kind}:{value}"), _key(text[max(0, start - reach) : end + reach])
        out[key] = min(out.get(key, setting), setting)
    return out


def words_outside(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int]]:
    """(word in lower case, start, end) of every word that no span touches."""
    taken, at, reached = sorted((start, end) for _, start, end in spans), 0, 0
    for m in WORD.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reached = max(reached, taken[at][1])
            at += 1
        if reached <= m.start():
            yield m[0].lower(), m.start(), m.end()


def disclosing_terms(found: DataFrame, docs: DataFrame, threshold: float, min_settings: int) -> DataFrame:
    """The terms that disclose a value: at least ``threshold`` of the documents that have the term hold the value too.

    ``found(held, words)`` has the protected values, with their settings, and the distinct words of each document with
    any. Pairs seen in fewer than ``min_settings`` different settings are left out. The frequencies of terms cover all
    of ``docs``.
    """
    held = found.select("words", F.inline("held"))
    repeated = held.groupBy("value").agg(F.count_distinct("setting").alias("n")).where(F.col("n") >= min_settings)
    pairs = held.join(repeated.select("value"), "value").select("value", "setting", F.explode("words").alias("term"))
    pairs = pairs.groupBy("value", "term", "setting").agg(F.count("*").alias("docs"))
    pairs = pairs.groupBy("value", "term").agg(F.sum("docs").alias("together"), F.count("*").alias("settings"))
    pairs = pairs.where(F.col("settings") >= min_settings).groupBy("term").agg(F.max("together").alias("together"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    frequency = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    return pairs.join(frequency, "term").where(F.col("together") >= threshold * F.col("n")).select("term")


def find_personal_data(
    docs: DataFrame, reach: int = 60, threshold: float = 0.5, min_settings: int = 3
) -> DataFrame:
    """Spans to remove from every whole text of ``docs(doc_id, text)``: one row per row of ``docs``.

    ``spans`` is an array of (kind, start, end), kind as an index into ``KINDS``, in code points with the end
    exclusive: personal data of known form, then terms that disclose it. Terms are judged per protected value, over
    whole documents, and removed wherever they stand, also in documents without the value. Passages that are equal
    within ``reach`` characters of a value count as one observation. A null text counts as empty and has no spans.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")

    def observe(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, text in rows:
            if spans := personal_data(text or ""):
                held = [{"value": v, "setting": s} for v, s in values(text, spans, reach).items()]
                yield held, list({word for word, _, _ in words_outside(text, spans)})

    found = materialize(map_rows(texts, observe, "held array<struct<value:bigint,setting:bigint>>, words array<string>", 256))
    terms = frozenset(r.term for r in disclosing_terms(found, docs, threshold, min_settings).collect())

    def mark(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            spans = personal_data(text or "")
            if terms and text and not terms.isdisjoint(map(str.lower, WORD.findall(text))):
                spans += [(KINDS.index("term"), start, end) for word, start, end in words_outside(text, spans) if word in terms]
            yield doc_id, spans

    return map_rows(texts, mark, "doc_id bigint, spans array<struct<kind:int,start:int,end:int>>")


def mask(text: str, spans: Iterable[tuple[int, int, int]]) -> str:
    """The text with each span replaced by the name of its kind; overlapping spans are one."""
    out, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")


def scan_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of personal data in every document, with a digest of the data of known form."""
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    return find_personal_data(documents(spark, root)).select(
        "doc_id",
        *map(_count, range(4)),
        F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        _count(4),
    )
