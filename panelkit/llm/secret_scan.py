"""Finding credentials in text: known forms, and strings too random to be words."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.corpus import documents

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: An access key of 20 characters or more, and a run of 24 or more hexadecimal digits.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: Runs that may hold a key: longer than common words, in the letters that encoded keys use.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: Characters in a window, and per character class the bits per character at which a window counts as random.
WINDOW = 20
CLASSES = {"^[0-9]+$": math.inf, "^[0-9A-Fa-f]+$": 2.9, "^[A-Za-z_-]+$": 4.0, "^[A-Za-z0-9]+$": 3.7, "^.+$": 3.8}
#: Parts that look random but are not secret: identifiers in UUID form, alphabets, digits in order, and the words of a
#: path. What stands beside them is judged on its own.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
    r"|(?i)abcdefghij(k(l(m(n(o(p(q(r(s(t(u(v(w(x(yz?)?)?)?)?)?)?)?)?)?)?)?)?)?)?)?|0?1234567890?|(?:/[a-z_-]{1,19}+(?![^/])){2,}+"
)

KINDS = ("assign", "access", "hex", "entropy")


#: Values that are summed in one fold: a fold copies its result for each of them.
BLOCK = 256


def _let(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, with the value computed once however often the function uses it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _sums(values: Column, start: Column) -> Column:
    """The sum of the start and all values before each."""

    def add(done: Column, value: Column) -> Column:
        return F.struct((done["at"] + value).alias("at"), F.array_append(done["sums"], done["at"]).alias("sums"))

    return F.aggregate(values, F.struct(start.alias("at"), F.array().cast("array<int>").alias("sums")), add)["sums"]


def running_sums(values: Column) -> Column:
    """The sum of all values before each, for an array that may be very long."""
    parts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))

    def summed(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda x, y: x + y))
        return F.flatten(F.zip_with(blocks, _sums(totals, F.lit(0)), _sums))

    return _let(F.transform(parts, lambda first: F.slice(values, first, BLOCK)), summed)


def located(text: Column, hits: Column, pattern: str) -> Column:
    """Start and end of every match in ``hits``, from the lengths of the matches and of the text between them."""
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
    steps = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("hit")))

    def place(steps: Column) -> Column:
        before = running_sums(F.transform(steps, lambda step: step["gap"] + step["hit"]))
        start = F.zip_with(before, steps, lambda at, step: F.struct((at + step["gap"]).alias("start"), step["hit"].alias("length")))
        return F.transform(start, lambda x: F.struct(x["start"], (x["start"] + x["length"]).alias("end")))

    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(F.size(hits) > 0, _let(steps, place)).otherwise(nothing)


def highest_entropy(value: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits per character, over all windows of a string of ASCII characters.

    With c the count of a character in the window, the entropy is log2(window) - sum(c * log2(c)) / window. The counts and
    the sum are carried from window to window: only the leaving and the entering character change them.
    """

    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count)).otherwise(0.0)

    def change(state: Column, code: Column, by: int) -> Column:
        def changed(n: Column) -> Column:
            counts = F.concat(F.slice(state["counts"], 1, code), F.array(n + by), F.slice(state["counts"], code + 2, 128))
            return F.struct(counts.alias("counts"), (state["total"] + weight(n + by) - weight(n)).alias("total"))

        return _let(F.get(state["counts"], code), changed)

    def fold(codes: Column) -> Column:
        def move(state: Column, last: Column) -> Column:
            own = F.struct(state["counts"].alias("counts"), state["total"].alias("total"))
            left = F.when(last > window, change(state, F.get(codes, last - window - 1), -1)).otherwise(own)

            def judged(now: Column) -> Column:
                least = F.when(last >= window, F.least(state["least"], now["total"])).otherwise(state["least"])
                return F.struct(now["counts"].alias("counts"), now["total"].alias("total"), least.alias("least"))

            return _let(_let(left, lambda rest: change(rest, F.get(codes, last - 1), 1)), judged)

        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(math.inf).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, move)["least"]

    return math.log2(window) - _let(F.transform(F.split(value, ""), F.ascii), fold) / window


def _random(value: Column, classes: dict[str, float], allowed: str, window: int) -> Column:
    """Whether any part of the value between allowed ones is random."""

    def random(part: Column) -> Column:
        limit = F.lit(None).cast("double")
        for pattern, bits in reversed(classes.items()):
            limit = F.when(part.rlike(pattern), F.lit(bits)).otherwise(limit)
        return (F.length(part) >= window) & (highest_entropy(part, window) >= limit)

    parts = F.transform(F.split(value, allowed), lambda part: F.regexp_replace(part, "^/+|/+$", ""))
    return F.coalesce(F.exists(F.when(value.rlike(allowed), parts).otherwise(F.array(value)), random), F.lit(False))


def _spans(kind: str, pattern: str, test: Callable[[Column], Column] | None = None) -> Column:
    """Spans of the matches in the column ``kind`` that pass the test."""
    both = F.arrays_zip(located(F.col("text"), F.col(kind), pattern).alias("span"), F.col(kind).alias("hit"))
    if test:
        both = F.filter(both, lambda x: test(x["hit"]))
    rank = F.lit(KINDS.index(kind))
    return F.transform(
        both, lambda x: F.struct(x["span"]["start"].alias("start"), rank.alias("kind"), x["span"]["end"].alias("end"))
    )


def find_secrets(
    docs: DataFrame, classes: dict[str, float] = CLASSES, allowed: str = ALLOWED, window: int = WINDOW
) -> DataFrame:
    """Spans of likely secrets in every whole text of ``docs(doc_id, text)``: one row per row of ``docs``.

    ``spans`` is an array of (start, kind, end), kind as an index into ``KINDS``, in code points with the end
    exclusive, sorted by start and kind: assigned passwords and tokens of six or more characters, access keys, long
    hexadecimal runs, and strings of which a part matches a character class of ``classes`` (the first that fits) and has
    a window of at least its entropy. Parts end where ``allowed`` matches; the span is the whole string. A null text counts as empty and has no spans.
    """
    text = F.col("text")
    hits = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(0)).alias("assign"),
        F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)).alias("access"),
        F.regexp_extract_all(text, F.lit(HEX), F.lit(0)).alias("hex"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("entropy"),
    )
    spans = [
        _spans("assign", ASSIGNMENT, lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= 6),
        _spans("access", ACCESS),
        _spans("hex", HEX),
        _spans("entropy", CANDIDATE, lambda hit: _random(hit, classes, allowed, window)),
    ]
    return hits.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of likely secrets in every document, with a digest of those of known form."""
    spans = F.col("spans")
    counts = [_count(spans, k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    known = F.filter(spans, lambda s: s["kind"] < KINDS.index("entropy"))
    return find_secrets(documents(spark, root)).select(
        "doc_id",
        *counts[:3],
        F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
        counts[3],
    )
