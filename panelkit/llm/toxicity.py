"""Toxicity scores from the nearest labelled examples, found by exact cosine over TF-IDF vectors."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.corpus import documents, in_fold, keep_texts, map_rows
from panelkit.sources.storage import materialize

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are terms beside whole words: they catch derived and compound forms.
BEGINNINGS = range(4, 9)
#: Distinct words whose terms one task remembers.
REMEMBERED = 300_000


def terms_of(word: str) -> list[str]:
    return [f"{word}$", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def counted_words(text: str | None) -> Counter[str]:
    return Counter(WORD.findall((text or "").lower()))


class Vocabulary:
    """The terms that tell toxic from other texts, with their weight."""

    def __init__(self, terms: list[str], idf: dict[str, float]):
        self.place = {t: i for i, t in enumerate(terms)}
        self.idf = [*(idf[t] for t in terms), 1.0]
        self.known: dict[str, tuple[int, ...]] = {}

    def __len__(self) -> int:
        return len(self.idf)

    def counts(self, text: str | None) -> dict[int, int]:
        """Occurrences of each term; the last place counts the words that have none."""
        out: dict[int, int] = {}
        rest = len(self.idf) - 1
        for word, n in counted_words(text).items():
            places = self.known.get(word)
            if places is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                places = tuple(self.place[t] for t in terms_of(word) if t in self.place) or (rest,)
                self.known[word] = places
            for place in places:
                out[place] = out.get(place, 0) + n
        return out

    def vector(self, counts: dict[int, int]) -> tuple[list[int], list[float]]:
        """Term places in order, and their TF-IDF weights scaled to length one."""
        places = sorted(counts)
        weights = [(1 + math.log(counts[p])) * self.idf[p] for p in places]
        length = math.sqrt(sum(w * w for w in weights)) or 1.0
        return places, [w / length for w in weights]


class Neighbours:
    """An inverted index over labelled vectors, in blocks with the highest weight of each term.

    Equal vectors are one entry with several examples. ``search`` is exact: a block is left out only if its highest
    weights cannot reach the k-th nearest example found.
    """

    def __init__(self, rows: list[tuple[int, int, list[int], list[float]]], terms: int, block: int = 512):
        entries: dict[tuple, list] = {}
        for key, label, places, weights in sorted(rows):
            entry = entries.setdefault((*places, *(round(w, 9) for w in weights)), [key, 0, 0, places, weights])
            entry[1] += 1
            entry[2] += label
        # Entries with the same leading term stand together, so that a query meets its neighbours in few blocks.
        order = sorted(entries.values(), key=lambda e: (e[3][int(np.argmax(e[4]))] if e[3] else -1, e[3], e[4]))
        self.keys, self.sizes, self.toxic = ([e[i] for e in order] for i in range(3))
        self.alone = {e[3][0]: i for i, e in enumerate(order) if len(e[3]) == 1}
        self.block, blocks = block, -(-len(order) // block)
        self.highest = np.zeros((terms, blocks))
        postings: list[list[tuple[int, float]]] = [[] for _ in range(terms)]
        for at, entry in enumerate(order):
            for place, weight in zip(entry[3], entry[4], strict=True):
                postings[place].append((at, weight))
                self.highest[place, at // block] = max(self.highest[place, at // block], weight)
        self.entries = [np.array([p[0] for p in ps], np.int64) for ps in postings]
        self.weights = [np.array([p[1] for p in ps]) for ps in postings]
        edges = np.arange(blocks + 1) * block
        self.edges = np.array([np.searchsorted(e, edges) for e in self.entries]).reshape(terms, blocks + 1)

    def search(self, places: list[int], weights: list[float], k: int) -> list[tuple[float, int, int]]:
        """(cosine, entry, examples taken) from the nearest on, until k examples are taken; ties go by entry."""
        if not places or not self.keys:
            return []
        if len(places) == 1 and places[0] in self.alone:  # an entry of the same direction
            entry = self.alone[places[0]]
            if self.sizes[entry] >= k:
                return [(1.0, entry, k)]
        bounds = np.array(weights) @ self.highest[places]
        best: list[tuple[float, int]] = []
        least = 0.0
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or bounds[block] < least - 1e-9:
                break
            scores = np.zeros(self.block)
            for place, weight in zip(places, weights, strict=True):
                i, j = self.edges[place, block], self.edges[place, block + 1]
                if i < j:
                    scores[self.entries[place][i:j] - block * self.block] += weight * self.weights[place][i:j]
            near = np.flatnonzero((scores > 0) & (scores >= least - 1e-9)).tolist()
            best = sorted(best + [(-round(float(scores[i]), 9), block * self.block + i) for i in near])
            taken = 0
            for n, (cosine, entry) in enumerate(best):
                taken += self.sizes[entry]
                if taken >= k:
                    least, best = -cosine, best[: n + 1]
                    break
        out, left = [], k
        for cosine, entry in best:
            out.append((-cosine, entry, min(left, self.sizes[entry])))
            left -= out[-1][2]
        return out


class Model:
    """Labelled examples, the terms that describe them, and the share of them that is toxic."""

    def __init__(self, vocabulary: Vocabulary, neighbours: Neighbours, base_rate: float):
        self.vocabulary, self.neighbours, self.base_rate = vocabulary, neighbours, base_rate

    def score(self, text: str | None, k: int) -> tuple[float, list[int]]:
        """The distance-weighted share of toxic examples among the nearest k, and the keys of the nearest three."""
        found = self.neighbours.search(*self.vocabulary.vector(self.vocabulary.counts(text)), k)
        votes, total = self.base_rate, 1.0  # one vote for the base rate
        for cosine, entry, taken in found:
            weight = taken / (1.02 - cosine)
            votes += weight * self.neighbours.toxic[entry] / self.neighbours.sizes[entry]
            total += weight
        return min(1.0, votes / total), [self.neighbours.keys[entry] for _, entry, _ in found[:3]]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_terms: int = 2_000,
    min_examples: int = 5,
    min_association: float = 20.0,
) -> Model:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    About ``max_examples`` labelled documents are used, chosen by a hash of their id. Of copies, one is used. The
    terms are the ``max_terms`` with the highest chi-squared association with toxic texts, of at least
    ``min_association``; their document frequencies are counted over all of ``docs``. Null labels, and labels without a document, are left out.
    """
    labels = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_examples / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("example")), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", "text")
    examples = materialize(examples.dropDuplicates(["text"]))  # copies would pass for evidence

    def terms(rows: Iterable[tuple]) -> Iterator[tuple]:
        held: dict[str, list[int]] = {}
        for _, toxic, text in rows:
            for term in {t for word in counted_words(text) for t in terms_of(word)}:
                held.setdefault(term, [0, 0])[toxic > 0] += 1
            if len(held) > 500_000:
                yield from ((term, *n) for term, n in held.items())
                held = {}
        yield from ((term, *n) for term, n in held.items())

    sizes = {r.toxic > 0: r.n for r in examples.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    odds = (a * (clean - b) - b * (toxic - a)) ** 2 * (toxic + clean)
    association = odds / ((a + b) * (toxic + clean - a - b) * toxic * clean)
    found = (
        map_rows(examples, terms, "term string, clean bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((a + b >= min_examples) & (a + b < toxic + clean) & F.lit(toxic * clean > 0))
        .where((association >= min_association) & (a * (toxic + clean) > 2 * toxic * (a + b)))
        .orderBy(association.desc(), "term")
        .limit(max_terms)
    )
    chosen = [r.term for r in found.collect()]
    vocabulary = Vocabulary(chosen, dict.fromkeys(chosen, 1.0))

    def frequencies(rows: Iterable[tuple]) -> Iterator[tuple]:
        held, n = Counter(), 0
        for (text,) in rows:
            held.update(vocabulary.counts(text).keys())
            n += 1
        yield from ((place, count) for place, count in held.items())
        yield -1, n

    counts = map_rows(docs.select("text"), frequencies, "place int, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    counted = {r.place: r.n for r in counts.collect()}
    n = counted.get(-1, 0)
    idf = {term: math.log((1 + n) / (1 + counted.get(i, 0))) + 1 for i, term in enumerate(chosen)}
    vocabulary = Vocabulary(chosen, idf)

    def vectors(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, label, text in rows:
            yield key, int(label > 0), *vocabulary.vector(vocabulary.counts(text))

    rows = map_rows(examples, vectors, "doc_id bigint, toxic int, places array<int>, weights array<double>").collect()
    return Model(vocabulary, Neighbours([tuple(r) for r in rows], len(vocabulary)), toxic / max(1, toxic + clean))


def score(docs: DataFrame, model: Model, k: int = 15) -> DataFrame:
    """Toxicity of every whole text of ``docs(doc_id, text)``: doc_id, score (0 to 1), predicted and evidence.

    ``evidence`` holds the ids of the nearest labelled examples. A text without words, or null, has no neighbours and
    scores the share of toxic examples.
    """

    def rows(texts: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in texts:
            toxicity, evidence = model.score(text, k)
            yield doc_id, toxicity, int(toxicity >= 0.5), evidence

    return map_rows(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        rows,
        "doc_id bigint, score double, predicted int, evidence array<bigint>",
    )


def drop_toxic(docs: DataFrame, model: Model, k: int = 15) -> DataFrame:
    """The rows of ``docs`` whose text is not predicted to be toxic."""
    return keep_texts(docs, lambda text: model.score(text, k)[0] < 0.5)


def learn(spark: SparkSession, root: str, docs: DataFrame) -> Model:
    """A model from the labels outside the held-out fold."""
    return fit(docs, spark.read.parquet(f"{root}/labels.parquet").where(~in_fold(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of every document."""
    docs = documents(spark, root)
    found = score(docs, learn(spark, root, docs))
    return found.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), "score", "predicted", "evidence")
