"""Language identification by compression against one dictionary per language."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.corpus import documents, in_fold, map_rows

UNDETERMINED = "und"
#: The longest dictionary, in bytes.
DICTIONARY_BYTES = 1 << 17
WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> str:
    """The text's words in lower case: symbols and numbers say nothing of the language."""
    return " ".join(WORD.findall(text.lower()))


def language_dictionaries(
    labelled: DataFrame, texts_per_language: int = 200, characters_per_text: int = 600
) -> dict[str, bytes]:
    """Raw dictionary content for every language in ``labelled(text, lang)``.

    The sample is bounded: ``texts_per_language`` distinct texts, chosen by hash, of each of which
    ``characters_per_text`` characters from its middle are used. Each dictionary is cut to a power of two, at most
    ``DICTIONARY_BYTES``, so that languages with about as much text have dictionaries of one size. A language without
    letters has none. Rows without text or language are left out.
    """
    rows = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    start = F.greatest(F.lit(1), ((F.length("text") - characters_per_text) / 2).cast("int"))
    rows = rows.select("lang", F.xxhash64("text").alias("pick"), F.substr("text", start, F.lit(characters_per_text)).alias("part"))
    order = Window.partitionBy("lang").orderBy("pick", "part")
    sample = rows.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= texts_per_language).dropDuplicates(["lang", "place"])
    out: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "place").collect():
        out.setdefault(row.lang, []).append(row.part)
    contents = {lang: words_of(" ".join(parts)).encode() for lang, parts in out.items()}
    return {lang: c[: min(DICTIONARY_BYTES, 1 << len(c).bit_length() - 1)] for lang, c in contents.items() if c}


def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=data, write_content_size=False)


def handicaps(dictionaries: dict[str, bytes], level: int, block: int) -> dict[str, float]:
    """By how much a text's size under each dictionary is divided, to make up for a dictionary shorter than others.

    A longer dictionary helps a little even with texts of another language. How much is measured on the language's own
    words under the longer dictionaries, whole and cut to the same length; the one that gains least counts, as others
    may be of a related language.
    """
    out = {}
    for lang, content in dictionaries.items():
        longer = sorted((c for c in dictionaries.values() if len(c) > len(content)), key=len, reverse=True)[:8]
        sizes = [[len(_compressor(d, level).compress(content[:block])) for d in (c[: len(content)], c)] for c in longer]
        out[lang] = max(1.0, min((cut / whole for cut, whole in sizes), default=1.0))
    return out


class Compressors:
    """Compressed sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], divisors: dict[str, float], level: int, block: int):
        self.block = block
        self.by_language = [(lang, divisors[lang], _compressor(c, level)) for lang, c in sorted(dictionaries.items())]

    def sizes(self, text: str) -> list[tuple[float, str]]:
        """Sizes in bytes after division by each language's handicap, smallest first. Blocks are compressed apart, so that a long text cannot stand in for the dictionary."""
        data = memoryview(text.encode("utf-8", "replace"))
        blocks = [data[i : i + self.block] for i in range(0, len(data), self.block)]
        return sorted((sum(len(c.compress(b)) for b in blocks) / by, lang) for lang, by, c in self.by_language)


def identify(
    docs: DataFrame, dictionaries: dict[str, bytes], narrow: float = 0.02, level: int = 6, block: int = 4096
) -> DataFrame:
    """The language whose dictionary compresses each whole text of ``docs(doc_id, text)`` best.

    Returns doc_id, lang_pred, score (0 to 1: how far the best size lies below the second) and accepted, which is
    false where the two differ by less than the share ``narrow``. A text that is null or has no letter is ``und``
    with score 0; so is every text if there is no dictionary. Equal sizes go to the first language by name.
    """

    divisors = handicaps(dictionaries, level, block)

    def rows(texts: Iterable[tuple]) -> Iterator[tuple]:
        compressors = Compressors(dictionaries, divisors, level, block)
        for doc_id, text in texts:
            words = words_of(text or "")
            if not words or not dictionaries:
                yield doc_id, UNDETERMINED, 0.0, False
                continue
            (best, lang), *others = compressors.sizes(words)
            margin = (others[0][0] - best) / others[0][0] if others else 1.0
            yield doc_id, lang, 1 - math.exp(-margin / narrow), margin >= narrow

    return map_rows(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text")),
        rows,
        "doc_id bigint, lang_pred string, score double, accepted boolean",
    )


def predict_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents outside the held-out fold."""
    docs = documents(spark, root)
    found = identify(docs, language_dictionaries(docs.where(~in_fold(F.col("doc_id")))))
    return found.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
