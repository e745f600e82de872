"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the counts of the bytes that
followed them in its training texts.  A byte costs the negative log of its
share in the longest known context; a byte never seen there first pays that
context's escape probability and is then looked up in the next shorter one.
The statistics stay frozen while texts are scored, and contexts don't reach
over a space, so the code length of a word is the same everywhere.  The
language that codes a text in the fewest bits wins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.pieces import PieceValues, forget_kept, kept_in_worker, slices, split_pieces
from deskpulse.llm.samples import bounded_sample, held_out
from deskpulse.session import ship_packages
from deskpulse.sources.tables import read_table

# Most bytes before a byte that count as its context.
MAX_CONTEXT = 4
# Training texts used per language, and the least count of a byte string that enters the tree.
TEXTS_PER_LANGUAGE = 500
MIN_COUNT = 2
UNDETERMINED = "und"


def context_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``bytes`` and ``n``: how often each byte string of up to ``MAX_CONTEXT + 1`` occurs in words."""
    ship_packages(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        for batch in batches:
            for rows, lowered in slices(batch):
                for lang in pc.unique(rows.column("lang")).to_pylist():
                    own = pc.utf8_lower(lowered.filter(pc.equal(rows.column("lang"), lang)))
                    _, pieces, index = split_pieces(own)
                    seen: Counter = Counter()
                    for piece, times in zip(pieces, np.bincount(index, minlength=len(pieces)).tolist(), strict=True):
                        word = b" " + piece.encode()
                        for end in range(2, len(word) + 1):
                            for start in range(max(0, end - MAX_CONTEXT - 1), end):
                                seen[word[start:end]] += times
                    yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()),
                                           "bytes": pa.array(list(seen), pa.binary()),
                                           "n": pa.array(list(seen.values()), pa.int64())})

    counted = texts.select("text", "lang").mapInArrow(count, "lang string, bytes binary, n bigint")
    return counted.groupBy("lang", "bytes").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


class LanguageModel:
    """Frozen context trees of several languages; scores words in bits."""

    def __init__(self, counts: dict[str, dict[bytes, int]]):
        self.languages = sorted(counts)
        self._counts = [counts[lang] for lang in self.languages]
        # Per language and context: how many bytes followed it, and how many different ones.
        self._followers: list[dict[bytes, list[int]]] = []
        for own in self._counts:
            followers: dict[bytes, list[int]] = {}
            for string, n in own.items():
                entry = followers.setdefault(string[:-1], [0, 0])
                entry[0] += n
                entry[1] += 1
            self._followers.append(followers)
        self._rows: dict[bytes, int] = {}
        self._bits: list[list[float]] = []

    def _cost(self, language: int, string: bytes) -> float:
        """Bits of the last byte of ``string`` after the bytes before it."""
        counts, followers = self._counts[language], self._followers[language]
        bits = 0.0
        for start in range(len(string)):
            total, kinds = followers.get(string[start:-1], (0, 0))
            if total:
                n = counts.get(string[start:])
                if n:
                    return bits - math.log2(n / (total + kinds))
                bits -= math.log2(kinds / (total + kinds))
        return bits + 8  # no context knows the byte: all 256 are alike

    def bits(self, pieces: list[str]) -> np.ndarray:
        """Code length of each piece (with the space before it) in each language."""
        rows, sizes = [], []
        known = self._rows
        for piece in pieces:
            word = b" " + piece.encode()
            sizes.append(len(word) - 1)
            for end in range(2, len(word) + 1):
                string = word[max(0, end - MAX_CONTEXT - 1):end]
                row = known.get(string)
                if row is None:
                    row = known[string] = len(self._bits)
                    self._bits.append([self._cost(i, string) for i in range(len(self.languages))])
                rows.append(row)
        table = np.array(self._bits).reshape(-1, len(self.languages))
        total = np.zeros((len(rows) + 1, len(self.languages)))
        np.cumsum(table[np.array(rows, np.int64)], axis=0, out=total[1:])
        ends = np.cumsum(np.array(sizes, np.int64))
        return total[ends] - total[ends - np.array(sizes, np.int64)]


def _scorer(name: str, model: Broadcast) -> tuple[list[str], PieceValues]:
    def build() -> tuple[list[str], PieceValues]:
        trees = LanguageModel(model.value)
        return trees.languages, PieceValues(trees.bits)

    return kept_in_worker(("language", name), build)


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, dict[bytes, int]]:
    """Context counts per language from about ``texts_per_language`` texts each.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null are
    left out.  The sample bounds what reaches the driver.
    """
    sample = bounded_sample(labelled.dropna(subset=["text", "lang"]), texts_per_language, by="lang")
    model: dict[str, dict[bytes, int]] = {}
    for row in context_counts(sample).toLocalIterator():
        model.setdefault(row.lang, {})[bytes(row.bytes)] = row.n
    return model


def identify(docs: DataFrame, model: dict[str, dict[bytes, int]], key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``key``, the text, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``.

    The score is the winner's share of the likelihood of all languages, each per
    letter-sized unit of text.  A text that is null or has no letter, and any
    text under a model without languages, is ``und`` with score 0.  Ties go to
    the first language by name.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    shared = spark.sparkContext.broadcast(model)
    name = f"{spark.sparkContext.applicationId}-{shared._jbroadcast.id()}"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, words = _scorer(name, shared)
        for batch in batches:
            for rows, texts in slices(batch):
                known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(languages)
                best, share = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                if known.any():
                    bits = words.sums(pc.utf8_lower(texts.filter(pa.array(known))))
                    best[known] = bits.argmin(axis=1)
                    ahead = bits - bits.min(axis=1, keepdims=True)
                    share[known] = 1 / np.exp2(-np.minimum(ahead, 1000)).sum(axis=1)
                names = pa.array([*languages, UNDETERMINED])
                yield pa.record_batch({
                    "key": rows.column("key"), "text": rows.column("text"),
                    "lang_pred": names.take(pa.array(np.where(known, best, len(languages)))),
                    "score": pa.array(share)})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(score, f"key {kind}, text string, lang_pred string, score double")
            .withColumnsRenamed({"key": key, "text": text}))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    predicted = identify(docs, train(docs.filter(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
