"""Ranked word search: the best documents for each query text, exactly.

A document's score is the sum, over the query's terms, of the term's weight (rare
terms weigh more) times its saturated frequency in the document (long documents
count less).  That is an inner product of two sparse vectors.  Documents are
gathered in ball trees: every node knows the centre of its documents' vectors, the
radius around it and how far they reach along each term, and so the most that any
of them can score.  The search
follows the most promising node first and stops when no node can improve the
results.  Bounds are rounded up; scores are whole numbers, computed exactly.

Every task builds trees over the documents it reads, a bounded number at a time,
and keeps only its best results per query between them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.pieces import forget_kept, slices
from deskpulse.llm.terms import split_terms, terms_per_text
from deskpulse.operators.ordering import top_k_per_group
from deskpulse.session import new_run_dir, ship_packages
from deskpulse.sources.tables import read_table

RESULTS = 50
# Frequencies saturate towards this value; one occurrence in a text of usual length gives a third of it.
FULL = 1_000_000
# Terms of the queries that are answered in one pass over the documents.
TERMS_PER_PASS = 100_000
# Documents in a leaf, and numbers in the matrix of one tree.
LEAF = 64
TREE_CELLS = 8_000_000


# --------------------------------------------------------------------------
# Terms of queries and documents
# --------------------------------------------------------------------------

def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """The distinct ``key``, ``term`` pairs of all query texts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                counts, terms, index = split_terms(texts, digits=True)
                owner, term, _ = terms_per_text(counts, index, len(terms))
                yield pa.record_batch({"key": rows.column("key").take(pa.array(owner)),
                                       "term": terms.take(pa.array(term)).cast(pa.string())})

    kind = queries.schema[key].dataType.simpleString()
    return (queries.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(find, f"key {kind}, term string").distinct())


def matching_terms(docs: DataFrame, terms: list[str], key: str, text: str) -> DataFrame:
    """Per document: ``key``, its number of terms ``n``, and which of ``terms`` it has how often."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        wanted = pa.array(terms, pa.large_string())
        for batch in batches:
            for rows, texts in slices(batch):
                counts, distinct, index = split_terms(texts, digits=True)
                known = pc.fill_null(pc.index_in(distinct, wanted), -1).to_numpy(zero_copy_only=False)[index]
                owner = np.repeat(np.arange(len(counts)), counts)[known >= 0]
                per_text = np.bincount(owner, minlength=len(counts))
                owner, term, times = terms_per_text(per_text, known[known >= 0], len(terms))
                ends = pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32))
                yield pa.record_batch({
                    "key": rows.column("key"), "n": pa.array(counts.astype(np.int64)),
                    "terms": pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                    "times": pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        find, f"key {kind}, n bigint, terms array<int>, times array<int>")


# --------------------------------------------------------------------------
# The ball tree
# --------------------------------------------------------------------------

@dataclass
class Ball:
    """A node: its documents ``start`` to ``stop``, their centre, radius and reach per term, and its halves."""

    start: int
    stop: int
    centre: np.ndarray
    radius: float
    reach: np.ndarray
    halves: tuple[int, int] | None = None


class BallTree:
    """Documents as columns of a matrix of whole numbers, one row per term.

    Distances are taken after each term is scaled by its weight, so that common
    words, which hardly matter for a score, hardly widen a ball.
    """

    def __init__(self, values: np.ndarray, weights: np.ndarray):
        self.order = np.arange(values.shape[1])
        self.balls: list[Ball] = []
        scaled = values * weights.astype(np.float32)[:, None]
        self._split(scaled, 0)
        self.values = np.ascontiguousarray(values[:, self.order])

    def _split(self, points: np.ndarray, start: int) -> int:
        """Add the ball over ``points``, which are the next documents of the order from ``start``."""
        size = points.shape[1]
        centre = points.mean(axis=1, dtype=np.float64)
        away = points - centre.astype(np.float32)[:, None]
        squares = np.einsum("ij,ij->j", away, away, dtype=np.float64)
        # The slack covers the rounding of single-precision differences.
        slack = 1e-6 * (centre.max(initial=0) + points.max(initial=0)) * math.sqrt(len(centre))
        number, radius = len(self.balls), math.sqrt(squares.max(initial=0)) * 1.0001 + slack
        ball = Ball(start, start + size, centre, radius, points.max(axis=1))
        self.balls.append(ball)
        if size > LEAF and squares.max() > 0:
            far = away[:, squares.argmax()]
            side = far @ away
            other = away[:, side.argmin()]
            order = np.argsort((far - other) @ away, kind="stable")
            self.order[start:start + size] = self.order[start:start + size][order]
            half = size // 2
            del away
            ball.halves = (self._split(points[:, order[:half]], start),
                           self._split(points[:, order[half:]], start + half))
        return number

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that include the ``k`` best ones of at least ``least`` and above 0."""
        # Weights are part of the scaled vectors, so a query is a row of ones.
        length = math.sqrt(len(terms))

        def bound(number: int) -> float:
            ball = self.balls[number]
            around = float(ball.centre[terms].sum()) + length * ball.radius
            along = float(ball.reach[terms].sum(dtype=np.float64))
            # Single-precision vectors are off by less than a millionth.
            return -min(around, along) * (1 + 1e-6)

        open_balls = [(bound(0), 0)]
        documents, scores = [], []
        best = np.empty(0, np.int64)
        while open_balls and -open_balls[0][0] >= least:
            ball = self.balls[heapq.heappop(open_balls)[1]]
            if ball.halves:
                for half in ball.halves:
                    heapq.heappush(open_balls, (bound(half), half))
                continue
            score = weights @ self.values[terms, ball.start:ball.stop].astype(np.int64)
            found = np.flatnonzero((score >= least) & (score > 0))
            if len(found):
                documents.append(self.order[ball.start + found])
                scores.append(score[found])
                best = np.sort(np.concatenate([best, scores[-1]]))[-k:]
                if len(best) == k:
                    least = max(least, int(best[0]))
        if not documents:
            return np.empty(0, np.int64), best
        return np.concatenate(documents), np.concatenate(scores)


# --------------------------------------------------------------------------
# The search
# --------------------------------------------------------------------------

@dataclass
class Corpus:
    """Counts over all documents: those with a term, all terms, and documents per query term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """Whole-number weight of each term; 0 for a term that no document has."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) if df else 0
                         for df in self.holding.tolist()], np.int64)

    def saturated(self, times: np.ndarray, lengths: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Frequencies below :data:`FULL`, for ``times`` in documents ``owner`` of ``lengths`` terms."""
        # Python's integers keep the product exact for any corpus.
        norm = np.array([50 + 50 * n * self.documents // max(self.terms, 1) for n in lengths.tolist()], np.int64)
        return 1000 * FULL * times // (1000 * times + 20 * norm[owner])


def _best(scores: np.ndarray, keys: pa.Array, k: int) -> tuple[np.ndarray, pa.Array]:
    """The ``k`` highest scores with their keys, equal scores by key."""
    order = pc.sort_indices(pa.table({"score": scores, "key": keys}),
                            [("score", "descending"), ("key", "ascending")])[:k]
    return scores[order.to_numpy()], keys.take(order)


def _search(corpus: Corpus, queries: list[tuple[object, np.ndarray]], k: int, kind: pa.DataType):
    """Function that finds the ``k`` best documents per query among all rows that a task reads."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = corpus.weights()
        size = max(LEAF, TREE_CELLS // max(len(weights), 1))
        best: dict[int, tuple[np.ndarray, pa.Array]] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                rows = batch.slice(start, size)
                counts = pc.list_value_length(rows.column("terms")).to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(len(counts)), counts)
                times = rows.column("times").flatten().to_numpy().astype(np.int64)
                values = np.zeros((len(weights), len(counts)), np.float32)
                values[rows.column("terms").flatten().to_numpy(), owner] = corpus.saturated(
                    times, rows.column("n").to_numpy(), owner)
                tree = BallTree(values, weights)
                for number, (_, terms) in enumerate(queries):
                    scores, keys = best.get(number, (np.empty(0, np.int64), rows.column("key")[:0]))
                    least = int(scores[-1]) if len(scores) == k else 1
                    documents, found = tree.search(terms, weights[terms], least, k)
                    if len(documents):
                        named = rows.column("key").take(pa.array(documents))
                        best[number] = _best(np.r_[scores, found], pa.concat_arrays([keys, named]), k)
        for number, (scores, keys) in best.items():
            yield pa.record_batch({"query": pa.array([queries[number][0]] * len(scores), kind),
                                   "key": keys, "score": pa.array(scores)})

    return find


def _one_pass(docs: DataFrame, wanted: pa.Table, k: int, key: str, text: str, query_type: str) -> DataFrame:
    """Best documents, by task, of the queries whose ``key``, ``term`` pairs are ``wanted``."""
    spark = docs.sparkSession
    coded = wanted.sort_by("key").combine_chunks()
    term = coded.column("term").combine_chunks().dictionary_encode()
    index = term.indices.to_numpy()
    names = coded.column("key").combine_chunks()
    starts = np.flatnonzero(np.r_[True, pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)])
    queries = [(names[int(s)].as_py(), part) for s, part in zip(starts, np.split(index, starts[1:]), strict=True)]

    path = f"{new_run_dir(spark, 'lexical_search')}/matching_terms"
    matching_terms(docs, term.dictionary.to_pylist(), key, text).write.parquet(path)
    matching = spark.read.parquet(path)
    size = matching.agg(F.count_if(F.col("n") > 0).alias("documents"),
                        F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(term.dictionary), np.int64)
    for row in matching.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    find = _search(Corpus(size.documents, size.terms, holding), queries, k, names.type)
    kind = docs.schema[key].dataType.simpleString()
    return matching.filter("key IS NOT NULL").mapInArrow(find, f"query {query_type}, key {kind}, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS, key: str = "doc_id",
                   query: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best of all ``docs`` for each text of ``queries``: ``query``, ``rank``, ``key`` and ``score``.

    Only documents with a score above 0 are listed, the highest first and equal
    ones by ``key``.  A null text has no terms.  Rows of ``queries`` with the same
    key are one query, and those without a key are left out.  A document
    without a key counts in the statistics but isn't listed; repeated rows are
    each listed.  Other columns are not read.  Queries with more than
    :data:`TERMS_PER_PASS` terms in all are answered in several passes.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    query_type = queries.schema[query].dataType.simpleString()
    terms = query_terms(queries, query, text).checkpoint()
    passes = max(1, math.ceil(terms.count() / TERMS_PER_PASS))
    found = spark.createDataFrame([], f"query {query_type}, key {docs.schema[key].dataType.simpleString()}, score bigint")
    for number in range(passes):
        wanted = terms.filter(F.pmod(F.xxhash64("key"), F.lit(passes)) == number).toArrow()
        if wanted.num_rows:
            found = found.unionByName(_one_pass(docs, wanted, k, key, text, query_type))
    ranked = top_k_per_group(found, ["query"], [F.col("score").desc(), F.col("key")], k, salt_buckets=16)
    return ranked.select(F.col("query").alias(query), "rank", F.col("key").alias(key), "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each ``benchmark`` text best."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
