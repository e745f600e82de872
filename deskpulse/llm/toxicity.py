"""Find toxic passages as maximum-scoring segments over token log-odds.

Each token scores the log-odds of occurring in toxic rather than clean texts,
smoothed by a Dirichlet prior in proportion to its overall frequency, and every
other token costs a little.  A linear scan finds all maximal segments.  How
often clean text of the same length reaches a segment's score by chance follows
an extreme-value distribution, whose scale comes from the token frequencies;
that makes long and short texts comparable.  A logistic curve turns the best
segment's significance into a probability.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.pieces import MEMO_PIECES, forget_kept, slices
from deskpulse.llm.samples import bounded_sample, held_out
from deskpulse.session import ship_packages
from deskpulse.sources.tables import read_table

# Labelled texts used for training, and tokens kept in the model.
TRAINING_TEXTS = 20_000
MODEL_TOKENS = 20_000
# Weight of the prior, in texts; least evidence for a token to count (deviance, toxic texts).
PRIOR_TEXTS = 10.0
MIN_DEVIANCE = 16.0
MIN_TOXIC_TEXTS = 3
# Inflected forms share their first letters: lengths of the stems that count as tokens too.
STEM_LETTERS = (5, 7, 9)
TOXIC_FROM = 0.3
WORD = re.compile(r"[^\W\d_]+")


def stems(word: str) -> list[str]:
    """The stems of a word, each marked by a hyphen."""
    return [word[:n] + "-" for n in STEM_LETTERS if len(word) >= n]


@dataclass
class ToxicityModel:
    """Token scores, the cost of any other token, the extreme-value scale and the final curve."""

    scores: dict[str, float] = field(default_factory=dict)
    cost: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = -3.0

    def token_score(self, word: str) -> float:
        """The greatest score of a word and its stems, or else the (negative) cost of a token."""
        found = [self.scores[t] for t in (word, *stems(word)) if t in self.scores]
        return max(found) - self.cost if found else -self.cost

    def significance(self, best: float, n_tokens: int) -> float:
        """Log of how rarely clean text of ``n_tokens`` has a segment that scores ``best``."""
        return self.scale * best - math.log(max(n_tokens, 1))

    def probability(self, significance: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * significance + self.offset))))


def maximal_segments(scores: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)`` of a token sequence, in linear time.

    ``scores`` lists position and score of the tokens above zero; all others
    score ``-cost``.  Each segment found can't be extended or joined with a
    neighbour without lowering its score.
    """
    # Start, end, total before it, total at its end, and the nearest earlier segment with a lower total before it.
    segments: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for position, score in scores:
        before = total - cost * (position - at)
        total, at = before + score, position + 1
        start, left = position, before
        i = len(segments) - 1
        while True:
            # The nearest earlier segment that begins below this one's beginning; each one knows its own.
            while i >= 0 and segments[i][2] >= left:
                i = segments[i][4]
            if i < 0 or segments[i][3] >= total:
                break
            start, _, left, _, before_it = segments[i]
            del segments[i:]
            i = before_it
        segments.append((start, at, left, total, i))
    return [(start, end, right - left) for start, end, left, right, _ in segments]


def without_copies(texts: DataFrame, passes: int = 4) -> DataFrame:
    """Keep about one text of each group of near copies, which would count as independent evidence.

    In each pass, texts whose word triples have the same smallest hash count as
    copies; ``texts`` must be a bounded sample.
    """
    ship_packages(texts.sparkSession)
    names = [f"copy_key_{i}" for i in range(passes)]

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for text in batch.column("text").to_pylist():
                words = text.lower().split()
                triples = {zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))}
                hashes = np.fromiter(triples, np.uint64, len(triples))
                keys.append([int((hashes * np.uint64(0x9E3779B97F4A7C15 + 2 * i * 0x1234567) >> np.uint64(8)).min())
                             for i in range(passes)])
            columns = zip(*keys, strict=True) if keys else [[]] * passes
            yield pa.record_batch({"text": batch.column("text"), "toxic": batch.column("toxic"),
                                   **{n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)}})

    keyed = texts.select("text", "toxic").mapInArrow(
        add_keys, "text string, toxic int, " + ", ".join(f"{n} bigint" for n in names))
    for name in names:
        keyed = keyed.dropDuplicates([name])
    return keyed.select("text", "toxic")


def token_texts(labelled: DataFrame) -> DataFrame:
    """Per token: toxic and clean texts that have it, and its uses in clean texts."""
    ship_packages(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: tuple[Counter, Counter] = (Counter(), Counter())
            uses: Counter = Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = Counter(WORD.findall(text.lower()))
                tokens = Counter(words)
                for word, n in words.items():
                    for stem in stems(word):
                        tokens[stem] += n
                tokens[""] = sum(words.values())  # the text itself, and its length
                texts[toxic].update(tokens.keys())
                if not toxic:
                    uses.update(tokens)
            tokens = list(texts[0] | texts[1])
            yield pa.record_batch({
                "token": pa.array(tokens, pa.string()),
                "toxic": pa.array([texts[1][t] for t in tokens], pa.int64()),
                "clean": pa.array([texts[0][t] for t in tokens], pa.int64()),
                "uses": pa.array([uses[t] for t in tokens], pa.int64())})

    counted = labelled.select("text", "toxic").mapInArrow(count, "token string, toxic bigint, clean bigint, uses bigint")
    return counted.groupBy("token").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "uses")))


def token_scores(counts: DataFrame) -> ToxicityModel:
    """The model's tokens: those that are significantly more common in toxic texts."""
    whole = counts.filter("token = ''").first()
    if whole is None or not whole.toxic or not whole.clean:
        return ToxicityModel()
    toxic, clean = F.col("toxic"), F.col("clean")
    prior = F.lit(PRIOR_TEXTS) * (toxic + clean) / (whole.toxic + whole.clean)
    odds = (F.log((toxic + prior) / (whole.toxic + PRIOR_TEXTS - toxic - prior))
            - F.log((clean + prior) / (whole.clean + PRIOR_TEXTS - clean - prior)))
    # Twice the log-likelihood ratio against the token being as common in clean texts.
    share = whole.toxic / (whole.toxic + whole.clean)
    deviance = 2 * (toxic * F.log(toxic / (toxic + clean) / share)
                    + F.when(clean > 0, clean * F.log(clean / (toxic + clean) / (1 - share))).otherwise(0.0))
    rows = (counts.filter((F.col("token") != "") & (toxic >= MIN_TOXIC_TEXTS))
            .select("token", "uses", odds.alias("odds"), deviance.alias("deviance"))
            .filter((F.col("odds") > 0) & (F.col("deviance") >= MIN_DEVIANCE))
            .orderBy(F.desc("deviance"), "token").limit(MODEL_TOKENS).collect())
    scores: dict[str, float] = {}
    uses: dict[str, float] = {}
    for r in sorted(rows, key=lambda r: (len(r.token.rstrip("-")), not r.token.endswith("-"))):
        # A longer token counts only where it scores more than the stem that it falls under.
        under = [t for t in stems(r.token.rstrip("-")) if t in scores and t != r.token]
        top = max(under, key=scores.__getitem__, default=None)
        if top is None or r.odds > scores[top]:
            scores[r.token], uses[r.token] = r.odds, r.uses + 0.5
            if top is not None:
                uses[top] = max(0.5, uses[top] - r.uses)
    if not scores:
        return ToxicityModel()
    shares = np.array(list(uses.values())) / (whole.uses + 1)
    odds_of = np.array(list(scores.values()))
    # Twice what clean text gains from chance hits, so that its running score falls.
    cost = max(0.02, 2 * float(shares @ odds_of))
    rest = max(0.0, 1 - shares.sum())
    low, high = 0.0, 1.0

    def excess(scale: float) -> float:
        return float(shares @ np.exp(scale * (odds_of - cost)) + rest * math.exp(-scale * cost)) - 1

    while excess(high) < 0 and high < 64:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return ToxicityModel(scores, cost, high)


def score_texts(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the text, ``significance``, ``score`` (0 to 1) and ``passages`` of every row of ``docs``.

    A passage has its first word's number, the number after its last word, and
    its significance; those that clean text would show by chance (below 0) are
    left out.  A null or empty text scores like a clean one.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        model = shared.value
        memo: dict[str, float] = {}
        for batch in batches:
            for rows, texts in slices(batch):
                words = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " ")
                lists = pc.split_pattern(pc.utf8_trim(words, " "), " ")
                coded = lists.flatten().dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                if len(memo) > MEMO_PIECES:
                    memo.clear()
                memo.update((w, model.token_score(w)) for w in distinct if w not in memo)
                values = np.fromiter(map(memo.__getitem__, distinct), float, len(distinct))
                scores = values[coded.indices.to_numpy(zero_copy_only=False)]
                sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
                ends = np.cumsum(sizes)
                hits = np.flatnonzero(scores > 0)
                bounds = np.searchsorted(hits, np.concatenate([[0], ends]))
                best, passages = [], []
                for i, size in enumerate(sizes.tolist()):
                    own = hits[bounds[i]:bounds[i + 1]]
                    found = maximal_segments(
                        list(zip((own - (ends[i] - size)).tolist(), scores[own].tolist(), strict=True)), model.cost)
                    rated = [(a, b, model.significance(s, size)) for a, b, s in found]
                    best.append(max((r[2] for r in rated), default=model.significance(0.0, size)))
                    passages.append([dict(zip(("start", "end", "significance"), r, strict=True))
                                     for r in rated if r[2] > 0])
                yield pa.record_batch({
                    "key": rows.column("key"), "text": rows.column("text"), "significance": pa.array(best, pa.float64()),
                    "score": pa.array(map(model.probability, best), pa.float64()),
                    "passages": pa.array(passages, PASSAGES)})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(score, f"key {kind}, text string, significance double, score double, "
                               "passages array<struct<start: bigint, end: bigint, significance: double>>")
            .withColumnsRenamed({"key": key, "text": text}))


PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("significance", pa.float64())]))


def fit_curve(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``(significance, label, rows)``, lightly held to 0."""
    x, y, n = (np.array(c, float) for c in zip(*bins, strict=True))
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (n * (y - p)) - np.array([0.1, 0.01]) * weights
        bend = (design * (n * p * (1 - p))[:, None]).T @ design + np.diag([0.1, 0.01])
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return max(float(weights[0]), 1e-3), float(weights[1])


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on about ``limit`` labelled texts: three in four for token scores, the rest for the curve.

    Rows with a null text, key or label are left out, and near copies count
    about once.  A key with several labels is toxic if one of them is.
    """
    marked = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # The sample's size is bounded, so it can go to every task that reads texts.
    chosen = F.broadcast(bounded_sample(marked, limit).withColumnRenamed("doc_id", "labelled_id"))
    texts = without_copies(
        docs.select("doc_id", "text").dropna().join(chosen, F.col("doc_id") == F.col("labelled_id"))
    ).withColumn("text_hash", F.xxhash64("text")).persist()
    curve_part = F.pmod(F.col("text_hash"), F.lit(4)) == 0
    model = token_scores(token_texts(texts.filter(~curve_part)))
    rated = score_texts(texts.filter(curve_part).withColumn("label_key", F.col("toxic")), model, key="label_key")
    level = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(40.0), "significance")) * 2) / 2
    bins = [tuple(r) for r in rated.groupBy(level, "label_key").count().collect()]
    texts.unpersist()
    if len({label for _, label, _ in bins}) == 2:
        model.slope, model.offset = fit_curve(bins)
    return model


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs.filter(~held_out()), read_table(spark, sf_dir, "labels").filter(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "passages")
