"""Token counts by byte-pair merging, without producing token identifiers.

A text starts as one symbol per character.  The adjacent pair that forms the
best-ranked vocabulary piece merges first, the leftmost among equals, until no
pair forms a piece.  Each merge removes one symbol, so the token count is the
number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.pieces import PieceCoder, kept_in_worker, lead_space, slices, sum_per_text
from deskpulse.llm.tokenizers_io import broadcast_file, piece_model, tokenizer_path
from deskpulse.session import ship_packages
from deskpulse.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"
# Spaces that may join into one token: several in a row, or at the end of a text.
JOINED_SPACES = "  | $"


class MergeCounter:
    """Counts the tokens of a sentence-piece byte-pair model with a heap over a linked list."""

    def __init__(self, content: bytes):
        model = piece_model(content)
        ids = range(model.vocab_size())
        pieces = {model.id_to_piece(i): i for i in ids
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any(model.is_unused(i) for i in ids):
            raise ValueError("models with unused pieces split tokens again after merging")
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("pieces that span words can't be counted word by word")
        order = {score: rank for rank, score in
                 enumerate(sorted({model.get_score(i) for i in pieces.values()}, reverse=True))}
        self.symbols = {piece: i for piece, i in pieces.items() if len(piece) == 1}
        # Rank and merged symbol of each pair of symbols, keyed by both in one number.
        self.pairs = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = (order[model.get_score(i)], i)

    def count(self, text: str) -> int:
        """Tokens of ``text``, whose spaces are already replaced by the model's space symbol."""
        pair = self.pairs.get
        symbols = list(map(self.symbols.get, text))
        total = end = len(symbols)
        if None in symbols:
            # A character outside the vocabulary is spelled as its UTF-8 bytes, which never merge.
            for i, symbol in enumerate(symbols):
                if symbol is None:
                    total += len(text[i].encode("utf-8", "surrogatepass")) - 1
                    symbols[i] = 1 << 80
        # An entry is the pair's rank and then its place, so equal ranks merge from the left.
        heap = [found[0] << 40 | i for i in range(end - 1)
                if (found := pair(symbols[i] << 32 | symbols[i + 1]))]
        heapq.heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            entry = heapq.heappop(heap)
            left = entry & 0xFFFFFFFFFF
            right = after[left]
            if symbols[left] is None or right >= end:
                continue
            found = pair(symbols[left] << 32 | symbols[right])
            if found is None or found[0] != entry >> 40:
                continue  # one of the two has merged with another symbol since
            symbols[left], symbols[right] = found[1], None
            total -= 1
            following, previous = after[right], before[left]
            after[left] = following
            if following < end:
                before[following] = left
                if ahead := pair(found[1] << 32 | symbols[following]):
                    heapq.heappush(heap, ahead[0] << 40 | left)
            if previous >= 0 and (behind := pair(symbols[previous] << 32 | found[1])):
                heapq.heappush(heap, behind[0] << 40 | previous)
        return total


def _counter(content: bytes) -> PieceCoder:
    def build() -> PieceCoder:
        count = MergeCounter(content).count
        return PieceCoder(lambda texts: [[count(t.replace(" ", SPACE))] for t in texts], spaced=True,
                          irregular=f"{JOINED_SPACES}|{SPACE} ")

    return kept_in_worker(("counts", content), build)


def count_tokens(texts: pa.Array, content: bytes):
    """Token counts of ``texts`` under the model in ``content``; an empty text has none."""
    filled = pc.greater(pc.binary_length(texts), 0)
    # The model puts one space before every text.
    spaced = pc.if_else(filled, lead_space(texts), texts)
    numbers, sizes = _counter(content).encode(spaced)
    return sum_per_text(numbers.astype("int64"), sizes) * filled.to_numpy(zero_copy_only=False)


def with_token_counts(docs: DataFrame, model_path: str | None = None, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    A null or empty text has no bytes and no tokens.  Repeated rows and keys,
    null keys and rows of an empty table come out as they are; other columns
    are not read.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    model = broadcast_file(spark, model_path or tokenizer_path(MODEL_FILE))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                yield pa.record_batch({
                    "key": rows.column("key"),
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "n_tokens": pa.array(count_tokens(texts, model.value), pa.int64())})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(count, f"key {kind}, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("key", key))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096 tokens."""
    counted = with_token_counts(read_table(spark, sf_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
