"""Remove passages that repeat an earlier passage anywhere in a corpus, by recompression.

Recompression rewrites the word sequence of a text in rounds.  A round gives
each run of a repeated word, and then each pair of neighbours whose left and
right halves fall on opposite sides of a coin toss over all symbols, a new name.
Names are hashes of what they stand for, so every task names the same run or
pair alike and equal passages get the same symbols inside.  Each symbol records
which words decided it.

Copies of whole documents are found without it, by a plain hash of all words, and
only the earliest goes through these steps:

1. Spark counts where every symbol of the last round occurs.  A passage can only
   repeat if all symbols that it decides alone are shared.
2. The remaining windows are compared exactly, by 128-bit hashes of their words,
   and all but the earliest of each are removed.

Symbols and windows travel packed: one row per slice of documents and hash
bucket.  A slice sends each hash once, so a passage that a third of all
documents share loads no task more than another, and the answer is one bit each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.pieces import forget_kept, slices, sum_per_text
from deskpulse.llm.words import mixed, run_hashes, runs_inside, split_words, word_hashes
from deskpulse.session import new_run_dir, ship_packages
from deskpulse.sources.tables import read_table

# Words of the shortest passage that counts as repeated.
WINDOW = 20
# Pair rounds; more make fewer, longer symbols, of which a window decides fewer alone.
ROUNDS = 5

LAST_KEY = np.iinfo(np.int64).max


class Slice:
    """Word hashes of a slice of documents."""

    def __init__(self, content: bytes):
        self.rows = pa.ipc.open_stream(content).read_next_batch()
        texts = self.rows.column("text").cast(pa.large_string()).fill_null("")
        self.counts, self.distinct, self.index = split_words(texts)
        self.hashes, self.second = word_hashes(self.distinct)[:, self.index]
        self.owner = np.repeat(np.arange(len(self.counts)), self.counts)
        self.keys = self.rows.column("key").fill_null(LAST_KEY).to_numpy(zero_copy_only=False)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Two plain hashes of each document's whole word sequence, by which copies are found."""
        place = np.arange(len(self.owner)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        return tuple(sum_per_text(mixed(h + mixed(place.astype(np.uint64))).view(np.int64), self.counts).view(np.uint64)
                     for h in (self.hashes, self.second))


def recompress(words: np.ndarray, owner: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after ``rounds``, with the first word and the end of the words that decide each.

    Symbols never join words of two owners.  A symbol that the edge of a text
    decides reaches beyond every window.
    """
    beyond = len(words) + 1_000_000
    symbols, low = words, np.arange(len(words))
    high = low + 1
    if len(words):
        # A run's name holds its length; the words on both sides decide where it ends.
        same = owner[1:] == owner[:-1]
        starts = np.flatnonzero(np.concatenate([[True], ~(same & (symbols[1:] == symbols[:-1]))]))
        ends = np.concatenate([starts[1:], [len(words)]])
        length = (ends - starts).astype(np.uint64)
        edge = np.concatenate([[True], ~same, [True]])
        low, high = np.where(edge[starts], -beyond, starts - 1), np.where(edge[ends], beyond, ends + 1)
        symbols = np.where(length > 1, mixed(symbols[starts] + length), symbols[starts])
        owner = owner[starts]
    for number in range(rounds):
        if len(symbols) < 2:
            break
        same = owner[1:] == owner[:-1]
        left = mixed(symbols + np.uint64(7919 * (number + 1))) & np.uint64(1) == 0
        paired = np.zeros(len(symbols), bool)
        paired[:-1] = left[:-1] & ~left[1:] & same
        second = np.concatenate([[False], paired[:-1]])
        # A symbol depends on the one that it joined, or could have joined had that been on the other side.
        partner = np.arange(len(symbols)) + np.where(left, 1, -1)
        edge = np.concatenate([[True], ~same, [True]])[np.arange(len(symbols)) + left]
        partner = np.where(edge, 0, partner)
        low = np.where(edge, -beyond, np.minimum(low, low[partner]))
        high = np.where(edge, beyond, np.maximum(high, high[partner]))
        at = np.flatnonzero(paired)
        symbols = symbols.copy()
        symbols[at] = mixed(symbols[at] * np.uint64(3) + mixed(symbols[at + 1]))
        symbols, low, high, owner = symbols[~second], low[~second], high[~second], owner[~second]
    return symbols, low, high


def _distinct(first: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first occurrence of each distinct row, and each row's number among them."""
    order = np.lexsort((np.arange(len(first)), *more, first))
    new = np.ones(len(first), bool)
    for column in (first, *more):
        new[1:] &= column[order][1:] == column[order][:-1]
    new[1:] = ~new[1:]
    number = np.empty(len(first), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _order(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by hash bucket (whatever the lowest bit), and the number of rows in each bucket."""
    bucket = ((hashes >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)


def _deal(number: int, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with the packed values of ``columns``, dealt by the column ``hash``."""
    order, sizes = _order(columns["hash"], buckets)
    used = np.flatnonzero(sizes)
    ends = np.cumsum(sizes)
    packed = {name: [values[order[ends[b] - sizes[b]:ends[b]]].tobytes() for b in used]
              for name, values in columns.items()}
    return pa.record_batch({"slice": pa.array([number] * len(used), pa.int64()), "bucket": pa.array(used, pa.int32()),
                            **{name: pa.array(data, pa.binary()) for name, data in packed.items()}})


def _replies(answers: list[dict] | None, hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The answer bit of each dealt hash, in the order in which it was dealt."""
    order, sizes = _order(hashes, buckets)
    found = np.zeros(len(hashes), bool)
    if len(hashes):
        bits = {a["bucket"]: a["bits"] for a in answers or []}
        found[order] = np.concatenate([np.unpackbits(np.frombuffer(bits[b], np.uint8), count=sizes[b]).view(bool)
                                       for b in np.flatnonzero(sizes).tolist()])
    return found


def _answered(dealt: DataFrame, solve: Callable[..., np.ndarray], name: str) -> DataFrame:
    """Bring each bucket together, let ``solve`` decide a bit per value, and list the bits per slice."""
    columns = [c for c in dealt.columns if c not in ("slice", "bucket")]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        values = [np.frombuffer(b"".join(rows.column(c).to_pylist()), np.int64 if c == "key" else np.uint64)
                  for c in columns]
        sizes = pc.binary_length(rows.column("hash")).to_numpy() // 8
        sender = np.repeat(rows.column("slice").to_numpy(), sizes)
        bits = np.split(solve(sender, *values), np.cumsum(sizes)[:-1])
        yield pa.record_batch({"slice": rows.column("slice").combine_chunks(),
                               "bucket": rows.column("bucket").combine_chunks(),
                               "bits": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})

    answers = dealt.repartition("bucket").mapInArrow(answer, "slice bigint, bucket int, bits binary")
    return answers.groupBy("slice").agg(F.collect_list(F.struct("bucket", "bits")).alias(name))


def _shared(sender: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a symbol comes from several slices, or repeats in one (its lowest bit)."""
    symbols = hashes >> np.uint64(1)
    _, number = _distinct(symbols)
    return (np.bincount(number) > 1)[number] | (np.bincount(number, hashes & np.uint64(1)) > 0)[number]


def _later(sender: np.ndarray, hashes: np.ndarray, second: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the same two hashes also come with a smaller key (or from an earlier slice, for equal keys)."""
    order = np.lexsort((sender, keys, second, hashes))
    later = np.zeros(len(hashes), bool)
    a, b = hashes[order], second[order]
    later[order[1:]] = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    return later


def _symbols(own: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct symbols to send, and the number, first word and end of each usable occurrence."""
    symbols, low, high = recompress(own.hashes, own.owner)
    usable = high - low <= WINDOW
    symbols, low, high = symbols[usable] >> np.uint64(1), low[usable], high[usable]
    first, number = _distinct(symbols)
    repeated = np.bincount(number, minlength=len(first)) > 1
    return symbols[first] << np.uint64(1) | repeated.astype(np.uint64), number, low, high


def _windows(own: Slice, copies: np.ndarray, answers: list[dict] | None, buckets: int):
    """Starts of the windows that may repeat, the distinct ones' hashes and keys, and each one's number."""
    sent, number, low, high = _symbols(own)
    alone = ~_replies(answers, sent, buckets)[number]
    # A window from high - WINDOW to low holds everything that decides the symbol.
    change = np.zeros(len(own.hashes) + 1, np.int64)
    np.add.at(change, np.maximum(high[alone] - WINDOW, 0), 1)
    np.add.at(change, low[alone] + 1, -1)
    inside = runs_inside(own.counts, WINDOW)
    starts = np.flatnonzero(inside & (np.cumsum(change)[:len(inside)] == 0) & ~copies[own.owner[:len(inside)]])
    one, two = (run_hashes(h, WINDOW)[starts] for h in (own.hashes, own.second))
    # The earliest of a slice stands for it; documents may come in any order of their keys.
    rank = np.lexsort((starts, own.keys[own.owner[starts]]))
    first, ranked = _distinct(one[rank], two[rank])
    numbers = np.empty(len(starts), np.int64)
    numbers[rank] = ranked
    first = rank[first]
    return starts, numbers, first, one[first], two[first], own.keys[own.owner[starts[first]]]


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word covered by a window of :data:`WINDOW` words that also starts earlier.

    Earlier means in a document with a smaller key, or further ahead in the same
    document; windows are judged on the input.  Gives ``doc`` (the row as it
    was), ``kept`` (the remaining words joined by one space), ``n_words`` and
    ``n_removed``.  A null text has no words.  Rows with a null key come last;
    of rows that repeat a key, any one may count as the earlier.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    path = new_run_dir(spark, "repeats")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            for rows, _ in slices(batch):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows)
                yield pa.record_batch({"slice": pa.array([number]), "content": pa.array([sink.getvalue().to_pybytes()])})
                number += 1

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"),
                       F.struct(*(F.col(c) for c in docs.columns if c != text)).alias("rest"))
    rows.mapInArrow(pack, "slice bigint, content binary").write.parquet(path)
    packed = spark.read.parquet(path)

    def each(step: Callable[..., pa.RecordBatch]):
        """Apply ``step`` to every packed slice and the answers beside it."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            forget_kept()
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                    yield step(row.pop("slice"), Slice(row.pop("content")), **row)
        return run

    def send_documents(number: int, own: Slice) -> pa.RecordBatch:
        one, two = own.digests()
        return _deal(number, buckets, {"hash": one, "second": two, "key": own.keys})

    def send_symbols(number: int, own: Slice) -> pa.RecordBatch:
        return _deal(number, buckets, {"hash": _symbols(own)[0]})

    def copies_of(own: Slice, copies: list[dict] | None) -> np.ndarray:
        """Documents whose whole word sequence stands in an earlier one."""
        one, two = own.digests()
        return _replies(copies, one, buckets)

    def send_windows(number: int, own: Slice, copies=None, shared=None) -> pa.RecordBatch:
        _, _, _, one, two, keys = _windows(own, copies_of(own, copies), shared, buckets)
        return _deal(number, buckets, {"hash": one, "second": two, "key": keys})

    def cut(number: int, own: Slice, copies=None, shared=None, later=None) -> pa.RecordBatch:
        whole = copies_of(own, copies)
        starts, numbers, first, one, _, _ = _windows(own, whole, shared, buckets)
        repeated = _replies(later, one, buckets)[numbers]
        repeated[np.setdiff1d(np.arange(len(starts)), first)] = True
        change = np.zeros(len(own.hashes) + 1, np.int64)
        change[starts[repeated]] += 1
        np.add.at(change, starts[repeated] + WINDOW, -1)
        removed = (np.cumsum(change[:-1]) > 0) | (whole & (own.counts >= WINDOW))[own.owner]
        sizes = sum_per_text((~removed).astype(np.int64), own.counts)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        kept = pa.ListArray.from_arrays(offsets, own.distinct.cast(pa.string()).take(pa.array(own.index[~removed])))
        return pa.record_batch({
            "doc": own.rows.column("rest"), "text": own.rows.column("text"),
            "kept": pc.binary_join(kept, " "),
            "n_words": pa.array(own.counts), "n_removed": pa.array(own.counts - sizes)})

    record = "slice bigint, bucket int, hash binary"
    copies = _answered(packed.mapInArrow(each(send_documents), f"{record}, second binary, key binary"), _later, "copies")
    shared = _answered(packed.mapInArrow(each(send_symbols), record), _shared, "shared")
    copies.join(shared, "slice", "full").write.parquet(f"{path}-symbols")
    known = packed.join(spark.read.parquet(f"{path}-symbols"), "slice", "left")
    later = _answered(known.mapInArrow(each(send_windows), f"{record}, second binary, key binary"), _later, "later")
    rest = rows.schema["rest"].dataType.simpleString()
    result = known.join(later, "slice", "left").mapInArrow(
        each(cut), f"doc {rest}, text string, kept string, n_words bigint, n_removed bigint")
    doc = F.struct(*(F.col("text").alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns))
    return result.select(doc.alias("doc"), "kept", "n_words", "n_removed")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier passage of 20 words or more, and a digest of the rest."""
    return without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
