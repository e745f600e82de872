"""Concatenate and cut: pack the token ids of all documents into sequences of one length.

The documents of all partitions form one long stream.  A first pass writes the
ids and each partition's total; prefix sums of the totals give every document
its global offset.  A second pass cuts the stream into fixed windows and
reports each piece of a document between two boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.pieces import gather_ranges, slices
from deskpulse.llm.token_shards import checksums, part_starts, with_end
from deskpulse.llm.tokenizers_io import broadcast_file, json_coder, tokenizer_path
from deskpulse.session import new_run_dir, ship_packages
from deskpulse.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_IDS = 2048

PIECES = ("key bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def write_token_stream(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write each document's ids, in place, to the new folder ``path``.

    One row per document: ``key``, ``part`` (its partition), ``part_start`` (ids
    of that partition before it), ``n_ids`` and ``ids`` (little-endian unsigned
    32-bit).  A null text has the end id alone.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    model = broadcast_file(spark, tokenizer or tokenizer_path(TOKENIZER_FILE))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, texts in slices(batch):
                # This vocabulary drops white space, so pieces can be coded without it.
                ids, sizes = with_end(*json_coder(model.value, False).encode(texts), end_id)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                data = pa.py_buffer(ids.astype("<u4"))
                yield pa.record_batch({
                    "key": rows.column("key"),
                    "part": pa.array(np.full(len(sizes), part, np.int32)),
                    "part_start": pa.array(before + ends[:-1]),
                    "n_ids": pa.array(sizes),
                    "ids": pa.Array.from_buffers(pa.binary(), len(sizes),
                                                 [None, pa.py_buffer((4 * ends).astype(np.int32)), data])})
                before += int(ends[-1])

    (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
     .mapInArrow(write, "key bigint, part int, part_start bigint, n_ids bigint, ids binary")
     .write.parquet(path))
    return spark.read.parquet(path)


def cut_sequences(stream: DataFrame, length: int = SEQUENCE_IDS, key: str = "doc_id") -> DataFrame:
    """Cut a written token stream into sequences of ``length`` ids; only the last one is shorter.

    One row per piece of a document within one sequence: ``key``, ``start`` (its
    document's ids before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Nothing is shuffled: a
    long document or a hot key only makes more rows.
    """
    ship_packages(stream.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_ids").to_numpy()
            begins = batch.column("begin").to_numpy()
            pieces = (begins + sizes - 1) // length - begins // length + 1
            owner = np.repeat(np.arange(len(sizes)), pieces)
            sequence = gather_ranges(begins // length, pieces)
            low = np.maximum(begins[owner], sequence * length)
            high = np.minimum((begins + sizes)[owner], (sequence + 1) * length)
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4")
            yield pa.record_batch({
                "key": pc.take(batch.column("key"), pa.array(owner)),
                "start": pa.array(low - begins[owner]),
                "length": pa.array(high - low),
                "ids_crc32": pa.array(checksums(ids, high - low), pa.int64()),
                "doc_tokens": pa.array(sizes[owner]),
                "sequence_id": pa.array(sequence),
                "offset": pa.array(low - sequence * length)})

    # One row per written partition, a number that the cluster's partition count bounds.
    starts = part_starts(stream, "n_ids")
    return (stream.join(F.broadcast(starts), "part")
            .select("key", "n_ids", (F.col("before") + F.col("part_start")).alias("begin"), "ids")
            .mapInArrow(cut, PIECES).withColumnRenamed("key", key))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack all ``docs``; a null text, null key or repeated row is packed like any other."""
    return cut_sequences(write_token_stream(docs, new_run_dir(docs.sparkSession, "token_stream")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into sequences of 2,048 ids."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
