"""Write the token ids of all documents as wavelet-matrix shards, and read them back."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.pieces import slices
from deskpulse.llm.tokenizers_io import broadcast_file, json_coder, tokenizer_path
from deskpulse.llm.wavelet import NULL_KEY, Shard, build_shard
from deskpulse.session import new_run_dir, ship_packages
from deskpulse.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# A shard is closed at the first document end after so many ids.
SHARD_IDS = 1_000_000


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every group of ``ids``."""
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


def checksums(ids: np.ndarray, sizes: np.ndarray) -> list[int]:
    """crc32 of each group of ids as little-endian unsigned 32-bit integers."""
    data = memoryview(ids.astype("<u4").tobytes())
    ends = (np.cumsum(sizes) * 4).tolist()
    return [zlib.crc32(data[a:b]) for a, b in zip([0, *ends], ends, strict=False)]


def part_starts(written: DataFrame, size: str) -> DataFrame:
    """``part`` and ``before``: the summed ``size`` of all earlier parts, one row per written part."""
    totals = sorted(written.groupBy("part").agg(F.sum(size).alias("n")).collect())
    ends = np.cumsum([0] + [r.n for r in totals]).tolist()
    rows = [(r.part, end) for r, end in zip(totals, ends, strict=False)]
    return written.sparkSession.createDataFrame(rows, "part int, before bigint")


def write_shards(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                 key: str = "doc_id", text: str = "text", shard_ids: int = SHARD_IDS) -> DataFrame:
    """Write the ids of all texts in ascending ``key`` order to the new folder ``path``.

    Rows are range-partitioned and sorted by key, so no task holds more than its
    range.  One row per shard: ``part`` and ``part_start`` (its range and the ids
    of that range before it), ``n_ids``, and the shard file in ``content``.  A
    null text has the end id alone.  Null keys come first; rows with an equal
    key stay apart, in the order of their texts.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    model = broadcast_file(spark, tokenizer or tokenizer_path(TOKENIZER_FILE))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before, held = TaskContext.get().partitionId(), 0, []

        def shard() -> pa.RecordBatch:
            ids, keys, sizes = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "part_start": pa.array([before]),
                "n_ids": pa.array([len(ids)]), "content": pa.array([build_shard(ids, keys, sizes)])})

        for batch in batches:
            for rows, texts in slices(batch):
                ids, sizes = with_end(*json_coder(model.value, True).encode(texts), end_id)
                keys = rows.column("key").fill_null(NULL_KEY).to_numpy(zero_copy_only=False)
                first = done = 0
                while first < len(sizes):
                    room = shard_ids - sum(len(x[0]) for x in held)
                    last = min(len(sizes), first + 1 + int(np.searchsorted(np.cumsum(sizes[first:]), room)))
                    taken = int(sizes[first:last].sum())
                    held.append((ids[done:done + taken], keys[first:last], sizes[first:last]))
                    first, done = last, done + taken
                    if sum(len(x[0]) for x in held) >= shard_ids:
                        yield shard()
                        before += sum(len(x[0]) for x in held)
                        held = []
        if held:
            yield shard()

    (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(write, "part int, part_start bigint, n_ids bigint, content binary")
     .write.parquet(path))
    return spark.read.parquet(path)


def read_shards(shards: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document of the shards: ``key``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, in all shards.
    """
    ship_packages(shards.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column("start").to_pylist(), batch.column("content"), strict=True):
                shard = Shard(content.as_py())
                keys = pa.array(shard.keys)
                yield pa.record_batch({
                    "key": pc.if_else(pc.equal(keys, NULL_KEY), None, keys),
                    "start": pa.array(start + np.cumsum(shard.sizes) - shard.sizes),
                    "n_tokens": pa.array(shard.sizes),
                    "ids_crc32": pa.array(checksums(shard.ids(), shard.sizes), pa.int64())})

    # One row per written range, a number that the cluster's partition count bounds.
    starts = part_starts(shards, "n_ids")
    return (shards.join(F.broadcast(starts), "part")
            .select((F.col("before") + F.col("part_start")).alias("start"), "content")
            .mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
            .withColumnRenamed("key", key))


def document_token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids as shards, and report from the files where each document lies."""
    shards = write_shards(read_table(spark, sf_dir, "documents"), new_run_dir(spark, "token_shards"))
    return read_shards(shards)
