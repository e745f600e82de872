"""Keep the stored tables current as reports arrive, with Structured Streaming.

Reports arrive in one of two forms: as workbooks, whose bytes the stream decodes
itself, or as rows that another process has decoded, with a listing of their files.
Every micro-batch loads the reports it brings into :class:`ReportTables`, which
decide by each report's time and path which row wins, never by arrival order.  So
an older report that lands late loses, one that lands twice changes nothing, and a
batch that is repeated after a crash leaves the same tables.  No watermark is set: a
report is applied however late it lands.  The checkpoint records which files were
processed, so a stopped stream resumes where it left off.

Decoded rows may land in parts, before or after their listing.  Rows and listings
are therefore both streams: whatever lands names its report, and that report is
read again with all rows that have landed by then.  A report thus ends up whole
also when nothing else arrives.  A batch rewrites only the months it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.operators import reports
from deskpulse.operators.joins import bounded_broadcast, keep, persisted_scope
from deskpulse.plans.report_tables import ReportTables
from deskpulse.plans.reports import PreparedReports
from deskpulse.sources.tables import ReportInputs, stream_of
from deskpulse.sources.workbooks import upload_rows

# Most files of a batch whose paths are handed to the Parquet reader as a filter.
PUSHED_PATHS = 500
REPORT_FILES_SCHEMA = "path string, modified timestamp, size_bytes bigint"
UPLOADS_SCHEMA = "path string, modified timestamp, content binary"


def first_paths(paths: DataFrame) -> list[str]:
    """All ``paths`` if they are few enough for a filter, else one more than that."""
    return [r["path"] for r in paths.select("path").limit(PUSHED_PATHS + 1).collect()]


def of_paths(rows: DataFrame, paths: DataFrame, few: list[str]) -> DataFrame:
    """The ``rows`` whose ``path`` is among ``paths``, as a filter for the reader where these are ``few``."""
    if len(few) <= PUSHED_PATHS:
        return rows.where(F.col("path").isin(few))
    return rows.join(bounded_broadcast(paths.select("path")), "path", "left_semi")


def load_listed(tables: ReportTables, listing_dir: str, sheet_rows_path: str,
                org_map_rows: DataFrame) -> Callable[[DataFrame, int], None]:
    """Batch function: load the reports that a batch of ``path`` rows names, with all that has landed of them."""
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with persisted_scope():
            paths = keep(batch.select("path").distinct())
            listed = of_paths(spark.read.schema(REPORT_FILES_SCHEMA).parquet(listing_dir), paths, first_paths(paths))
            files = keep(listed.groupBy("path").agg(F.max(F.struct("modified", "size_bytes")).alias("f"))
                         .select("path", "f.*"))
            few = first_paths(files)
            if not few:
                return
            rows = of_paths(spark.read.parquet(sheet_rows_path), files, few)
            tables.load(PreparedReports(ReportInputs(files, rows, org_map_rows), persist_rows=True, few_reports=True),
                        batch_id)

    return load


def load_uploads(tables: ReportTables, org_map_rows: DataFrame) -> Callable[[DataFrame, int], None]:
    """Batch function: decode the workbooks of a batch and load those that are usable reports."""
    def load(batch: DataFrame, batch_id: int) -> None:
        with persisted_scope():
            tables.load(prepare_uploads(batch, org_map_rows), batch_id)

    return load


def prepare_uploads(uploads: DataFrame, org_map_rows: DataFrame) -> PreparedReports:
    """Decoded reports of ``uploads`` (``path, modified, content``), each with a load status.

    Of several uploads to one path the latest counts; an upload that occurs
    twice counts once.
    """
    # One task per upload: a workbook can't be split, and decoding costs far more than moving it.
    latest = (uploads.groupBy("path").agg(F.max_by(F.struct("modified", "content"), "modified").alias("u"))
              .select("path", "u.*"))
    decoded = keep(upload_rows(latest))
    status = reports.upload_status(latest, decoded)
    listing = latest.select("path", "modified", F.length("content").cast("bigint").alias("size_bytes"))
    rows = decoded.where(F.col("sheet").isNotNull())
    return PreparedReports(ReportInputs(listing, rows, org_map_rows), persist_rows=True, status=status)


def _start(arrivals: DataFrame, load: Callable[[DataFrame, int], None], tables: ReportTables,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", f"{tables.root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_report_stream(spark: SparkSession, listing_dir: str, sheet_rows_path: str, org_map_rows: DataFrame,
                        tables: ReportTables, available_now: bool = True, files_per_batch: int | None = None,
                        processing_time: str | None = None, bytes_per_batch: int | None = None) -> StreamingQuery:
    """Load reports as their listings land in ``listing_dir`` and their decoded rows under ``sheet_rows_path``.

    ``available_now`` processes everything landed so far and stops (a scheduled
    run); otherwise ``processing_time`` sets the trigger interval.  The tables
    must have been started.  A restart with the same tables resumes after the
    last finished batch.  Every batch has a fixed cost and reads its reports whole,
    so where many small files land, ``bytes_per_batch`` suits better than
    ``files_per_batch``.
    """
    landed = (stream_of(spark, path, "path string", files_per_batch, bytes_per_batch) for path in (listing_dir, sheet_rows_path))
    return _start(next(landed).union(next(landed)),
                  load_listed(tables, listing_dir, sheet_rows_path, org_map_rows), tables,
                  available_now, processing_time)


def start_upload_stream(uploads: DataFrame, org_map_rows: DataFrame, tables: ReportTables,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Load workbooks straight from their bytes as they land.

    ``uploads`` is a stream of ``path, modified, content``, such as
    :func:`uploaded_files`.  Triggers and restarts as in :func:`start_report_stream`.
    """
    return _start(uploads.select("path", "modified", "content"), load_uploads(tables, org_map_rows), tables,
                  available_now, processing_time)


def uploaded_files(spark: SparkSession, folder: str, files_per_batch: int = 100) -> DataFrame:
    """The files that land under ``folder``, as a stream for :func:`start_upload_stream`."""
    files = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", files_per_batch).load(folder))
    return files.select("path", F.col("modificationTime").alias("modified"), "content")
