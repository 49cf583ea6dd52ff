"""Streaming ingestion of workbooks, CSV files and staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.staging import (
    get_next_run_id,
    stage_files,
    find_unstaged_files,
    invalidate_staged_files,
)
from tallyhouse.model import (
    FILE_STATE_FIELDS,
    RECORD_FIELDS,
    REJECTED_WORKBOOKS,
    STANDARD_LAYOUT,
    SheetLayout,
    Table,
)
from tallyhouse.operators.intake import convert
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import aggregate_within_files
from tallyhouse.operators.snapshots import list_report_dates
from tallyhouse.sources.exchange import to_csv_path, publish_csv
from tallyhouse.sources.files import list_files, rebalance_files
from tallyhouse.sources.store import Change, TableStore
from tallyhouse.streaming.runner import start_stream

CONVERSION_METRICS = Table(
    "conversion_figures",
    {
        "report_date": "date",
        "workbook_count": "bigint",
        "record_count": "bigint",
        "typed_count": "bigint",
        "typed_total": "bigint",
    },
)
INGESTED_FILES = Table(
    "ingested_files",
    {
        "file_path": "string",
        "accepted_lines": "bigint",
        "rejected_lines": "bigint",
        "accepted_total": "bigint",
        "latest_date": "date",
    },
)
DISTINCT_RECORDS = Table(
    "distinct_records", {"source_file": "string", **RECORD_FIELDS}, by_date=True
)


def ingest_workbooks(
    files: DataFrame,
    store: TableStore,
    output_folder: str,
    layout: SheetLayout = STANDARD_LAYOUT,
    interval: str | None = None,
    landing_folder: str | None = None,
) -> StreamingQuery:
    """Convert a stream of ``file_path, content`` rows to CSV files and track metrics per date.

    Retries are idempotent: an interrupted micro-batch rewrites the same files to the same paths.
    Set ``landing_folder`` to the stream's source folder to also reject empty files.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        batch_df = batch_df.select("file_path", "content")
        if landing_folder:
            empty_files_df = list_files(store.spark, landing_folder).filter(
                "length = 0"
            )
            new_empty_df = empty_files_df.join(
                store.read(REJECTED_WORKBOOKS), "file_path", "left_anti"
            )
            batch_df = batch_df.union(new_empty_df.selectExpr("file_path", "X''"))
        conversion = convert(rebalance_files(batch_df, "file_path"), layout)
        records_df = conversion.records()
        metrics_df = records_df.groupBy("report_date").agg(
            expr("count(DISTINCT file_path) AS workbook_count"),
            expr("count(*) AS record_count"),
            expr("count(registration_totals) AS typed_count"),
            expr("nvl(sum(registration_totals), 0) AS typed_total"),
        )
        sum_exprs = (F.sum(name).alias(name) for name in CONVERSION_METRICS.columns[1:])
        cumulative_df = (
            metrics_df.union(store.read(CONVERSION_METRICS))
            .groupBy("report_date")
            .agg(*sum_exprs)
        )
        change.replace(CONVERSION_METRICS, cumulative_df)
        change.append(REJECTED_WORKBOOKS, conversion.rejected())
        publish_csv(records_df, output_folder, to_csv_path("file_path"))

    return start_stream(files, store, "workbooks", process_batch, interval)


def ingest_csv(
    files: DataFrame, store: TableStore, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Stage files under ``folder`` from a ``file_path`` stream and record per-file metrics.

    The stream carries only paths; file contents are read in chunks, as in the batch job.
    Empty files, which Spark's file source omits, are recorded as well.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        batch_paths_df = batch_df.distinct().withColumn("is_named", lit(True))
        listing_df = list_files(store.spark, folder).join(
            batch_paths_df, "file_path", "left"
        )
        incoming_df = listing_df.filter("is_named OR length = 0").select(
            *FILE_STATE_FIELDS
        )
        pending_files = find_unstaged_files(store, incoming_df).toArrow()
        paths_df = store.spark.createDataFrame(pending_files).select("file_path")
        invalidate_staged_files(change, paths_df)
        accepted_df, rejected_df = stage_files(
            change, folder, pending_files, get_next_run_id(store)
        )
        lines_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        metrics_df = lines_df.groupBy(col("source_file").alias("file_path")).agg(
            expr("count_if(reason IS NULL) AS accepted_lines"),
            expr("count(reason) AS rejected_lines"),
            expr("sum(registration_totals) AS accepted_total"),
            expr("max(report_date) AS latest_date"),
        )
        change.append(
            INGESTED_FILES, paths_df.join(metrics_df, "file_path", "left").fillna(0)
        )

    return start_stream(
        files.select("file_path"), store, "csv_files", process_batch, interval
    )


def drop_resent_records(
    staged: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate staged records across file resends and append them to ``distinct_records``.

    Duplicates can arrive at any time, so streaming state could never be evicted and would grow
    into a second copy of the output. Instead, each micro-batch is deduplicated against the output
    table, filtered to that batch's dates and files.
    """
    columns = DISTINCT_RECORDS.columns
    # Hash the file name to get a null-safe join key.
    file_hash = xxhash64("source_file").alias("file_hash")

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        records_df = batch_df.selectExpr(*columns, "true AS is_new")
        if store.has(DISTINCT_RECORDS):
            existing_df = store.read(
                DISTINCT_RECORDS, [*list_report_dates(batch_df), None]
            )
            hashes_df = batch_df.select(file_hash).distinct()
            existing_df = lookup_join(
                existing_df.select("*", file_hash), hashes_df, "file_hash", "left_semi"
            )
            records_df = records_df.union(
                existing_df.selectExpr(*columns, "false AS is_new")
            )
        deduplicated_df = aggregate_within_files(
            records_df, columns, expr("every(is_new) AS is_new")
        )
        change.append(DISTINCT_RECORDS, deduplicated_df.filter("is_new"))

    return start_stream(staged, store, "resends", process_batch, interval)
