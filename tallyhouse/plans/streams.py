"""Queries that run a streaming job over an entire table and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import CSV_FILES, STAGED, WORKBOOK_FILES
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.files import escape_path, unescape_path
from tallyhouse.streaming import ingest, monitors
from tallyhouse.streaming.warehouse import facts_with_versions, maintain_warehouse


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workbook once on arrival and return conversion metrics per report date."""
    workspace = Workspace(spark, data_dir, "stream_workbook_ingest")
    files_df = workspace.stream(WORKBOOK_FILES).withColumn(
        "file_path", escape_path("file_path")
    )
    ingest.ingest_workbooks(
        files_df, workspace.store, workspace.folder("exchange")
    ).awaitTermination()
    return workspace.store.read(ingest.CONVERSION_METRICS)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each CSV file once on arrival and return its accepted and rejected line counts."""
    workspace = Workspace(spark, data_dir, "stream_csv_ingest")
    paths_df = workspace.stream(CSV_FILES).select(
        escape_path("file_path").alias("file_path")
    )
    ingest.ingest_csv(
        paths_df, workspace.store, workspace.unpack(CSV_FILES, "exchange")
    ).awaitTermination()
    metrics_df = workspace.store.read(ingest.INGESTED_FILES)
    return metrics_df.withColumn("file_path", unescape_path("file_path"))


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent records in the staging stream and return the distinct records."""
    workspace = Workspace(spark, data_dir, "stream_resend_dedup")
    ingest.drop_resent_records(
        workspace.stream(STAGED), workspace.store
    ).awaitTermination()
    return workspace.store.read(ingest.DISTINCT_RECORDS)


def stream_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously update each region's total for its latest date and return the final totals."""
    workspace = Workspace(spark, data_dir, "stream_region_totals")
    monitors.track_region_totals(
        workspace.stream(STAGED), workspace.store
    ).awaitTermination()
    return workspace.store.read(monitors.LIVE_REGION_TOTALS)


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming, incomplete and late rows in hourly windows and return all windows."""
    workspace = Workspace(spark, data_dir, "stream_arrival_windows")
    monitors.track_arrivals(
        workspace.stream(STAGED), workspace.store
    ).awaitTermination()
    return workspace.store.read(monitors.HOURLY_ARRIVALS)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staging into an empty warehouse and return the facts with their dimension versions."""
    workspace = Workspace(spark, data_dir, "stream_warehouse_load")
    maintain_warehouse(workspace.stream(STAGED), workspace.store).awaitTermination()
    return facts_with_versions(workspace.store)
