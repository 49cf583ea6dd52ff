"""Maintenance queries that publish or compact a warehouse and return metrics on the result."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.jobs.compaction import compact_files, get_file_stats
from tallyhouse.jobs.loading import load_next_delivery
from tallyhouse.jobs.publishing import (
    CLEAN_VIEW,
    PUBLISHED_TABLES,
    register_published_views,
    publish_warehouse,
)
from tallyhouse.model import DIMENSIONS, FACTS, STAGED
from tallyhouse.plans.workspace import Workspace

_METRICS_SCHEMA = (
    "load_no int, object_name string, row_count bigint, open_rows bigint, highest_key bigint, "
    "total bigint, latest_date date"
)
_FILE_COUNTS_SCHEMA = "report_date date, files_before bigint, files_after bigint"


def warehouse_publish(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Publish the warehouse initially and after each daily load, and return reader-side metrics."""
    workspace = Workspace(spark, data_dir, "warehouse_publish")
    store = workspace.warehouse()
    staged_df = workspace.read(STAGED)
    publish_dir = workspace.folder("published")
    reader_session, metrics = spark.newSession(), []
    for load_no in range(loads + 1):
        if load_no:
            load_next_delivery(store, staged_df)
        publish_warehouse(store, staged_df, publish_dir)
        register_published_views(reader_session, publish_dir)
        view_names = [*(table.name for table in PUBLISHED_TABLES), CLEAN_VIEW]
        metrics_df = reduce(
            DataFrame.union,
            (_compute_metrics(reader_session, name) for name in view_names),
        )
        metrics += [(load_no, *row) for row in metrics_df.collect()]
    return spark.createDataFrame(metrics, _METRICS_SCHEMA)


def fact_compaction(spark: SparkSession, data_dir: str, appends: int = 4) -> DataFrame:
    """Append the facts in several batches, compact them and return row and file counts per date."""
    workspace = Workspace(spark, data_dir, "fact_compaction")
    with workspace.store.change() as transaction:
        for bucket in range(appends):
            transaction.append(
                FACTS,
                workspace.read(FACTS).filter(f"pmod(icd_key, {appends}) = {bucket}"),
            )
    stats_before = get_file_stats(workspace.store, FACTS)
    compact_files(workspace.store, FACTS)
    file_counts = [
        (day, stats_before[day][0], n)
        for day, (n, _) in get_file_stats(workspace.store, FACTS).items()
    ]
    file_counts_df = spark.createDataFrame(file_counts, _FILE_COUNTS_SCHEMA)

    row_counts_df = workspace.store.read(FACTS).groupBy(FACTS.columns).count()
    metrics_df = row_counts_df.groupBy("report_date").agg(
        expr("sum(count) AS fact_rows"),
        expr("count(*) AS distinct_rows"),
        expr("sum(count * cumulative_totals) AS total"),
    )
    return metrics_df.join(file_counts_df, "report_date")


def _compute_metrics(reader_session: SparkSession, name: str) -> DataFrame:
    df = reader_session.table(name)
    dimension = next((dim for dim in DIMENSIONS if dim.table.name == name), None)
    if dimension:
        open_rows_expr = (
            "count_if(end_date IS NULL)" if dimension.keeps_history else "NULL"
        )
        metric_exprs = [open_rows_expr, f"max({dimension.key})", "NULL", "NULL"]
    else:
        measure = "cumulative_totals" if name == FACTS.name else "registration_totals"
        metric_exprs = ["NULL", "NULL", f"sum({measure})", "max(report_date)"]
    return df.selectExpr(f"'{name}'", "count(*)", *metric_exprs)
