"""Compaction of the small files created by repeated appends to a table."""

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, expr, lit, pmod, regexp_extract

from tallyhouse.model import Table
from tallyhouse.sources.store import TableStore

TARGET_FILE_BYTES = 128 * 2**20


def compact_files(
    store: TableStore, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> set[date | None]:
    """Compact partitions whose files average at most half the target size and return their dates.

    Rows are unchanged and a rerun rewrites nothing. An unpartitioned table is treated as a single
    partition keyed by None. Replaced files are deleted if this run wrote them; ``unused_folders``
    lists the rest.
    """
    compacted_dates = set()
    # Compacted data compresses better, so a partition may need another pass.
    while target_counts := _get_target_file_counts(store, table, target_bytes):
        repartitioned = _repartition_by_file(
            store.read(table, target_counts), table, target_counts
        )
        with store.change() as change:
            if table.by_date:
                change.replace_dates(table, repartitioned)
            else:
                change.replace(table, repartitioned)
        compacted_dates |= target_counts.keys()
    store.remove_own_leftovers(table)
    return compacted_dates


def get_file_stats(
    store: TableStore, table: Table
) -> dict[date | None, tuple[int, int]]:
    """Return the data file count and total bytes per report date, without opening the files."""
    files = store.spark.read.load(
        store.folders(table), "binaryFile", recursiveFileLookup=True
    )
    report_date = regexp_extract("path", r"/report_date=([^/]+)/[^/]+\z", 1).try_cast(
        "date"
    )
    stats = files.groupBy(report_date).agg(F.count("*"), F.sum("length"))
    return {report_date: (count, size) for report_date, count, size in stats.collect()}


def _get_target_file_counts(
    store: TableStore, table: Table, target_bytes: int
) -> dict[date | None, int]:
    return {
        report_date: math.ceil(total_bytes / target_bytes)
        for report_date, (file_count, total_bytes) in get_file_stats(
            store, table
        ).items()
        if file_count > 1 and 2 * total_bytes <= file_count * target_bytes
    }


def _repartition_by_file(
    df: DataFrame, table: Table, target_counts: dict[date | None, int]
) -> DataFrame:
    """Create one Spark partition per output file, hashing each date's rows across its files."""
    date_key = expr("nvl(string(report_date), '')") if table.by_date else lit("")
    date_idx = (
        array_position(lit([str(day or "") for day in target_counts]), date_key) - 1
    )
    counts = list(target_counts.values())
    offset = lit(list(accumulate(counts, initial=0)))[date_idx]
    count = lit(counts)[date_idx]
    return df.repartitionById(sum(counts), offset + pmod(F.hash(*df.columns), count))
