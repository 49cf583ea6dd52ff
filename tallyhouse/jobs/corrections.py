"""Corrections to previously loaded data. Only the affected fact partitions are rewritten."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import is_after_date, is_in_dates
from tallyhouse.jobs.loading import applied_mark, invalidate_checked_dates, log_load
from tallyhouse.jobs.warehouse import (
    read_dimension_tables,
    get_latest_loaded_date,
    read_dimension_versions,
    write_dimensions,
)
from tallyhouse.model import (
    FACTS,
    LATE_ROWS,
    LOAD_LOG,
    SIGHTINGS,
    TEXT_CONFLICTS,
    TYPE_2_DIMENSIONS,
    UNMATCHED_ROWS,
    Dimension,
)
from tallyhouse.operators.cleaning import clean_rows, keep_latest_arrival
from tallyhouse.operators.corrections import (
    find_key_remappings,
    get_loaded_members,
    override_members,
    map_surviving_versions,
    roll_back_versions,
    with_fact_counts,
)
from tallyhouse.operators.dimensions import get_delivered_members, rebuild_versions
from tallyhouse.operators.facts import (
    join_dimension_keys,
    with_destination,
    get_effective_dated_keys,
    count_key_usage,
    repoint_facts,
)
from tallyhouse.operators.snapshots import list_report_dates
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.store import Change, TableStore


def reload_past_dates(store: TableStore, staged: DataFrame) -> list[date]:
    """Reload the facts for every late-arriving or restated date in staging and return those dates.

    Only the latest copy of each file is used. Dimensions are unchanged; rows with no effective
    dimension version go to ``unmatched_rows``.
    """
    past_rows = keep_latest_arrival(_get_past_clean_rows(store, staged), staged)
    keyed_rows = materialise(
        join_dimension_keys(
            past_rows, get_effective_dated_keys(read_dimension_tables(store))
        )
    )
    dates = list_report_dates(keyed_rows)
    with store.change() as change:
        for table in (FACTS, UNMATCHED_ROWS, LATE_ROWS):
            change.drop_dates(table, dates)
        log_load(change, keyed_rows)
        change.append_divided([FACTS, UNMATCHED_ROWS], with_destination(keyed_rows))
    return dates


def merge_late_members(
    store: TableStore, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge late-arriving and restated deliveries into a Type-2 dimension and remap fact keys.

    Returns the versions of the codes present in the facts or deliveries, with an ``is_new`` flag.
    """
    stored_versions = read_dimension_versions(store, [dimension])
    key_usage = count_key_usage(store.read(FACTS), [dimension], "report_date")
    loaded_members = materialise(get_loaded_members(key_usage, stored_versions))
    restated_members = get_delivered_members(
        _get_past_clean_rows(store, staged), [dimension]
    )
    merge = rebuild_versions(
        stored_versions, override_members(loaded_members, restated_members)
    )
    with store.change() as change:
        write_dimensions(change, merge.versions, [dimension])
        remap_fact_keys(
            change, find_key_remappings(loaded_members, merge.timeline), [dimension]
        )
    return merge.timeline


def repair_dimension(store: TableStore, dimension: Dimension) -> DataFrame:
    """Repair a Type-2 dimension corrupted by duplicate or out-of-order loads, keeping all facts.

    Returns each ``old_key`` with its surviving version and its fact count in ``fact_rows``.
    """
    mapping = materialise(
        map_surviving_versions(read_dimension_versions(store, [dimension]))
    )
    merged_keys = mapping.filter("old_key != version_key").selectExpr(
        "dimension", "old_key AS version_key", "version_key AS new_key"
    )
    with store.change() as change:
        write_dimensions(change, mapping.filter("old_key = version_key"), [dimension])
        key_usage = materialise(
            count_key_usage(store.read(FACTS), [dimension], "report_date")
        )
        remap_fact_keys(
            change,
            key_usage.join(merged_keys, ["dimension", "version_key"]),
            [dimension],
        )
    return with_fact_counts(mapping, key_usage, "old_key")


def roll_back_latest(store: TableStore) -> DataFrame:
    """Roll back the latest loaded date in the fact table and both Type-2 dimensions.

    Returns the remaining versions, with ``reopened`` true for those closed by that date's load.
    """
    rollback_dates = store.dates(FACTS)[-1:]
    versions = roll_back_versions(
        read_dimension_versions(store, TYPE_2_DIMENSIONS), get_latest_loaded_date(store)
    )
    with store.change() as change:
        for table in filter(store.has, (FACTS, SIGHTINGS)):
            change.drop_dates(table, rollback_dates)
        invalidate_checked_dates(
            change, after=max(store.dates(FACTS)[:-1], default=None)
        )
        write_dimensions(change, versions, TYPE_2_DIMENSIONS)
        for table in filter(store.has, (LOAD_LOG, TEXT_CONFLICTS)):
            change.replace(
                table, store.read(table).filter(~is_in_dates(rollback_dates))
            )
        for watermark_key in map(applied_mark, TYPE_2_DIMENSIONS):
            if store.mark(watermark_key) in map(date.isoformat, rollback_dates):
                change.set_mark(watermark_key, None)
    return versions


def remap_fact_keys(
    change: Change, remappings: DataFrame, dimensions: Sequence[Dimension]
) -> None:
    """Apply key ``remappings`` to the fact table, rewriting only the affected date partitions."""
    remappings = materialise(remappings)
    if dates := list_report_dates(remappings):
        facts = repoint_facts(change.store.read(FACTS, dates), remappings, dimensions)
        change.drop_dates(FACTS, dates)
        change.append(FACTS, facts)


def _get_past_clean_rows(store: TableStore, staged: DataFrame) -> DataFrame:
    return clean_rows(staged.filter(~is_after_date(get_latest_loaded_date(store))))
