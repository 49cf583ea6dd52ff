"""Streaming load of the star schema from staged rows that may arrive out of date order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import is_after_date
from tallyhouse.functions.validity import is_valid_on_report_date
from tallyhouse.jobs.corrections import remap_fact_keys
from tallyhouse.jobs.warehouse import (
    create_warehouse,
    read_dimension_tables,
    get_latest_loaded_date,
    read_dimension_versions,
    write_dimensions,
)
from tallyhouse.model import DIMENSIONS, FACTS, QUARANTINE, SIGHTINGS, TYPE_2_DIMENSIONS
from tallyhouse.operators.cleaning import clean_rows, get_rejected_rows
from tallyhouse.operators.corrections import find_key_remappings
from tallyhouse.operators.dimensions import (
    MEMBER_KEY,
    OBSERVATION_COLUMNS,
    resolve_daily_texts,
    find_conflicting_codes,
    count_member_rows,
    merge_versions,
    rebuild_versions,
)
from tallyhouse.operators.facts import (
    to_facts,
    join_dimension_keys,
    join_dimensions,
    get_timeline_keys,
)
from tallyhouse.operators.snapshots import list_report_dates
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.store import Change, TableStore
from tallyhouse.streaming.runner import start_stream


def maintain_warehouse(
    staged: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Load a stream of staged rows into a warehouse. No other job may load the same warehouse.

    After each batch, the dimensions match a full rebuild from all rows received. A late-arriving
    row may split or shift a version; facts for the affected dates are remapped in the same commit.
    Only such rows trigger a read of older observations, and unchanged dimensions are not rewritten.
    """
    if store.dates(FACTS) and not store.has(SIGHTINGS):
        raise ValueError("this warehouse holds facts that did not come from the stream")
    create_warehouse(store)
    return start_stream(staged, store, "warehouse", _load_batch, interval)


def facts_with_versions(store: TableStore) -> DataFrame:
    """Return the facts with each dimension version identified by its code and start date.

    Surrogate keys are omitted because they depend on arrival order.
    """
    dimension_tables = {
        dimension: table.withColumnRenamed("start_date", f"{dimension.name}_start_date")
        for dimension, table in read_dimension_tables(store).items()
    }
    return join_dimensions(store.read(FACTS), dimension_tables).select(
        "report_date",
        "icd_code",
        "icd_description",
        "icd_start_date",
        "sex",
        "region_code",
        "region_name",
        "region_start_date",
        "cumulative_totals",
    )


def _load_batch(change: Change, batch: DataFrame) -> None:
    store = change.store
    change.append(QUARANTINE, get_rejected_rows(batch).hint("rebalance", "report_date"))
    clean_df = clean_rows(batch)
    member_counts = materialise(count_member_rows(clean_df, DIMENSIONS))
    observations = member_counts.select(*OBSERVATION_COLUMNS)
    new_observations = observations.subtract(
        store.read(SIGHTINGS, list_report_dates(observations))
    )
    change.append(SIGHTINGS, new_observations.hint("rebalance", "report_date"))

    versions = read_dimension_versions(store)
    is_in_order = is_after_date(get_latest_loaded_date(store))
    late_df = observations.filter(~is_in_order)
    conflicting_codes = materialise(find_conflicting_codes(versions, late_df))
    # Late rows for new codes have no history to rebuild, and those matching the history are no-ops.
    updates = observations.filter(is_in_order).unionByName(
        late_df.join(versions, MEMBER_KEY, "left_anti")
    )
    if changed_dims := _collect_dimension_names(conflicting_codes):
        versions = _rebuild_code_histories(
            change, versions, observations, conflicting_codes
        )
        updates = updates.join(conflicting_codes, MEMBER_KEY, "left_anti")
    merged = merge_versions(versions, resolve_daily_texts(updates))
    changed_dims |= _collect_dimension_names(merged.timeline.filter("is_new"))
    write_dimensions(
        change, merged.versions, [dim for dim in DIMENSIONS if dim.name in changed_dims]
    )

    lookup_versions = materialise(
        merged.versions.join(observations, MEMBER_KEY, "left_semi")
    )
    change.append(
        FACTS,
        to_facts(
            join_dimension_keys(
                clean_df, get_timeline_keys(lookup_versions), counts=member_counts
            )
        ),
    )


def _rebuild_code_histories(
    change: Change, versions: DataFrame, batch_observations: DataFrame, codes: DataFrame
) -> DataFrame:
    """Rebuild the given codes' histories from all observations and remap their stored fact keys."""
    history = change.store.read(SIGHTINGS).join(codes, MEMBER_KEY, "left_semi")
    observations = history.unionByName(
        batch_observations.join(codes, MEMBER_KEY, "left_semi")
    )
    rebuilt = rebuild_versions(versions, resolve_daily_texts(observations))
    old_keys = (
        history.drop("member_text")
        .distinct()
        .join(versions, MEMBER_KEY)
        .filter(is_valid_on_report_date())
    )
    remap_fact_keys(
        change, find_key_remappings(old_keys, rebuilt.timeline), TYPE_2_DIMENSIONS
    )
    return materialise(rebuilt.versions)


def _collect_dimension_names(members: DataFrame) -> set[str]:
    return {row.dimension for row in members.select("dimension").distinct().collect()}
