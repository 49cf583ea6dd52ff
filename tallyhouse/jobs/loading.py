"""Load staged rows into the star schema.

*Pending* rows are the clean rows dated after the latest loaded date. Each job commits all of its
tables atomically, so it can simply be rerun after a failure.

Staging is scanned once per purpose: one aggregation produces the dimension members, their hot keys
and the load log, and one write produces the facts. The daily and catch-up runs also detect dates
that changed since they were last checked, and record invalid and late rows for those dates only.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from tallyhouse.functions.dates import is_after_date, is_in_dates
from tallyhouse.jobs.warehouse import (
    read_dimension_tables,
    get_latest_loaded_date,
    read_dimension_versions,
    write_dimensions,
)
from tallyhouse.model import (
    DIMENSIONS,
    FACTS,
    LATE_ROWS,
    LOAD_LOG,
    QUARANTINE,
    TEXT_CONFLICTS,
    TYPE_2_DIMENSIONS,
    UNMATCHED_ROWS,
    Dimension,
)
from tallyhouse.operators.cleaning import classify_rows, clean_rows, get_rejected_rows
from tallyhouse.operators.dimensions import (
    VERSION_COLUMNS,
    resolve_daily_texts,
    get_delivered_members,
    insert_members,
    count_member_rows,
    merge_versions,
)
from tallyhouse.operators.facts import (
    DimensionTables,
    to_facts,
    join_dimension_keys,
    with_destination,
    get_current_keys,
    get_effective_dated_keys,
    get_timeline_keys,
)
from tallyhouse.operators.joins import is_surely_small, lookup_join
from tallyhouse.operators.snapshots import compute_delivery_signatures, get_latest_date
from tallyhouse.sources.scratch import ScratchSpace, materialise, scratch_space
from tallyhouse.sources.store import Change, TableStore

# Stores each date's signature from ``compute_delivery_signatures`` as of its last check.
_STAGING_CHECKPOINT_KEY = "staging checked"

Signatures = Mapping[date | None, str]


def load_next_delivery(
    store: TableStore,
    staged: DataFrame,
    report_date: date | None = None,
    ignore_case: bool = False,
) -> date | None:
    """Run the daily load for one date, by default the earliest pending, and return that date.

    Returns None and leaves the star schema unchanged if there is no such date or it is already
    loaded. Invalid rows go to ``quarantine``: those of the loaded date, those with a null date, and
    those of any date skipped because it has no valid rows.
    """
    latest_date = get_latest_loaded_date(store)
    if report_date in store.dates(FACTS):
        return None
    if report_date and latest_date and report_date < latest_date:
        raise ValueError(
            f"{report_date} is late, as {latest_date} is loaded; use reload_past_dates"
        )
    date_filter = (
        is_in_dates([report_date]) if report_date else is_after_date(latest_date)
    )
    for batch in _batch_unchecked_dates(
        store, staged.filter(date_filter | is_in_dates([None])), size=1
    ):
        _process_dates(store, staged, batch, ignore_case)
        if get_latest_loaded_date(store) != latest_date:
            return get_latest_loaded_date(store)
    return None


def catch_up(
    store: TableStore,
    staged: DataFrame,
    dates_per_commit: int | None = None,
    ignore_case: bool = False,
) -> list[date]:
    """Load all pending dates, as if loading them sequentially, and return the loaded dates.

    By default all dates are loaded in one pass and one commit. A smaller ``dates_per_commit``
    limits the work lost on failure and produces the same surrogate keys. Invalid rows go to
    ``quarantine`` and late-arriving rows to ``late_rows``. Nothing is written without new data.
    """
    loaded_dates = store.dates(FACTS)
    for batch in _batch_unchecked_dates(store, staged, dates_per_commit):
        _process_dates(store, staged, batch, ignore_case)
    return store.dates(FACTS)[len(loaded_dates) :]


def load_dimension(
    store: TableStore,
    staged: DataFrame,
    dimension: Dimension,
    ignore_case: bool = False,
) -> None:
    """Apply the pending dates to a single dimension. Run ``load_facts`` afterwards.

    A Type-2 load resumes from its watermark, the last date it applied, because replaying earlier
    dates would invert validity intervals.
    """
    pending_df = staged.filter(is_after_date(get_latest_loaded_date(store)))
    if watermark := _get_dimension_watermark(store, dimension):
        pending_df = pending_df.filter(
            is_in_dates([watermark]) | is_after_date(watermark)
        )
    existing_versions = read_dimension_versions(store, [dimension])
    members = get_delivered_members(clean_rows(pending_df), [dimension])
    with store.change() as change:
        if not dimension.keeps_history:
            write_dimensions(
                change,
                insert_members(existing_versions, members, ignore_case),
                [dimension],
            )
            return
        texts = materialise(resolve_daily_texts(members, ignore_case))
        _record_text_conflicts(change, texts)
        write_dimensions(
            change,
            merge_versions(existing_versions, texts, ignore_case).versions,
            [dimension],
        )
        if new_watermark := get_latest_date(texts):
            change.set_mark(applied_mark(dimension), new_watermark.isoformat())


def load_facts(
    store: TableStore, staged: DataFrame, ignore_case: bool = False
) -> list[date]:
    """Append the pending rows using the current dimension keys, and return the appended dates.

    Dimensions are not modified. Rows with no matching dimension member go to ``unmatched_rows``.
    """
    loaded_dates = store.dates(FACTS)
    pending_df = staged.filter(is_after_date(get_latest_loaded_date(store)))
    with store.change() as change:
        retry_dates = [
            day
            for day in store.dates(UNMATCHED_ROWS)
            if not loaded_dates or day > loaded_dates[-1]
        ]
        change.drop_dates(UNMATCHED_ROWS, retry_dates)
        _append_facts(
            change,
            pending_df,
            get_current_keys(read_dimension_tables(store)),
            ignore_case,
        )
    return store.dates(FACTS)[len(loaded_dates) :]


def load_fact_history(store: TableStore, staged: DataFrame) -> None:
    """Rebuild the fact table for all dates, using the dimension versions effective on each date."""
    with store.change() as change:
        for table in (FACTS, UNMATCHED_ROWS, LOAD_LOG, LATE_ROWS):
            change.clear(table)
        invalidate_checked_dates(change)
        _append_facts(
            change, staged, get_effective_dated_keys(read_dimension_tables(store))
        )


def rebuild_dimensions(store: TableStore, staged: DataFrame) -> None:
    """Rebuild both Type-2 dimensions from all staged dates. The store must contain no facts."""
    if store.dates(FACTS):
        raise ValueError(
            "new keys would orphan the stored facts; use rebuild_warehouse"
        )
    texts = resolve_daily_texts(
        get_delivered_members(clean_rows(staged), TYPE_2_DIMENSIONS)
    )
    merged = merge_versions(
        read_dimension_versions(store, TYPE_2_DIMENSIONS).limit(0), texts
    )
    with store.change() as change:
        write_dimensions(change, merged.versions, TYPE_2_DIMENSIONS)


def rebuild_warehouse(store: TableStore, staged: DataFrame) -> None:
    """Rebuild dimensions and facts from all staged dates. The rebuild is idempotent."""
    with scratch_space(store.spark, "load") as scratch, store.change() as change:
        change.replace(
            QUARANTINE, get_rejected_rows(staged).hint("rebalance", "report_date")
        )
        for table in (FACTS, LOAD_LOG, LATE_ROWS, TEXT_CONFLICTS):
            change.clear(table)
        invalidate_checked_dates(change)
        for dimension in DIMENSIONS:
            change.clear(dimension.table)
            change.set_mark(applied_mark(dimension), None)
        _load_dimensions_and_facts(
            change, scratch, staged, ignore_case=False, anew=True
        )


def log_load(change: Change, df: DataFrame) -> None:
    """Append each date and its latest arrival time to ``load_log``, given rows or their members."""
    by_date = df.filter("report_date IS NOT NULL").groupBy("report_date")
    change.append(LOAD_LOG, by_date.agg(expr("max(arrived_at) AS last_arrival")))


def invalidate_checked_dates(change: Change, after: date | None = None) -> None:
    """Force the next load to recheck dates later than ``after``, or all dates by default."""
    checkpoint = change.store.mark(_STAGING_CHECKPOINT_KEY) or {}
    retained = {
        day: signature
        for day, signature in checkpoint.items()
        if after and day <= str(after)
    }
    change.set_mark(_STAGING_CHECKPOINT_KEY, retained)


def applied_mark(dimension: Dimension) -> str:
    """Return the key under which ``load_dimension`` stores the dimension's watermark."""
    return f"{dimension.table.name} applied through"


def _get_dimension_watermark(store: TableStore, dimension: Dimension) -> date | None:
    watermark = store.mark(applied_mark(dimension))
    return date.fromisoformat(watermark) if watermark else None


def _get_pending_dates(store: TableStore, signatures: Signatures) -> list[date]:
    latest_date = get_latest_loaded_date(store)
    return sorted(
        day for day in signatures if day and (not latest_date or day > latest_date)
    )


def _batch_unchecked_dates(
    store: TableStore, staged: DataFrame, size: int | None
) -> list[Signatures]:
    """Batch new or changed dates, ``size`` pending dates at a time. The rest join the first batch."""
    checkpoint = store.mark(_STAGING_CHECKPOINT_KEY) or {}
    signatures = compute_delivery_signatures(staged).items()
    changed = {
        day: signature
        for day, signature in signatures
        if checkpoint.get(str(day)) != signature
    }
    pending = _get_pending_dates(store, changed)
    size = size or len(pending) or 1
    later_dates = [
        pending[start : start + size] for start in range(size, len(pending), size)
    ]
    later_batches = [{day: changed.pop(day) for day in dates} for dates in later_dates]
    return [changed, *later_batches] if changed else []


def _process_dates(
    store: TableStore, staged: DataFrame, signatures: Signatures, ignore_case: bool
) -> None:
    """Load a batch's pending dates and validate the rows of all its dates in a single commit."""
    with scratch_space(store.spark, "load") as scratch, store.change() as change:
        if pending := _get_pending_dates(store, signatures):
            for dimension in TYPE_2_DIMENSIONS:
                if (_get_dimension_watermark(store, dimension) or date.min) > pending[
                    0
                ]:
                    name = dimension.table.name
                    raise ValueError(
                        f"{name} is ahead of the facts; run load_facts first"
                    )
            _load_dimensions_and_facts(
                change, scratch, staged.filter(is_in_dates(pending)), ignore_case
            )
        _write_quarantine_and_late_rows(change, staged, signatures)
        checked = {str(day): signature for day, signature in signatures.items()}
        change.set_mark(
            _STAGING_CHECKPOINT_KEY,
            (store.mark(_STAGING_CHECKPOINT_KEY) or {}) | checked,
        )


def _load_dimensions_and_facts(
    change: Change,
    scratch: ScratchSpace,
    staged: DataFrame,
    ignore_case: bool,
    anew: bool = False,
) -> None:
    existing_versions = read_dimension_versions(change.store)
    clean_df = clean_rows(staged)
    members = materialise(count_member_rows(clean_df, DIMENSIONS))
    if members.isEmpty():
        return
    log_load(change, members)
    texts = resolve_daily_texts(members, ignore_case)
    _record_text_conflicts(change, texts, anew)
    merged = merge_versions(
        existing_versions.limit(0) if anew else existing_versions, texts, ignore_case
    )
    write_dimensions(change, merged.versions)
    # Materialise as a table so its size is known and not measured for each of the three lookups.
    keys = get_timeline_keys(scratch.table(merged.timeline.select(*VERSION_COLUMNS)))
    change.append(
        FACTS, to_facts(join_dimension_keys(clean_df, keys, ignore_case, members))
    )


def _append_facts(
    change: Change, staged: DataFrame, keys: DimensionTables, ignore_case: bool = False
) -> None:
    clean_df = clean_rows(staged)
    # Hot keys only matter for a dimension that may be too large to broadcast.
    can_broadcast = all(map(is_surely_small, keys.values()))
    members = (
        None if can_broadcast else materialise(count_member_rows(clean_df, DIMENSIONS))
    )
    log_load(change, clean_df if can_broadcast else members)
    keyed_df = join_dimension_keys(clean_df, keys, ignore_case, members)
    change.append_divided([FACTS, UNMATCHED_ROWS], with_destination(keyed_df))


def _record_text_conflicts(
    change: Change, texts: DataFrame, anew: bool = False
) -> None:
    """Append each code and date that has more than one text to ``text_conflicts``."""
    conflicts = texts.filter("text_count > 1").withColumnRenamed(
        "member_text", "kept_text"
    )
    if not anew:
        existing_conflicts = change.store.read(TEXT_CONFLICTS)
        conflicts = conflicts.join(
            existing_conflicts, TEXT_CONFLICTS.columns, "left_anti"
        )
    change.append(TEXT_CONFLICTS, conflicts)


def _write_quarantine_and_late_rows(
    change: Change, staged: DataFrame, dates: Signatures
) -> None:
    """Overwrite these date partitions of ``quarantine`` and ``late_rows`` from a single scan."""
    log_by_date = change.store.read(LOAD_LOG).groupBy("report_date")
    last_arrivals = log_by_date.agg(expr("max(last_arrival) AS last_arrival"))
    df = classify_rows(staged.filter(is_in_dates(dates)))
    is_past = ~is_after_date(get_latest_loaded_date(change.store))
    is_late = is_past & expr("last_arrival IS NULL OR arrived_at > last_arrival")
    excluded_df = lookup_join(df, last_arrivals, "report_date", "left").filter(
        isnotnull("reason") | is_late
    )
    destination = (
        f"nvl2(reason, '{QUARANTINE.name}', '{LATE_ROWS.name}') AS destination"
    )
    for table in (QUARANTINE, LATE_ROWS):
        change.drop_dates(table, dates)
    change.append_divided(
        [QUARANTINE, LATE_ROWS],
        excluded_df.selectExpr("*", destination).hint("rebalance", "report_date"),
    )
