"""Command-line interface with one subcommand per job."""

import argparse
import itertools
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import model
from tallyhouse.jobs import (
    conversion,
    corrections,
    end_to_end,
    exports,
    loading,
    staging,
)
from tallyhouse.jobs.compaction import TARGET_FILE_BYTES, compact_files
from tallyhouse.jobs.publishing import publish_warehouse
from tallyhouse.jobs.warehouse import (
    create_views,
    create_warehouse,
    read_latest_star,
    read_star,
)
from tallyhouse.model import (
    DIMENSIONS,
    STAGED,
    STANDARD_LAYOUT,
    STAR_TABLES,
    SheetLayout,
    Table,
)
from tallyhouse.operators import reports
from tallyhouse.plans.catalogue import QUERIES
from tallyhouse.session import build_session
from tallyhouse.sources.files import watch_files
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming import ingest
from tallyhouse.streaming.warehouse import maintain_warehouse

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}
_HISTORIES = [dimension.name for dimension in DIMENSIONS if dimension.keeps_history]
_DECLARED_OBJECTS = [*vars(model).values(), *vars(ingest).values()]
_TABLES = {table.name: table for table in _DECLARED_OBJECTS if isinstance(table, Table)}

_OPTIONS = {
    "warehouse": {"required": True, "help": "folder of the warehouse's tables"},
    "landing": {"required": True, "help": "folder in which workbooks land"},
    "exchange": {"required": True, "help": "folder of CSV files"},
    "output": {"required": True, "help": "folder to write to"},
    "staging": {
        "help": "staged rows, as Parquet or a table store; by default the warehouse's"
    },
    "source": {"required": True, "help": "growing Parquet folder of staged rows"},
    "sheet": {
        "default": STANDARD_LAYOUT.sheet_name,
        "help": "the sheet that holds the matrix",
    },
    "files": {
        "default": "*",
        "help": "only workbooks named like this, e.g. '*_2024-04-01.xlsx'",
    },
    "report_date": {
        "type": date.fromisoformat,
        "help": "by default the earliest pending date",
    },
    "dates_per_commit": {"type": int, "help": "by default all pending dates at once"},
    "dimension": {"required": True, "choices": list(_DIMENSIONS)},
    "history": {"required": True, "choices": _HISTORIES, "help": "a Type-2 dimension"},
    "ignore_case": {
        "action": "store_true",
        "help": "overlook case and trailing spaces",
    },
    "region": {"default": reports.LONDON},
    "by_code": {"action": "store_true", "help": "the region is given by its code"},
    "sexes": {
        "nargs": "+",
        "default": [],
        "help": "by default all values, persons included",
    },
    "sex": {"default": reports.FEMALE},
    "count": {"type": int, "default": 3, "help": "number of sites"},
    "regions": {"nargs": 2, "default": [reports.NORTH_EAST, reports.SOUTH_WEST]},
    "interval": {"help": "such as '1 minute'; by default take what is there and stop"},
    "files_per_batch": {"type": int},
    "name": {"required": True, "choices": sorted(QUERIES), "metavar": "NAME"},
    "statement": {"required": True, "help": "a SELECT statement"},
    "data": {"required": True, "help": "folder with one TABLE.parquet per input table"},
    "save": {"help": "write the result here as Parquet instead of printing it"},
    "limit": {
        "type": int,
        "help": "print no more rows of a result than this; by default all",
    },
    "table": {
        "default": model.FACTS.name,
        "choices": sorted(_TABLES),
        "metavar": "TABLE",
    },
    "target_mb": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "size of a file",
    },
    **{
        table.name: {"help": f"Parquet that {table.name} starts from"}
        for table in STAR_TABLES
    },
}
_STAR_OPTIONS = [table.name for table in STAR_TABLES]
_RESULT_OPTIONS = ["save", "limit"]

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | list[DataFrame] | str | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@_register_command("warehouse", *_STAR_OPTIONS)
def create(spark: SparkSession, args: Arguments) -> None:
    """Create the star schema, empty or starting from existing Parquet tables."""
    _open_warehouse(spark, args)


@_register_command("landing", "exchange", "sheet", "files")
def convert(spark: SparkSession, args: Arguments) -> None:
    """Publish one CSV file per landed workbook."""
    layout = SheetLayout(args.sheet)
    conversion.convert_workbooks(
        spark, args.landing, args.exchange, layout, pattern=args.files
    )


@_register_command("exchange", "warehouse")
def stage(spark: SparkSession, args: Arguments) -> str:
    """Read the new and changed CSV files into the staging table."""
    return f"parsed {staging.stage_exchange_folder(_open_warehouse(spark, args), args.exchange)} files"


@_register_command("warehouse", "staging", "report_date", "ignore_case", *_STAR_OPTIONS)
def daily_load(spark: SparkSession, args: Arguments) -> str:
    """Load one report date into the dimension and fact tables."""
    store, staged = _open_warehouse_and_staging(spark, args)
    loaded_date = loading.load_next_delivery(
        store, staged, args.report_date, args.ignore_case
    )
    return _format_loaded_dates([loaded_date] if loaded_date else [])


@_register_command("warehouse", "staging", "dates_per_commit", "ignore_case")
def catch_up(spark: SparkSession, args: Arguments) -> str:
    """Load all pending dates in order."""
    store, staged = _open_warehouse_and_staging(spark, args)
    return _format_loaded_dates(
        loading.catch_up(store, staged, args.dates_per_commit, args.ignore_case)
    )


@_register_command("warehouse", "staging", "dimension", "ignore_case")
def load_dimension(spark: SparkSession, args: Arguments) -> None:
    """Apply the pending dates to one dimension."""
    dimension = _DIMENSIONS[args.dimension]
    loading.load_dimension(
        *_open_warehouse_and_staging(spark, args), dimension, args.ignore_case
    )


@_register_command("warehouse", "staging", "ignore_case")
def load_facts(spark: SparkSession, args: Arguments) -> str:
    """Append pending rows to the fact table using the current dimension keys."""
    return _format_loaded_dates(
        loading.load_facts(*_open_warehouse_and_staging(spark, args), args.ignore_case)
    )


@_register_command("warehouse", "staging")
def reload_past(spark: SparkSession, args: Arguments) -> str:
    """Reload the facts for late-arriving and restated dates."""
    return _format_loaded_dates(
        corrections.reload_past_dates(*_open_warehouse_and_staging(spark, args))
    )


@_register_command("warehouse", "staging", "history")
def merge_late(spark: SparkSession, args: Arguments) -> None:
    """Merge late-arriving deliveries into a Type-2 dimension."""
    corrections.merge_late_members(
        *_open_warehouse_and_staging(spark, args), _DIMENSIONS[args.history]
    )


@_register_command("warehouse", "history")
def repair(spark: SparkSession, args: Arguments) -> None:
    """Repair a corrupted Type-2 dimension and remap its keys in the fact table."""
    corrections.repair_dimension(
        _open_warehouse(spark, args), _DIMENSIONS[args.history]
    )


@_register_command("warehouse")
def roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back the latest loaded date."""
    corrections.roll_back_latest(_open_warehouse(spark, args))


@_register_command("exchange", "warehouse")
def build_from_csv(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the warehouse from all CSV files."""
    end_to_end.build_from_csv(_open_warehouse(spark, args), args.exchange)


@_register_command("landing", "exchange", "warehouse", "sheet", *_RESULT_OPTIONS)
def build_from_workbooks(
    spark: SparkSession, args: Arguments
) -> DataFrame | list[DataFrame]:
    """Rebuild the warehouse from all workbooks and run the three standard reports."""
    store = _open_warehouse(spark, args)
    layout = SheetLayout(args.sheet)
    combined_reports = end_to_end.build_from_workbooks(
        store, args.landing, args.exchange, layout
    )
    if args.save:
        return combined_reports
    star = read_latest_star(store)
    return [
        reports.region_totals(star),
        reports.top_sites(star),
        reports.region_gap(star),
    ]


@_register_command("warehouse", "sexes", "ignore_case", *_RESULT_OPTIONS)
def region_totals(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report every region's total at the latest date."""
    return reports.region_totals(_read_latest_star(spark, args), args.sexes)


@_register_command(
    "warehouse", "region", "by_code", "sex", "count", "ignore_case", *_RESULT_OPTIONS
)
def top_sites(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the top sites for one region and sex."""
    star = _read_latest_star(spark, args)
    return reports.top_sites(star, args.region, args.sex, args.count, args.by_code)


@_register_command("warehouse", "regions", "ignore_case", *_RESULT_OPTIONS)
def region_gap(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare two regions site by site."""
    return reports.region_gap(_read_latest_star(spark, args), *args.regions)


@_register_command("warehouse", "output")
def export_flat(spark: SparkSession, args: Arguments) -> str:
    """Export all facts with their dimension attributes and print the output path."""
    return exports.export_flat(
        read_star(TableStore(spark, args.warehouse)), args.output
    )


@_register_command("warehouse", "output")
def export_matrix(spark: SparkSession, args: Arguments) -> None:
    """Export the latest date as a CSV matrix."""
    exports.export_matrix(_read_latest_star(spark, args), args.output)


@_register_command("warehouse", "staging", "output")
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the current tables and the cleaning view for consumers without this library."""
    publish_warehouse(*_open_warehouse_and_staging(spark, args), args.output)


@_register_command("warehouse", "table", "target_mb")
def compact(spark: SparkSession, args: Arguments) -> str:
    """Compact a table's small files and list the folders no longer referenced by any table."""
    store = TableStore(spark, args.warehouse)
    compact_files(store, _TABLES[args.table], args.target_mb << 20)
    return "\n".join(store.unused_folders())


@_register_command("landing", "exchange", "sheet", "interval", "files_per_batch")
def watch_workbooks(spark: SparkSession, args: Arguments) -> None:
    """Convert each workbook once as it lands."""
    files = watch_files(spark, args.landing, args.files_per_batch)
    store = conversion.open_conversion_store(spark, args.exchange)
    layout = SheetLayout(args.sheet)
    ingest.ingest_workbooks(
        files, store, args.exchange, layout, args.interval, args.landing
    ).awaitTermination()


@_register_command("exchange", "output", "interval", "files_per_batch")
def watch_csv(spark: SparkSession, args: Arguments) -> None:
    """Append each CSV file once to a staging store that load commands can read via --staging."""
    files = watch_files(spark, args.exchange, args.files_per_batch)
    store = TableStore(spark, args.output)
    ingest.ingest_csv(files, store, args.exchange, args.interval).awaitTermination()


@_register_command("source", "warehouse", "interval", "files_per_batch")
def watch_staging(spark: SparkSession, args: Arguments) -> None:
    """Keep a warehouse current from staged rows that arrive in any order."""
    staged = stream_table(spark, STAGED, args.source, args.files_per_batch)
    maintain_warehouse(
        staged, _open_warehouse(spark, args), args.interval
    ).awaitTermination()


@_register_command("warehouse", "statement", *_RESULT_OPTIONS)
def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL on the star schema, staging and the view clean_registrations."""
    create_views(TableStore(spark, args.warehouse))
    return spark.sql(args.statement)


@_register_command("warehouse")
def unused_folders(spark: SparkSession, args: Arguments) -> str:
    """List the folders no longer referenced by any table."""
    return "\n".join(TableStore(spark, args.warehouse).unused_folders())


@_register_command("name", "data", *_RESULT_OPTIONS)
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    return QUERIES[args.name](spark, args.data)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument("--" + option.replace("_", "-"), **_OPTIONS[option])
    args = parser.parse_args(argv)

    result = args.run(build_session(), args)
    if isinstance(result, str):
        print(result)
    elif result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        for report in result if isinstance(result, list) else [result]:
            _print_table(report if args.limit is None else report.limit(args.limit))


def _print_table(df: DataFrame) -> None:
    """Print every row, fetching one partition at a time."""
    for row in itertools.chain([df.columns], df.toLocalIterator()):
        print(
            "|",
            " | ".join("NULL" if value is None else str(value) for value in row),
            "|",
        )
    print()


def _open_warehouse(spark: SparkSession, args: Arguments) -> TableStore:
    store = TableStore(spark, args.warehouse)
    locations = {table: getattr(args, table.name, None) for table in STAR_TABLES}
    create_warehouse(
        store, {table: location for table, location in locations.items() if location}
    )
    return store


def _open_warehouse_and_staging(
    spark: SparkSession, args: Arguments
) -> tuple[TableStore, DataFrame]:
    store = _open_warehouse(spark, args)
    staging_store = TableStore(spark, args.staging) if args.staging else store
    if args.staging and not (
        staging_store.has(STAGED) or staging_store.has(model.STAGED_FILES)
    ):
        return store, read_table(spark, STAGED, args.staging)
    return store, staging.read_staging(staging_store)


def _read_latest_star(spark: SparkSession, args: Arguments) -> reports.Star:
    return read_latest_star(
        TableStore(spark, args.warehouse), getattr(args, "ignore_case", False)
    )


def _format_loaded_dates(dates: Sequence[date]) -> str:
    return f"loaded {', '.join(map(str, dates))}" if dates else "nothing to load"
