"""Command-line interface: `python -m linebook <command> --help`.

Each command is a function that takes the SparkSession first. Its remaining positional parameters become CLI
arguments, and its keyword-only parameters become options.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.jobs import accounts, bundles, packed, series, transfer
from linebook.model import KEY, PERSON_COLUMNS, TableSpec
from linebook.operators import scans
from linebook.operators.billing import Tariff
from linebook.operators.lines import LineFormat
from linebook.operators.series import scan_time_range
from linebook.plans.registry import ready_made_queries
from linebook.session import build_session
from linebook.sources import catalog, generator
from linebook.sources.datasets import CALL_RECORD_SCHEMA
from linebook.sources.jdbc import Database
from linebook.sources.table import StoredTable, Transform, read_table
from linebook.streaming import bursts, sessions, traffic, upserts
from linebook.streaming.feeds import LINE_SCHEMA, read_file_stream

# Read the password from the environment, since command-line arguments are visible in the process list.
PASSWORD_VARIABLE = "LINEBOOK_JDBC_PASSWORD"

_DEFAULT_PERSON_COLUMNS = ",".join(PERSON_COLUMNS)
_PERSON_FIELDS = "name=1,age=2,height=3"
_PERSON_MAPPING = "id=rowkey,name=name,age=age"

_HELP = {
    "source": "a table, by name or folder, or Parquet files",
    "target": "a table, by name or folder; write a relative folder as ./folder",
    "folder": "a folder of files",
    "zone": "the clock of the dates, as an offset (+08:00, UTC-05:00) or a region",
    "since": "yyyyMMddHHmmss, or yyyyMMdd for midnight",
    "until": "yyyyMMddHHmmss, or yyyyMMdd for midnight",
    "columns": "column names, separated by commas",
    "fields": "COLUMN=FIELD pairs, separated by commas; field 0 is the key",
    "start": "the first key",
    "stop": "the first key that is left out",
    "where": "COLUMN=VALUE; rows without that cell pass too",
    "cells": "COLUMN=VALUE pairs, separated by commas",
    "family": "a column family of the table",
    "staged": "insert all rows or none, through a staging table",
    "every": "keep running and look for input this often ('1 minute'), instead of ending once caught up",
}


def create_table(
    spark: SparkSession, name: str, families: str, *, free_qualifiers: bool = False
) -> None:
    """Make an empty table in place of any of that name. Families are written as in cf1:name,age/cf2:note."""
    family_specs = (family.partition(":") for family in families.split("/"))
    columns = {
        family: _parse_names(column_names) or []
        for family, _, column_names in family_specs
    }
    spec = TableSpec(columns, free_qualifiers=free_qualifiers)
    catalog.create_table(spark, name, spec)


def import_text(
    spark: SparkSession,
    folder: str,
    target: str,
    *,
    fields: str = _PERSON_FIELDS,
    count: int = 4,
    separator: str = ",",
) -> None:
    """Import delimited text lines with `count` fields into a table."""
    transfer.import_mapped(
        spark, folder, target, _parse_line_format(fields, count, separator)
    )


def put(
    spark: SparkSession, target: str, key: str, cells: str, *, family: str = ""
) -> None:
    """Upsert cells in a single row. New columns are added to the given column family (default: the first)."""
    table = StoredTable(spark, target)
    key_df = spark.range(1, numPartitions=1).select(F.lit(key).alias(KEY))
    if table.exists() and (spec := table.spec()).free_qualifiers:
        family = family or next(iter(spec.families))
        spec.family(family)
        cell_map = F.create_map(
            *(
                F.lit(part)
                for pair in _parse_key_value_pairs(cells).items()
                for part in pair
            )
        )
        table.put(
            key_df.select(
                KEY,
                F.lit(family).alias("family"),
                F.explode(cell_map).alias("qualifier", "value"),
            )
        )
    else:
        table.put(
            key_df.withColumns(
                {
                    name: F.lit(value)
                    for name, value in _parse_key_value_pairs(cells).items()
                }
            ),
            family,
        )


def upsert(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    columns: str = _DEFAULT_PERSON_COLUMNS,
) -> None:
    """Upsert put records (rowkey, seq and cells) into a table."""
    transfer.apply_puts(spark, source, target, _parse_names(columns))


def copy(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    columns: str = _DEFAULT_PERSON_COLUMNS,
    start: str = "",
    stop: str = "",
    where: str = "",
) -> None:
    """Copy selected columns to another table, optionally filtering rows."""
    transfer.copy_table(
        spark, source, target, _parse_names(columns), _scan(start, stop, where)
    )


def export_text(
    spark: SparkSession,
    source: str,
    folder: str,
    *,
    columns: str = _DEFAULT_PERSON_COLUMNS,
    separator: str = ",",
    start: str = "",
    stop: str = "",
    where: str = "",
) -> None:
    """Export a table as delimited text to a new directory."""
    transfer.export_delimited(
        spark,
        source,
        folder,
        _parse_names(columns),
        separator,
        _scan(start, stop, where),
    )


def export_database(
    spark: SparkSession,
    source: str,
    url: str,
    table: str,
    *,
    mapping: str = _PERSON_MAPPING,
    user: str = "",
    staged: bool = False,
    start: str = "",
    stop: str = "",
    where: str = "",
) -> None:
    """Insert a table's rows into a JDBC table. The password is read from LINEBOOK_JDBC_PASSWORD."""
    database = _build_database(spark, url, user)
    transfer.export_jdbc(
        spark,
        source,
        database,
        table,
        _parse_key_value_pairs(mapping),
        _scan(start, stop, where),
        staged,
    )


def import_database(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    *,
    mapping: str = _PERSON_MAPPING,
    user: str = "",
) -> None:
    """Upsert rows from a JDBC table into the target table. The password is read from LINEBOOK_JDBC_PASSWORD."""
    transfer.import_jdbc(
        spark,
        _build_database(spark, url, user),
        table,
        target,
        _parse_key_value_pairs(mapping),
    )


def import_copy_export(
    spark: SparkSession,
    folder: str,
    imported: str,
    copied: str,
    exported: str,
    *,
    columns: str = _DEFAULT_PERSON_COLUMNS,
) -> None:
    """Import text, copy the table and export the copy, resuming after the last completed stage."""
    stages = transfer.import_copy_export(
        spark, folder, imported, copied, exported, _parse_names(columns)
    )
    print("stages run:", ", ".join(stages) or "none")


def get(
    spark: SparkSession, source: str, key: str, *, columns: str = "", family: str = ""
) -> DataFrame:
    """Fetch one row by its key."""
    return scans.get_row(
        catalog.scan_table(spark, source, family or None), key, _parse_names(columns)
    )


def scan(
    spark: SparkSession,
    source: str,
    *,
    start: str = "",
    stop: str = "",
    prefix: str = "",
    where: str = "",
    columns: str = "",
    family: str = "",
) -> DataFrame:
    """List the rows in a key range that match all filters, sorted by key."""
    df = catalog.scan_table(spark, source, family or None)
    scan_filter = _scan(start, stop, where, prefix)
    return scans.order_by_key(
        scans.select_columns(
            scan_filter(df) if scan_filter else df, _parse_names(columns)
        )
    )


def scan_calls(
    spark: SparkSession,
    source: str,
    subscriber: str,
    since: str,
    until: str,
    zone: str,
    *,
    call_type: str = "",
) -> DataFrame:
    """List a subscriber's calls from `since` (exclusive) to `until` (inclusive), newest first. Type 1 is outgoing."""
    filters = (
        [scans.has_prefix(subscriber), scans.has_value("type", call_type)]
        if call_type
        else []
    )
    return scan_time_range(
        read_table(spark, source), subscriber, since, until, zone, predicates=filters
    )


def read_day(
    spark: SparkSession, source: str, subscriber: str, day: str, zone: str
) -> DataFrame:
    """List a subscriber's packed calls for one day, in stored order."""
    return packed.read_day(spark, source, subscriber, day, zone).calls


def scan_days(
    spark: SparkSession, source: str, subscriber: str, since: str, until: str, zone: str
) -> DataFrame:
    """List a subscriber's packed calls from day `since` (inclusive) to day `until` (exclusive), newest first."""
    return packed.scan_days(spark, source, subscriber, since, until, zone).calls


def export_statements(spark: SparkSession, source: str, folder: str) -> None:
    """Export all itemised statements as text, partitioned by month, and print the output path."""
    series.export_statements(spark, source, folder)
    print(series.latest_statements_path(spark, folder))


def bill(
    spark: SparkSession,
    source: str,
    charges: str,
    invoices: str,
    *,
    free_minutes: int = Tariff.free_minutes,
    cents_per_minute: int = Tariff.cents_per_minute,
) -> None:
    """Rate outgoing calls from raw records and write the itemised charges and monthly invoices tables."""
    accounts.bill_calls(
        spark, source, charges, invoices, Tariff(free_minutes, cents_per_minute)
    )


def generate(
    spark: SparkSession,
    subscribers: int,
    calls_each: int,
    period: str,
    *,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic call records for a year (yyyy) or a day (yyyyMMdd)."""
    return generator.generate_calls(
        generator.generate_subscribers(spark, subscribers, seed),
        calls_each,
        period,
        seed,
    )


def stream_text(
    spark: SparkSession,
    folder: str,
    target: str,
    *,
    fields: str = _PERSON_FIELDS,
    count: int = 4,
    separator: str = ",",
    every: str = "",
) -> None:
    """Stream text files from a directory into a table."""
    lines_df = read_file_stream(spark, folder, LINE_SCHEMA, "text")
    upserts.stream_lines(
        lines_df, target, _parse_line_format(fields, count, separator), every
    ).awaitTermination()


def stream_puts(
    spark: SparkSession,
    folder: str,
    target: str,
    *,
    columns: str = _DEFAULT_PERSON_COLUMNS,
    every: str = "",
) -> None:
    """Stream put records from a directory of Parquet files and upsert them into a table."""
    spec = TableSpec({"cells": _parse_names(columns)})
    puts_df = read_file_stream(spark, folder, spec.schema.add("seq", "long"))
    upserts.stream_puts(puts_df, target, spec.columns, every).awaitTermination()


def stream_calls(
    spark: SparkSession,
    keep: str,
    folder: str,
    target: str,
    zone: str,
    *,
    every: str = "",
) -> None:
    """Stream call records into one of these table types: calls, bundles, newest, traffic, sessions, bursts."""
    jobs = {
        "calls": partial(upserts.stream_series, zone=zone),
        "bundles": partial(upserts.stream_bundles, zone=zone),
        "newest": upserts.stream_newest_calls,
        "traffic": traffic.stream_traffic,
        "sessions": sessions.stream_sessions,
        "bursts": bursts.stream_bursts,
    }
    _resolve_choice(keep, jobs)(
        read_file_stream(spark, folder, CALL_RECORD_SCHEMA), target, every=every
    ).awaitTermination()


def compact(spark: SparkSession, target: str) -> None:
    """Compact a table, including streaming writes, into key ranges and print the paths it no longer references."""
    for path in StoredTable(spark, target).compact().unused_parts():
        print(path)


def list_queries(spark: SparkSession) -> None:
    """Print the name and summary of each registered query."""
    for name, query_fn in sorted(ready_made_queries().items()):
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a registered query against a directory of datasets."""
    return _resolve_choice(name, ready_made_queries())(spark, data_dir)


COMMANDS = (
    create_table,
    catalog.drop_table,
    import_text,
    put,
    upsert,
    transfer.put_cells,
    copy,
    export_text,
    export_database,
    import_database,
    import_copy_export,
    get,
    scan,
    series.load_calls,
    series.merge_calls,
    scan_calls,
    series.repair_keys,
    series.archive_calls,
    series.build_other_party_index,
    series.scan_party,
    export_statements,
    bill,
    accounts.consolidate_history,
    accounts.erase_subscribers,
    bundles.load_bundles,
    bundles.append_late_batches,
    bundles.put_resent_days,
    bundles.apply_edits,
    packed.load_packed,
    packed.append_packed,
    read_day,
    scan_days,
    packed.encode_table,
    packed.decode_table,
    packed.migrate_to_packed,
    packed.migrate_to_flat,
    generate,
    stream_text,
    stream_puts,
    stream_calls,
    compact,
    list_queries,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linebook", description="Keyed tables and call histories on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler in COMMANDS:
        doc = inspect.getdoc(handler)
        signature = inspect.signature(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(run=handler)
        for parameter in list(signature.parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write all rows as Parquet to this new folder"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=100,
                help="without --output, the rows to print",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(level=logging.WARNING)
    arguments = vars(build_parser().parse_args(argv))
    handler = arguments.pop("run")
    output_path = arguments.pop("output", None)
    num_rows = arguments.pop("show", None)
    result = handler(build_session(f"linebook {handler.__name__}"), **arguments)
    if output_path:
        result.write.parquet(output_path)
    elif num_rows is not None:
        result.show(num_rows, truncate=False)


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    help_text = _HELP.get(parameter.name)
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(
            parameter.name, type=parameter.annotation, help=help_text
        )
    elif parameter.annotation is bool:
        subparser.add_argument(option, action="store_true", help=help_text)
    else:
        subparser.add_argument(
            option, type=parameter.annotation, default=parameter.default, help=help_text
        )


def _resolve_choice(name: str, choices: dict[str, Callable]) -> Callable:
    if name not in choices:
        raise SystemExit(f"{name!r} is none of: {', '.join(sorted(choices))}")
    return choices[name]


def _build_database(spark: SparkSession, url: str, user: str) -> Database:
    return Database(
        spark,
        url,
        (
            {"user": user, "password": os.environ.get(PASSWORD_VARIABLE, "")}
            if user
            else {}
        ),
    )


def _parse_names(text: str) -> list[str] | None:
    return text.split(",") if text else None


def _parse_key_value_pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _parse_line_format(fields: str, count: int, separator: str) -> LineFormat:
    return LineFormat(
        {name: int(index) for name, index in _parse_key_value_pairs(fields).items()},
        count,
        separator=separator,
    )


def _scan(start: str, stop: str, where: str, prefix: str = "") -> Transform | None:
    predicates = [scans.has_value(*where.split("=", 1))] if where else []
    predicates += [scans.has_prefix(prefix)] if prefix else []
    if not (start or stop or predicates):
        return None
    return partial(
        scans.scan_filtered,
        start=start or None,
        stop=stop or None,
        predicates=predicates,
    )
