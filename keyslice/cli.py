"""The command line: read, plan or export a collection by an option map; pin, back up, restore."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from keyslice.operators.buckets import NullKeyError
from keyslice.operators.report import PlanReport
from keyslice.operators.scan import LayoutError
from keyslice.plans import Budget, Slots
from keyslice.plans.options import (
    DEFAULT_KEY,
    OPTION_NAMES,
    SOURCE_OPTION_NAMES,
    OptionError,
    ReadOptions,
    SourceOptions,
)
from keyslice.sinks.backup import Backup, back_up
from keyslice.sinks.export import VerificationError
from keyslice.sinks.writers import export_ranges, export_slots, export_unseen
from keyslice.sources.blocks import record_blocks
from keyslice.sources.configured import ConfiguredSource
from keyslice.sources.parquet import ParquetSource
from keyslice.sources.snapshots import SnapshotError, pin_version
from keyslice.sources.tables import CollectionCatalog
from keyslice.workspace import temporary_workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid options exit with status 2 before any rows are read."""
    parser = _build_parser()
    arguments = _parse_args(parser, argv)
    try:
        with temporary_workspace(spark := SparkSession.builder.getOrCreate()):
            arguments.run(spark, arguments)
    except (OptionError, NullKeyError, LayoutError, AnalysisException) as error:
        parser.error(str(error))
    except (SnapshotError, VerificationError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _read(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = SourceOptions.parse(_build_options(arguments))
    source = ConfiguredSource(spark, options)
    if arguments.command == "count":
        print(source.scan().count())
    elif arguments.command == "profile":
        print(json.dumps(source.profile()))
    elif arguments.command == "plan":
        _print_rows(source.plan_table().orderBy("partition_id"))
    elif arguments.command == "report":
        _print_report(source.rows, options.read)
    else:
        _export(source.rows, options.read, arguments.to, arguments.unseen)


def _run_pin(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(pin_version(ParquetSource(spark, arguments.path)))


def _index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    n_blocks = record_blocks(ParquetSource(spark, arguments.path), arguments.columns)
    print(f"{n_blocks} new blocks")


def _run_backup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    catalog = CollectionCatalog(spark, arguments.tables)
    if unknown := sorted(set(arguments.collections) - set(catalog)):
        raise OptionError(f"{arguments.tables} has no collections {unknown}")
    sources = {name: catalog[name] for name in arguments.collections}
    backup = back_up(
        sources, arguments.to, arguments.key, Budget.of_tasks(arguments.tasks)
    )
    backup.prove(sources)
    print(json.dumps(backup.sizes))


def _run_restore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    backup = Backup(spark, arguments.path)
    verified_dfs = {name: backup.restore(name) for name in backup.sizes}
    for name, df in verified_dfs.items():
        df.write.parquet(f"{arguments.to}/{name}.parquet")
    print(json.dumps(backup.sizes))


def _build_options(arguments: argparse.Namespace) -> dict[str, str]:
    """Build the source option map from the parsed CLI arguments."""
    options = {"format": arguments.format, "match": arguments.match} | dict(
        arguments.options
    )
    if arguments.tables:
        collection = ReadOptions.parse(options).collection
        options["path"] = f"{arguments.tables}/{collection}.{options['format']}"
    return options


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict()))


def _print_report(df: DataFrame, options: ReadOptions) -> None:
    if isinstance(options.strategy, Slots):
        raise OptionError(
            "slots are not planned from the data; 'plan' lists their rows"
        )
    _print_rows(
        PlanReport(df, options.key, options.strategy)
        .table()
        .orderBy("section", "entry_no")
    )


def _export(df: DataFrame, options: ReadOptions, path: str, incremental: bool) -> None:
    if isinstance(options.strategy, Budget):
        export_fn = export_unseen if incremental else export_ranges
        export = export_fn(df, options.key, path, options.strategy)
    elif incremental:
        raise OptionError("--unseen needs partitioner=ranges, by a unique key")
    else:
        export = export_slots(df, options.key, options.strategy, path)
    print(f"{export.n_rows} rows in {len(export.folders)} folders")


def _parse_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_args(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None
) -> argparse.Namespace:
    """Parse arguments, allowing NAME=VALUE options both before and after a flag.

    On its own, argparse consumes only the first contiguous group of positional arguments.
    """
    arguments, extra_args = parser.parse_known_args(argv)
    for text in extra_args:
        if "options" not in arguments or text.startswith("-") or "=" not in text:
            parser.error(f"unrecognized arguments: {' '.join(extra_args)}")
        arguments.options.append(_parse_option(text))
    return arguments


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--tables", help="folder of <collection>.<format> tables, instead of path="
    )
    common.add_argument(
        "--format", default="parquet", help="their Spark format (default: parquet)"
    )
    common.add_argument(
        "--match", default="", help="a SQL condition that the rows must meet"
    )
    options_help = (
        ", ".join(OPTION_NAMES + SOURCE_OPTION_NAMES)
        + ", and any option of Spark's reader"
    )
    common.add_argument(
        "options",
        nargs="+",
        type=_parse_option,
        metavar="NAME=VALUE",
        help=options_help,
    )
    common.set_defaults(run=_read)
    parser = argparse.ArgumentParser(prog="keyslice", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "count", parents=[common], help="read in slices and print the row count"
    )
    commands.add_parser(
        "profile", parents=[common], help="print the row count and key bounds"
    )
    commands.add_parser("plan", parents=[common], help="print the slices as JSON lines")
    commands.add_parser(
        "report", parents=[common], help="print leaves and ranges, each recounted"
    )
    export = commands.add_parser(
        "export", parents=[common], help="write one folder per slice"
    )
    export.add_argument(
        "--to", required=True, help="the export to begin or to go on with"
    )
    export.add_argument(
        "--unseen", action="store_true", help="add the rows not yet stored"
    )

    pin = commands.add_parser(
        "pin", help="record a Parquet table's files, and print the version"
    )
    pin.add_argument("path", help="the table's folder")
    pin.set_defaults(run=_run_pin)
    index = commands.add_parser(
        "index", help="record the statistics of a table's new files"
    )
    index.add_argument("path", help="the table's folder")
    index.add_argument(
        "columns", nargs="+", help="the keys and the fields that filters test"
    )
    index.set_defaults(run=_index)
    backup = commands.add_parser(
        "backup", help="write collections as JSON lines, and prove them"
    )
    backup.add_argument(
        "--tables", required=True, help="folder of <collection>.parquet tables"
    )
    backup.add_argument("--to", required=True, help="the backup to begin or to finish")
    backup.add_argument(
        "--key", default=DEFAULT_KEY, help="their key (default: %(default)s)"
    )
    backup.add_argument(
        "--tasks", type=int, default=Budget().tasks, help="that they share"
    )
    backup.add_argument("collections", nargs="+")
    backup.set_defaults(run=_run_backup)
    restore = commands.add_parser(
        "restore", help="check a backup, and write it as Parquet tables"
    )
    restore.add_argument("path", help="the backup")
    restore.add_argument(
        "--to", required=True, help="folder for the <collection>.parquet tables"
    )
    restore.set_defaults(run=_run_restore)
    return parser
