"""Command-line interface: `crossfoot migrate | load | report | sql | run | list`."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from crossfoot.catalog import QUERIES
from crossfoot.defaults import THRESHOLD_PCT, YEAR
from crossfoot.errors import CrossfootError
from crossfoot.migration.report import write_report_from_csv
from crossfoot.plans.load import load, receive_csv
from crossfoot.plans.migrate import MigrationSettings, migrate_csv
from crossfoot.session import get_session
from crossfoot.sources.csv_files import write_csv
from crossfoot.sources.deliveries import CsvRules
from crossfoot.sources.store import Store


def _rules(args: argparse.Namespace) -> CsvRules:
    return CsvRules(
        multiline=args.multiline,
        extra_columns=args.extra_columns,
        text_columns=tuple(args.text_column),
    )


def _migrate(args: argparse.Namespace) -> None:
    settings = MigrationSettings(
        args.year, args.threshold, exclude_only_listed=args.exclude_only_listed
    )
    options = {
        "store_dir": args.store,
        "rules": _rules(args),
        "strict": args.strict,
        "resume": args.resume,
    }
    run = migrate_csv(
        get_session(), args.accounts, args.journal, args.output, settings, **options
    )
    print(
        f"{run.gate.valid_records} of {run.gate.total_records} lines migrated; see {run.folder}"
    )


def _load(args: argparse.Namespace) -> None:
    store = Store(get_session(), args.store)
    load(
        store,
        receive_csv(
            store, args.accounts, args.journal, _rules(args), strict=args.strict
        ),
    )
    print(
        f"{store.accounts.read().count()} accounts and {store.journal.read().count()} lines stored"
    )


def _report(args: argparse.Namespace) -> None:
    gate = write_report_from_csv(
        get_session(), args.transformed, args.unbalanced, args.output, args.threshold
    )
    print(
        f"{gate.valid_records} of {gate.total_records} lines are clean"
        + f"; see {args.output}" * gate.has_report
    )


def _sql(args: argparse.Namespace) -> None:
    _output_results(
        Store(get_session(), args.store).sql(args.statement, **dict(args.param)),
        args.csv,
    )


def _run(args: argparse.Namespace) -> None:
    query = QUERIES[args.query]
    options = (
        {"work_dir": args.work_dir}
        if "work_dir" in inspect.signature(query).parameters
        else {}
    )
    _output_results(query(get_session(), args.data, **options), args.csv)


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query)}")


def _output_results(df: DataFrame, csv_dir: str | None) -> None:
    if csv_dir:
        write_csv(df, csv_dir)
    else:
        df.show(truncate=60)


def _parse_parameter(text: str) -> tuple[str, Decimal | str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        number = Decimal(value)
    except InvalidOperation:
        return name, value
    return name, number if number.is_finite() else value


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--accounts", required=True, help="CSV file or folder of the chart of accounts"
    )
    input_parser.add_argument(
        "--journal", required=True, help="CSV file or folder of the journal"
    )
    input_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail if any record is rejected or any file refused",
    )
    input_parser.add_argument(
        "--multiline",
        action="store_true",
        help="let quoted journal fields hold line breaks",
    )
    input_parser.add_argument(
        "--extra-columns",
        choices=["drop", "text", "infer"],
        default="drop",
        help="what to do with further columns",
    )
    input_parser.add_argument(
        "--text-column",
        action="append",
        default=[],
        help="a further column that is never inferred",
    )
    gate_parser = argparse.ArgumentParser(add_help=False)
    gate_parser.add_argument(
        "--threshold",
        type=float,
        default=THRESHOLD_PCT,
        help="most invalid percent (%(default)s)",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--csv",
        help="overwrite this folder with the whole result, instead of showing its start",
    )

    parser = argparse.ArgumentParser(
        prog="crossfoot", description="Migrate, validate and audit a ledger."
    )
    subparsers = parser.add_subparsers(required=True)

    migrate_parser = subparsers.add_parser(
        "migrate",
        parents=[input_parser, gate_parser],
        help="run the migration from CSV to report",
    )
    migrate_parser.add_argument(
        "--output", required=True, help="folder that gets a subfolder per run"
    )
    migrate_parser.add_argument(
        "--store", help="folder of the stored tables (default: OUTPUT/store)"
    )
    migrate_parser.add_argument(
        "--year", type=int, default=YEAR, help="year to migrate (default: %(default)s)"
    )
    migrate_parser.add_argument(
        "--resume", action="store_true", help="continue the latest run in OUTPUT"
    )
    migrate_parser.add_argument(
        "--exclude-only-listed",
        action="store_true",
        help="hold back only the ten listed unbalanced transactions",
    )
    migrate_parser.set_defaults(command=_migrate)

    load_parser = subparsers.add_parser(
        "load", parents=[input_parser], help="replace the stored tables from CSV"
    )
    load_parser.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )
    load_parser.set_defaults(command=_load)

    report_parser = subparsers.add_parser(
        "report",
        parents=[gate_parser],
        help="gate and report from an earlier run's CSV outputs",
    )
    report_parser.add_argument(
        "--transformed",
        required=True,
        help="CSV file or folder of the transformed lines",
    )
    report_parser.add_argument(
        "--unbalanced",
        required=True,
        help="CSV file or folder of the transactions to hold back",
    )
    report_parser.add_argument("--output", required=True, help="folder for the report")
    report_parser.set_defaults(command=_report)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the stored tables with Spark SQL"
    )
    sql_parser.add_argument(
        "statement", help="may use journal_entries, accounts and :parameters"
    )
    sql_parser.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )
    sql_parser.add_argument(
        "--param",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    sql_parser.set_defaults(command=_sql)

    run_parser = subparsers.add_parser(
        "run",
        parents=[output_parser],
        help="run a ready-made query over an export or a store",
    )
    run_parser.add_argument(
        "query",
        choices=QUERIES,
        metavar="QUERY",
        help="a name shown by the list command",
    )
    run_parser.add_argument(
        "--data", required=True, help="folder of a Parquet export or of stored tables"
    )
    run_parser.add_argument(
        "--work-dir", help="folder for what the query itself writes"
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="show the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 for input errors, such as a failed quality gate."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (CrossfootError, AnalysisException) as error:
        print(f"crossfoot: {error}", file=sys.stderr)
        return 1
    return 0
