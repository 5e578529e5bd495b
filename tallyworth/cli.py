"""Value portfolios and track net worth for many finance workbooks at once."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from tallyworth.conventions import Conventions
from tallyworth.jobs import (
    dashboard,
    history,
    models,
    prices,
    reports,
    reviews,
    values,
    workbooks,
)
from tallyworth.plans import catalog
from tallyworth.session import build_session
from tallyworth.sinks.reports import write_table
from tallyworth.sources.tables import StreamingTables, Tables
from tallyworth.streaming.cash import BankBalances, WeeklyCashFlows
from tallyworth.streaming.exports import ExportIngest
from tallyworth.streaming.positions import NetPositions, PortfolioValues
from tallyworth.streaming.quotes import LatestQuotes, PriceAlerts
from tallyworth.streaming.trades import TradePricing

JOBS = (
    dashboard.refresh_dashboard,
    reports.publish_holdings,
    reports.publish_history,
    reports.publish_unleveraged_holdings,
    reports.publish_unleveraged_history,
    history.refresh_history,
    prices.publish_price_list,
    prices.publish_quote_history,
    prices.upsert_price_list,
    prices.reprice_holdings,
    workbooks.collect_exports,
    workbooks.load_workbooks,
    workbooks.merge_ledger,
    workbooks.publish_asset_versions,
    reviews.review_ledger,
    reviews.review_prices,
    reviews.repair_ledger,
    values.publish_valued_positions,
    values.publish_daily_values,
    values.publish_monthly_statements,
    models.segment_portfolios,
    models.train_type_model,
    models.store_trader_sketches,
)

STREAMS = {
    "net_positions": NetPositions,
    "portfolio_values": PortfolioValues,
    "weekly_cash_flows": WeeklyCashFlows,
    "bank_balances": BankBalances,
    "trade_pricing": TradePricing,
    "latest_quotes": LatestQuotes,
    "price_alerts": PriceAlerts,
    "export_ingest": ExportIngest,
}


def moment(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def labels(text: str) -> tuple[str, ...]:
    """Split comma-separated labels, preserving case and whitespace."""
    return tuple(text.split(",")) if text else ()


# Each job exposes only the options that match a parameter in its signature.
JOB_OPTIONS = {
    "run_date": (date.fromisoformat, "the day that the run is for, like 2020-12-31"),
    "until": (moment, "leave rows typed from this time on to a later refresh"),
    "train_before": (
        moment,
        "learn from entries typed before this time, and test on the rest",
    ),
    "seed": (int, "seed of the clustering"),
}

# The conventions that can be set on the command line.
CONVENTION_OPTIONS = {
    "export_names": (str, "SQL LIKE pattern for the file names of exports"),
    "calendar_start": (date.fromisoformat, "first day of the reporting calendar"),
    "interest_type": (str, "transaction type of loan interest"),
    "host_account": (str, "the bank account that holds the ledger cash"),
    "trade_types": (
        labels,
        "comma-separated transaction types that move the owner's capital",
    ),
    "earmarked_classes": (
        labels,
        "comma-separated classes whose cash sits in the host account",
    ),
    "home_currency": (str, "currency of all reports, like AUD"),
    "foreign_currency": (str, "currency of the us feed, like USD"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyworth").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworth", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    job_parser = commands.add_parser("job", help="Run a batch job.")
    subparsers = job_parser.add_subparsers(required=True, metavar="name")
    for job in JOBS:
        command = _add_command(subparsers, job.__name__, job, run=_run_job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name == "conventions":
                _add_options(command, CONVENTION_OPTIONS)
            elif name in JOB_OPTIONS:
                required = parameter.default is parameter.empty
                _add_options(command, {name: JOB_OPTIONS[name]}, required)

    stream_parser = commands.add_parser("stream", help="Run a streaming job.")
    subparsers = stream_parser.add_subparsers(required=True, metavar="name")
    for name, job in STREAMS.items():
        command = _add_command(subparsers, name, job, run=_run_stream)
        command.add_argument(
            "--every", help='keep running, with a batch every "1 minute" or so'
        )
        command.add_argument(
            "--files-per-batch", type=int, help="most files to take at a time"
        )
        _add_options(command, CONVENTION_OPTIONS)

    query_parser = commands.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument("name", choices=catalog.all_queries(), metavar="name")
    _add_path_arguments(query_parser, output_required=False)
    query_parser.set_defaults(run=_run_query)

    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=_list_queries
    )
    return parser


def _add_command(subparsers, name: str, job, run) -> argparse.ArgumentParser:
    command = subparsers.add_parser(
        name, help=_get_doc_summary(job), description=inspect.getdoc(job)
    )
    _add_path_arguments(command, output_required=True)
    command.set_defaults(job=job, run=run)
    return command


def _add_path_arguments(
    command: argparse.ArgumentParser, output_required: bool
) -> None:
    command.add_argument("--input", required=True, help="folder to read from")
    command.add_argument(
        "--output", required=output_required, help="folder to write into"
    )


def _add_options(
    command: argparse.ArgumentParser, specs: dict, required: bool = False
) -> None:
    for name, (parse, help_text) in specs.items():
        flag = "--" + name.replace("_", "-")
        command.add_argument(flag, type=parse, help=help_text, required=required)


def _get_provided_options(options: argparse.Namespace, specs: dict) -> dict:
    values = {name: getattr(options, name, None) for name in specs}
    return {name: value for name, value in values.items() if value is not None}


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _run_job(options: argparse.Namespace) -> None:
    kwargs = _get_provided_options(options, JOB_OPTIONS)
    if conventions := _get_provided_options(options, CONVENTION_OPTIONS):
        kwargs["conventions"] = Conventions(**conventions)
    options.job(Tables(build_session(), options.input), options.output, **kwargs)


def _run_stream(options: argparse.Namespace) -> None:
    spark = build_session()
    job = options.job(
        spark,
        options.output,
        Conventions(**_get_provided_options(options, CONVENTION_OPTIONS)),
    )
    inputs = StreamingTables(spark, options.input, options.files_per_batch)
    if options.every:
        job.start(inputs, options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(inputs)


def _run_query(options: argparse.Namespace) -> None:
    result = catalog.all_queries()[options.name](build_session(), options.input)
    if options.output:
        write_table(result, options.output, options.name)
    else:
        result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:<30}{_get_doc_summary(query)}")
