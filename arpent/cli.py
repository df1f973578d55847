"""Command-line interface. Run `python -m arpent COMMAND --help` for usage."""

import argparse
import logging
from collections.abc import Sequence

from arpent.errors import InputError
from arpent.jobs.corrections import LineStore, ReportStore
from arpent.jobs.ingest import ingest_yearly_files, validate_yearly_files
from arpent.jobs.repair import repair_and_store_lines
from arpent.jobs.reporting import yearly_files_to_report
from arpent.jobs.screening import validate_report_sale_dates
from arpent.jobs.yearly_build import YearlyReportBuild
from arpent.plans.corrections import upserted_lines, winning_corrections
from arpent.plans.lines import in_reported_year, require_readable_months
from arpent.queries import catalog
from arpent.rules import DEFAULT_RULES, LEVELS, Rules
from arpent.session import build_session
from arpent.sources.tables import read_lines, read_table
from arpent.streaming.counts import FilingDelay, SaleCounts
from arpent.streaming.feed import BATCH_BYTES, read_feed
from arpent.streaming.landing import LineLanding
from arpent.streaming.pricing import PricedTransactions, RunningReport

log = logging.getLogger("arpent")

_STREAMING_JOBS = {
    "lines": LineLanding,
    "counts": SaleCounts,
    "delays": FilingDelay,
    "transactions": PricedTransactions,
    "report": RunningReport,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_report(args: argparse.Namespace) -> None:
    """Build the monthly report from the yearly CSV files and write it as CSV."""
    rules = _build_rules(args)
    yearly_files_to_report(
        build_session(), args.input, args.output, rules, args.strict, args.parts
    )


def _run_ingest(args: argparse.Namespace) -> None:
    """Load the yearly CSV files into a table partitioned by year."""
    ingest_yearly_files(build_session(), args.input, args.output, args.years)


def _run_validate(args: argparse.Namespace) -> None:
    """Quarantine and count invalid records in the yearly CSV files."""
    validate_yearly_files(build_session(), args.input, args.output, args.years)


def _run_build(args: argparse.Namespace) -> None:
    """Build the report table from a data folder year by year, skipping completed years."""
    spark = build_session()
    lines = read_lines(spark, args.input)
    YearlyReportBuild(spark, args.output, _build_rules(args)).run(lines, args.strict)


def _run_store(args: argparse.Namespace) -> None:
    """Initialize the line and report tables from a data folder so corrections can be merged."""
    spark = build_session()
    line_store = LineStore(spark, args.output)
    report_store = ReportStore(spark, args.output, _build_rules(args))
    lines = read_lines(spark, args.input)
    validate_report_sale_dates(lines, args.output, report_store.rules, args.strict)
    line_store.load(lines)
    report_store.build(line_store.read())


def _run_correct(args: argparse.Namespace) -> None:
    """Merge corrections from a data folder into the line and report tables."""
    spark = build_session()
    line_store = LineStore(spark, args.output)
    report_store = ReportStore(spark, args.output, _build_rules(args))
    corrections = read_table(spark, args.input, "line_corrections")
    if args.strict:
        upserts = upserted_lines(winning_corrections(corrections))
        require_readable_months(
            upserts.filter(in_reported_year(report_store.rules)), report_store.rules
        )
    line_store.merge(corrections, report_store)
    validate_report_sale_dates(line_store.read(), args.output, report_store.rules)


def _run_repair(args: argparse.Namespace) -> None:
    """Repair dates, natures and area codes, and write the lines partitioned by year."""
    spark = build_session()
    lines = read_lines(spark, args.input)
    communes = read_table(spark, args.input, "communes")
    repair_and_store_lines(lines, communes, args.output, strict=args.strict)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job until it has processed all available files in the feed folder."""
    if args.job == "report" and args.years is DEFAULT_RULES.years:
        raise InputError(
            "stream report needs --years: the default years are not the running one"
        )
    spark = build_session()
    feed = read_feed(spark, args.input, batch_bytes=args.batch_bytes)
    _STREAMING_JOBS[args.job](spark, args.output, _build_rules(args)).catch_up(
        feed, args.state_partitions
    )


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a data folder and write the result to a new Parquet folder."""
    catalog()[args.name](build_session(), args.input).write.parquet(args.output)


def _list_queries(args: argparse.Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in catalog().items():
        print(f"{name:34}{query.__doc__}")


def _build_rules(args: argparse.Namespace) -> Rules:
    options = {
        name: tuple(getattr(args, name))
        for name in ("years", "natures", "types", "levels")
    }
    return Rules(
        **options, min_lines_per_type=args.min_lines_per_type, slugs=tuple(args.slugs)
    )


def _parse_code_and_slug(text: str) -> tuple[int, str]:
    code, slug = text.split("=")
    return int(code), slug


def _build_parser() -> argparse.ArgumentParser:
    paths_parser = argparse.ArgumentParser(add_help=False)
    paths_parser.add_argument("--input", required=True, help="folder to read")
    paths_parser.add_argument("--output", required=True, help="file or folder to write")

    years_parser = argparse.ArgumentParser(add_help=False)
    years_parser.add_argument(
        "--years", nargs="+", type=int, default=DEFAULT_RULES.years
    )

    rules_parser = argparse.ArgumentParser(add_help=False, parents=[years_parser])
    rules_parser.add_argument("--natures", nargs="+", default=DEFAULT_RULES.natures)
    rules_parser.add_argument(
        "--types", nargs="+", type=int, default=DEFAULT_RULES.types
    )
    rules_parser.add_argument(
        "--levels", nargs="+", choices=LEVELS, default=DEFAULT_RULES.levels
    )
    rules_parser.add_argument(
        "--slugs",
        nargs="+",
        type=_parse_code_and_slug,
        default=(),
        metavar="CODE=NAME",
        help="name the report columns of a type code",
    )
    rules_parser.add_argument(
        "--min-lines-per-type",
        type=int,
        default=DEFAULT_RULES.min_lines_per_type,
        help="leave a sale unpriced when two types each have this many lines",
    )

    strict_parser = argparse.ArgumentParser(add_help=False)
    strict_parser.add_argument(
        "--strict", action="store_true", help="stop at a sale without a month"
    )

    parser = argparse.ArgumentParser(
        prog="arpent", description="Property market statistics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    report_parser = add_command(
        "report", _run_report, paths_parser, rules_parser, strict_parser
    )
    report_parser.add_argument(
        "--parts", action="store_true", help="write a new folder, not one file"
    )
    add_command("ingest", _run_ingest, paths_parser, years_parser)
    add_command("validate", _run_validate, paths_parser, years_parser)
    add_command("repair", _run_repair, paths_parser, strict_parser)
    add_command("build", _run_build, paths_parser, rules_parser, strict_parser)
    add_command("store", _run_store, paths_parser, rules_parser, strict_parser)
    add_command("correct", _run_correct, paths_parser, rules_parser, strict_parser)
    stream_parser = add_command("stream", _run_stream, paths_parser, rules_parser)
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="input of one batch"
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first run"
    )
    add_command("query", _run_query, paths_parser).add_argument(
        "name", choices=catalog(), metavar="NAME"
    )
    add_command("list", _list_queries)
    return parser
