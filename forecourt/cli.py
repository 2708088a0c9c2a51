"""Command-line interface with one subcommand per job, each taking an input path and an output path."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from forecourt import queries
from forecourt.files import OutputPathError
from forecourt.plans import ad_hoc
from forecourt.plans.extract import cleaning, end_to_end, header_checks
from forecourt.plans.learning import predictors
from forecourt.plans.outcome import log
from forecourt.plans.prices import reports as price_reports
from forecourt.plans.segments import reports as segment_reports
from forecourt.plans.segments import tuning
from forecourt.plans.upkeep import gap_filling
from forecourt.plans.upkeep import jobs as upkeep_jobs
from forecourt.scratch import short_lived_tables
from forecourt.session import build_session
from forecourt.sources.sinks import FORMATS
from forecourt.streaming import jobs as stream_jobs


@dataclass(frozen=True)
class Command:
    """A subcommand: its job, its ``options`` besides the two paths, and the valid ``names`` for its NAME argument."""

    run: Callable[..., object]
    options: Sequence[str] = ()
    names: Collection[str] = ()


_REPORT_OPTIONS = ("--band-edges", "--band-labels", "--k", "--stop-words")

COMMANDS = {
    "check-headers": Command(header_checks.run_header_check, ["--format"]),
    "clean-price-input": Command(cleaning.run_price_cleaning),
    "clean-segment-input": Command(cleaning.run_segment_cleaning),
    "typed-load": Command(cleaning.run_typed_load),
    "price-report": Command(
        price_reports.run_price_report, ["--format", "--single-line"]
    ),
    "price-comma-lines": Command(price_reports.run_comma_lines),
    "price-tab-lines": Command(price_reports.run_tab_lines),
    "listings-price-report": Command(
        price_reports.run_listings_price_report, ["--format"]
    ),
    "segment-report": Command(
        segment_reports.run_csv_report, ["--single-line", *_REPORT_OPTIONS]
    ),
    "segment-ascii-lines": Command(segment_reports.run_ascii_lines, _REPORT_OPTIONS),
    "segment-padded-lines": Command(
        segment_reports.run_padded_lines, ["--single-line", *_REPORT_OPTIONS]
    ),
    "tune-stop-list": Command(tuning.run_tuning, _REPORT_OPTIONS),
    "fill-gaps": Command(gap_filling.run_gap_filling),
    "extract-to-price-report": Command(end_to_end.run_extract_to_price_report),
    "extract-to-segment-report": Command(end_to_end.run_extract_to_segment_report),
    "sql": Command(ad_hoc.run_sql, ["--statement", "--format", "--infer-types"]),
    "query": Command(queries.run_query, ["--format"], queries.QUERIES),
    "merge": Command(
        upkeep_jobs.run_merge, ["--batch-id"], upkeep_jobs.INCREMENTAL_JOBS
    ),
    "stream": Command(
        stream_jobs.run_stream, ["--every", "--files-per-batch"], stream_jobs.STREAMS
    ),
    "export": Command(upkeep_jobs.run_export, ["--table", "--format"]),
    "predict": Command(
        predictors.run_prediction,
        ["--model", "--fit", "--format"],
        predictors.PREDICTORS,
    ),
}

# Omitted options are not passed to the job, so the job's own defaults apply.
_OPTIONS = {
    "--format": {
        "dest": "file_format",
        "choices": FORMATS,
        "help": "output format (default: json)",
    },
    "--single-line": {
        "dest": "multiline",
        "action": "store_false",
        "help": "promise that no record spans lines, which saves searching large files for one",
    },
    "--band-edges": {
        "type": float,
        "nargs": 2,
        "metavar": "PRICE",
        "help": "the ends of the middle price band",
    },
    "--band-labels": {
        "nargs": 3,
        "metavar": "LABEL",
        "help": "the names of the bands, from cheap to dear",
    },
    "--k": {"type": int, "help": "top words per segment (default: 3)"},
    "--stop-words": {
        "metavar": "PATH",
        "help": "a text file or folder of further words to ignore, one per line",
    },
    "--statement": {"required": True, "help": "a SELECT statement over the view cars"},
    "--infer-types": {
        "action": "store_true",
        "help": "offer all of the files' columns, with guessed types",
    },
    "--batch-id": {
        "required": True,
        "help": "a name for the batch; a name that was merged before is skipped",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute' (default: catch up and stop)",
    },
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "most files in one batch (default: 1000)",
    },
    "--table": {"help": "the stored table to export (default: report)"},
    "--model": {
        "dest": "model_path",
        "required": True,
        "help": "where the model is saved",
    },
    "--fit": {
        "action": "store_true",
        "help": "first fit the model to the input and save it",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Spark jobs for used-car listings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_summary(command.run),
            description=_get_description(command.run),
            argument_default=argparse.SUPPRESS,
        )
        if command.names:
            subparser.add_argument(
                "name",
                choices=list(command.names),
                metavar="NAME",
                help="one of: %(choices)s",
            )
        subparser.add_argument(
            "--input",
            "--input_path",
            dest="input_path",
            required=True,
            help="what to read",
        )
        subparser.add_argument(
            "--output",
            "--output_path",
            dest="output_path",
            required=True,
            help="where to write",
        )
        for option in command.options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Row counts and elapsed seconds are logged to standard error."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        print(_format_query_list())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"forecourt {command}")
    try:
        with short_lived_tables(spark):
            COMMANDS[command].run(spark, **args)
    except OutputPathError as error:
        raise SystemExit(f"forecourt: {error}") from None


def _format_query_list() -> str:
    lines = []
    for subject, subject_queries in queries.QUERIES_BY_SUBJECT.items():
        lines += [
            subject,
            *(
                f"  {query.__name__:32}{_get_summary(query)}"
                for query in subject_queries
            ),
        ]
    return "\n".join(lines)


def _get_description(function: Callable[..., object]) -> str:
    return (function.__doc__ or "").replace("``", "")


def _get_summary(function: Callable[..., object]) -> str:
    return _get_description(function).partition("\n")[0]
