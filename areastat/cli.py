"""Command-line interface to list and run queries, run streams, count new editions, and select and validate figures."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from areastat.plans import registry, release
from areastat.plans.market import Market
from areastat.plans.study import Study
from areastat.publishing import catalog
from areastat.publishing.controls import ControlFigure, check_control_figures
from areastat.publishing.fallback import UnusableTableError
from areastat.publishing.lookups import (
    IndicatorReader,
    EmptySelectionError,
    build_extract,
    sort_for_display,
)
from areastat.publishing.store import ConstraintError
from areastat.reports.headlines import OriginMetadata, parse_labelled_figures
from areastat.session import build_session
from areastat.sources.delimited import read_csv, write_csv
from areastat.sources.documents import write_documents
from areastat.sources.files import replace_parquet
from areastat.sources.tables import read_source, read_source_stream
from areastat.sources.typed import MissingColumnsError
from areastat.streaming import facilities, marketplace
from areastat.supply.edition_counts import count_edition_files, count_new_editions

log = logging.getLogger(__name__)

# Source table for each stream.
STREAM_SOURCES = {
    "facility_register": "establishments",
    "link_hours": "work_hours",
    "request_matches": "care_requests",
    "problem_reports": "follow_ups",
}

_WRITERS: dict[str, Callable[[DataFrame, str], object]] = {
    "parquet": replace_parquet,
    "csv": write_csv,
    "json": write_documents,
}


class UsageError(ValueError):
    """Raised when the options are invalid for the command."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if data validation or a control check fails, otherwise 0."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("areastat").setLevel(logging.INFO)
    try:
        return options.command(options)
    except UsageError as exc:
        parser.error(str(exc))
    except (
        FileNotFoundError,
        MissingColumnsError,
        ConstraintError,
        UnusableTableError,
        EmptySelectionError,
    ) as exc:
        log.error("%s", exc)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="areastat", description="Small-area statistics on unpaid care work."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_run_list
    )

    run_parser = subparsers.add_parser("run", help="run a query or a whole job")
    run_parser.add_argument(
        "query", choices=registry.get_all_queries(), metavar="QUERY"
    )
    run_parser.add_argument("--input", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--output",
        help="folder for the result and any files of the job; without it, rows are shown",
    )
    run_parser.add_argument(
        "--format",
        choices=_WRITERS,
        default="parquet",
        help="format of the stored result",
    )
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="last day that is confirmed or monitored",
    )
    run_parser.add_argument(
        "--limit", type=int, help="services per request for match_top_services"
    )
    run_parser.set_defaults(command=_run)

    stream_parser = subparsers.add_parser(
        "stream", help="keep a table current from arriving Parquet files"
    )
    stream_parser.add_argument("stream", choices=STREAM_SOURCES)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--table", required=True, help="folder of the table and its checkpoint"
    )
    stream_parser.add_argument(
        "--input", help="folder of the marketplace tables that the stream is joined to"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_parser.add_argument(
        "--every", help="interval such as '1 minute'; without it, stop when caught up"
    )
    stream_parser.set_defaults(command=_run_stream)

    editions_parser = subparsers.add_parser(
        "count-editions", help="add the directory editions not yet counted to a table"
    )
    source_group = editions_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder of input tables")
    source_group.add_argument(
        "--files",
        nargs="+",
        type=_parse_key_value,
        metavar="EDITION=FILE",
        help="CSV files by edition",
    )
    editions_parser.add_argument(
        "--table", required=True, help="folder of the table of counts"
    )
    editions_parser.set_defaults(command=_run_count_editions)

    check_parser = subparsers.add_parser(
        "check", help="compare published tables with known control figures"
    )
    check_parser.add_argument("--tables", help="folder of typed tables")
    check_parser.add_argument("--csv", help="folder of CSV copies to fall back on")
    check_parser.add_argument(
        "--figures",
        required=True,
        type=Path,
        help="JSON list of label, table, expression, expected",
    )
    check_parser.set_defaults(command=_run_check)

    for name, handler, help_text in (
        ("publish-release", _run_publish_release, "write the tables of a release"),
        (
            "check-release",
            _run_check_release,
            "warn where a release no longer agrees with the sources and the model",
        ),
    ):
        release_parser = subparsers.add_parser(name, help=help_text)
        release_parser.add_argument(
            "--input", required=True, help="folder of input tables"
        )
        release_parser.add_argument(
            "--release", required=True, help="folder of the release"
        )
        release_parser.set_defaults(command=handler)

    select_parser = subparsers.add_parser(
        "select", help="show rows of a published table in reading order"
    )
    select_parser.add_argument("table", choices=catalog.BY_NAME, metavar="TABLE")
    select_parser.add_argument("--tables", help="folder of typed tables")
    select_parser.add_argument("--csv", help="folder of CSV copies to fall back on")
    for filter_name in ("equal", "starting", "containing"):
        select_parser.add_argument(
            f"--{filter_name}",
            nargs="+",
            type=_parse_key_value,
            default=[],
            metavar="COLUMN=TEXT",
        )
    select_parser.add_argument("--only", help="a flag that must be true")
    select_parser.add_argument(
        "--highest-first", help="a measure to order by before the last key column"
    )
    select_parser.add_argument("--limit", type=int, default=100, help="rows to show")
    select_parser.set_defaults(command=_run_select)

    figures_parser = subparsers.add_parser(
        "import-figures", help="type a hand-kept CSV list of key and value"
    )
    figures_parser.add_argument("--list", required=True, help="the CSV file")
    figures_parser.add_argument(
        "--legend", required=True, type=Path, help="JSON of origins and units"
    )
    figures_parser.add_argument(
        "--table", required=True, help="folder of the typed table"
    )
    figures_parser.set_defaults(command=_run_import_figures)
    return parser


def _parse_key_value(option: str) -> tuple[str, str]:
    key, value = option.split("=", 1)
    return key, value


def _run_list(_: argparse.Namespace) -> int:
    for topic in registry.TOPICS:
        print(f"{topic}:")
        for name, query in registry.get_topic_queries(topic).items():
            print(f"  {name}: {inspect.getdoc(query)}")
    return 0


def _run(options: argparse.Namespace) -> int:
    query = registry.get_all_queries()[options.query]
    query_params = inspect.signature(query).parameters
    query_kwargs = {
        name: value
        for name in ("as_of", "limit")
        if (value := getattr(options, name)) is not None
    }
    for name in query_kwargs.keys() - query_params.keys():
        raise UsageError(f"{options.query} takes no --{name.replace('_', '-')}")
    if "output_dir" in query_params:
        if not options.output:
            raise UsageError(f"{options.query} writes files and needs --output")
        query_kwargs["output_dir"] = options.output
    result = query(build_session(), options.input, **query_kwargs)
    if options.output:
        _WRITERS[options.format](result, f"{options.output}/results/{options.query}")
    else:
        result.show(truncate=40)
    return _report_check_results(result) if options.query == "warehouse_load_job" else 0


def _run_check(options: argparse.Namespace) -> int:
    figures = [
        ControlFigure(**entry)
        for entry in json.loads(options.figures.read_text(encoding="utf-8"))
    ]
    return _report_check_results(
        check_control_figures(
            IndicatorReader(build_session(), options.tables, options.csv), figures
        )
    )


def _run_publish_release(options: argparse.Namespace) -> int:
    release.publish(Study.open(build_session(), options.input), options.release)
    return 0


def _run_check_release(options: argparse.Namespace) -> int:
    return _report_check_results(
        release.ReleaseValidator(Study.open(build_session(), options.input)).report(
            options.release
        )
    )


def _run_select(options: argparse.Namespace) -> int:
    spec = catalog.BY_NAME[options.table]
    reader = IndicatorReader(build_session(), options.tables, options.csv)
    filters = {
        "only": options.only,
        "starting": dict(options.starting),
        "containing": dict(options.containing),
    }
    try:
        df = reader.find(spec, **filters, **dict(options.equal))
    except ValueError as exc:
        raise UsageError(exc) from exc
    extract = build_extract(sort_for_display(df, spec, options.highest_first))
    print(
        f"Sources: {', '.join(extract.sources)}. Levels: {', '.join(extract.geo_levels)}."
    )
    extract.rows.show(options.limit, truncate=False)
    return 0


def _run_import_figures(options: argparse.Namespace) -> int:
    legend = json.loads(options.legend.read_text(encoding="utf-8"))
    origins = {
        prefix: OriginMetadata(*fields) for prefix, fields in legend["origins"].items()
    }
    figures = parse_labelled_figures(
        read_csv(build_session(), options.list), origins, list(legend["units"].items())
    )
    replace_parquet(figures, options.table)
    return 0


def _report_check_results(check_results: DataFrame) -> int:
    check_results.show(check_results.count(), truncate=False)
    return 0 if check_results.where("NOT ok").isEmpty() else 1


def _run_stream(options: argparse.Namespace) -> int:
    if options.stream in ("request_matches", "problem_reports") and not options.input:
        raise UsageError(f"{options.stream} needs --input")
    _start_stream(options).awaitTermination()
    return 0


def _start_stream(options: argparse.Namespace) -> StreamingQuery:
    spark = build_session()
    stream_df = read_source_stream(
        spark, options.landing, STREAM_SOURCES[options.stream], options.files_per_batch
    )
    open_market = partial(Market.open, spark, options.input)
    match options.stream:
        case "facility_register":
            return facilities.start_register_stream(
                stream_df, options.table, options.every
            )
        case "link_hours":
            return marketplace.start_link_hours_stream(
                stream_df, options.table, options.every
            )
        case "request_matches":
            finder = marketplace.RefreshingServiceFinder(open_market)
            return marketplace.start_suggestions_stream(
                stream_df, finder, options.table, options.every
            )
        case _:
            return marketplace.start_problem_reports_stream(
                stream_df, open_market, options.table, options.every
            )


def _run_count_editions(options: argparse.Namespace) -> int:
    if options.files:
        paths_by_edition = {
            edition: [
                path for file_edition, path in options.files if file_edition == edition
            ]
            for edition, _ in options.files
        }
        added_editions = count_edition_files(
            build_session(), paths_by_edition, options.table
        )
    else:
        added_editions = count_new_editions(
            read_source(build_session(), options.input, "establishments"), options.table
        )
    print(f"Editions added: {', '.join(added_editions) or 'none'}")
    return 0
