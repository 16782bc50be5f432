"""Command-line interface: `python -m bistrolake list | run | search`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame, SparkSession

from bistrolake import catalog
from bistrolake.functions.hours import DAY_NAMES
from bistrolake.operators import maps, quality, search
from bistrolake.session import build_session
from bistrolake.sources.warehouse import Warehouse

CHECKS_FAILED = 1

# `run` options that are forwarded to the job if it has a parameter with the same name.
_JOB_OPTIONS = ("target", "csv_dir", "redo", "term", "skip_refresh")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("bistrolake").setLevel(logging.INFO)
    if args.command == "list":
        summaries = {
            name: job.__doc__.splitlines()[0] for name, job in catalog.jobs().items()
        }
        sys.stdout.write(
            "".join(f"{name:<28}{summary}\n" for name, summary in summaries.items())
        )
        return 0
    if args.command == "search":
        return _search(spark or build_session(), args)

    job = catalog.jobs()[args.job]
    options = {
        name: getattr(args, name) for name in _JOB_OPTIONS if getattr(args, name)
    }
    _, _, *parameters = inspect.signature(job).parameters.values()
    for name in options.keys() - {parameter.name for parameter in parameters}:
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    for parameter in parameters:
        if parameter.default is parameter.empty and parameter.name not in options:
            parser.error(f"{args.job} needs --{parameter.name.replace('_', '-')}")
    result_df = job(spark or build_session(), args.source, **options)
    _write_or_show(result_df, args)
    is_quality_report = {"check_name", "status"} <= set(result_df.columns)
    return (
        CHECKS_FAILED if is_quality_report and not quality.has_passed(result_df) else 0
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse.open(spark, args.target)
    dimension_df = warehouse.dimension.read()
    matches_df = search.search(
        dimension_df,
        warehouse.hours.read(),
        cities=args.city,
        categories=args.category,
        transactions=args.transaction,
        day=args.day,
        at_time=args.at,
        carry_overnight=args.carry_overnight,
    )
    kpis = search.format_kpis(search.compute_kpis(matches_df, dimension_df)).first()
    print(
        f"{kpis.subtitle}; rating {kpis.rating_text}; "
        f"popularity {kpis.popularity_text}; cities {kpis.n_cities}"
    )
    if args.locate:
        result_df = maps.marker_labels(search.lookup_listing(dimension_df, args.locate))
    elif args.view == "markers":
        result_df = maps.marker_labels(matches_df)
    elif args.view == "clusters":
        result_df = maps.cluster_points(matches_df)
    elif args.view == "facets":
        result_df = search.build_facet_options(dimension_df)
    else:
        limit = None if args.output else args.rows
        result_df = search.rank_by_popularity(
            search.build_result_table(matches_df), limit
        )
    _write_or_show(result_df, args)
    return 0


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _parse_time_of_day(text: str) -> int:
    parsed_time = time.fromisoformat(text)
    return parsed_time.hour * 3600 + parsed_time.minute * 60 + parsed_time.second


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", help="new folder for the whole result, as Parquet")
    common.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="bistrolake")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show all jobs")

    run = commands.add_parser(
        "run", parents=[common], help="run a job; exit 1 if a check fails"
    )
    run.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    run.add_argument("--source", required=True, help="folder that the job reads")
    run.add_argument("--target", help="warehouse folder, for jobs that publish tables")
    run.add_argument(
        "--csv-dir", help="folder of the hand-kept lookups, for apply_lookup_edits"
    )
    run.add_argument("--term", help="what to search for, for plan_page_requests")
    run.add_argument(
        "--skip-refresh",
        action="store_true",
        help="use the marts as they are, for serve_dashboard",
    )
    run.add_argument(
        "--redo",
        action="append",
        type=date.fromisoformat,
        help="first day of a quarter to rebuild, for quarterly_backfill",
    )

    search_cmd = commands.add_parser(
        "search", parents=[common], help="search the published marts"
    )
    search_cmd.add_argument("--target", required=True, help="warehouse folder")
    for facet in search.FACETS:
        search_cmd.add_argument(
            f"--{facet}", action="append", help="repeat to allow several"
        )
    search_cmd.add_argument(
        "--day", choices=DAY_NAMES, help="only restaurants open on this day"
    )
    search_cmd.add_argument(
        "--at", type=_parse_time_of_day, metavar="HH:MM", help="default 19:00"
    )
    search_cmd.add_argument(
        "--carry-overnight",
        action="store_true",
        help="count hours past midnight on the next day",
    )
    search_cmd.add_argument(
        "--view", choices=("table", "markers", "clusters", "facets"), default="table"
    )
    search_cmd.add_argument(
        "--locate", metavar="ID", help="show this restaurant, whatever the filters"
    )
    return parser
