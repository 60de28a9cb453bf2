"""CLI for the sales analytics jobs. Cluster settings come from `spark-submit` or Spark's defaults."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import JOBS
from tallyhouse.curation import ledger, sales
from tallyhouse.curation.rules import ValidationRules
from tallyhouse.maintenance import landing, merging
from tallyhouse.plans import pages
from tallyhouse.plans.filters import SalesFilter
from tallyhouse.plans.serving import PAGES, VIEWS, ServedSales
from tallyhouse.schemas import DIMENSIONS, FEED_SCHEMA, enforce_schema
from tallyhouse.session import session_builder
from tallyhouse.sources import parquet
from tallyhouse.sources.published import iter_json_chunks, check_no_path_overlap
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import raw_transactions
from tallyhouse.streaming import feed, steps

STREAMS = {
    "curate": steps.curate_messages,
    "current": steps.track_current_sales,
    "trend": steps.track_trend,
    "hourly": steps.count_hourly_statuses,
    "customers": steps.track_customers,
    "health": steps.watch_health,
    "returns": steps.match_returns,
}
_DEFAULT_DISPLAY_ROWS = 100
# Options passed to a job as keyword arguments of the same name.
_JOB_OPTIONS = {
    "output": (str, "where the job keeps its table or model"),
    "limit": (int, "length of a ranking"),
    "sort_by": (str, "revenue, profit or units_sold"),
    "cutoff": (str, "first day that a model does not learn from"),
    "as_of": (str, "day at whose start past figures are taken"),
    "seed": (int, "seed of a sample, clustering or trial export"),
    "lines": (int, "length of a trial export"),
    "first_month": (str, "first month of a backfill, yyyy-MM"),
    "last_month": (str, "last month of a backfill, yyyy-MM"),
    "ledger_region": (str, "region of the ledger report, spelt exactly"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for an invalid argument or a missing source."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 2
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a job on a data directory."""
    job = JOBS[arguments.job]
    options = _get_provided_options(arguments, _JOB_OPTIONS)
    for name, dataclass_type in {
        "filters": SalesFilter,
        "rules": ValidationRules,
    }.items():
        if _get_provided_options(
            arguments, [field.name for field in fields(dataclass_type)]
        ):
            options[name] = _build_dataclass_from_args(dataclass_type, arguments)
    _validate_options(arguments.job, job, options)
    _output_result(job(_get_spark_session(), arguments.data, **options), arguments)


def _load_exports(arguments: argparse.Namespace) -> None:
    """Clean CSV exports, then publish them as Parquet partitioned by region and category or initialize a store."""
    spark = _get_spark_session()
    rules = _build_dataclass_from_args(ValidationRules, arguments)
    extra_raw_df = (
        raw_transactions(spark, arguments.data, every_line=False)
        if arguments.data
        else None
    )
    cleaned_df = sales.clean_exports(spark, arguments.source, rules, extra_raw_df)
    if arguments.store:
        print(
            f"Stored {merging.initialize_sales_store(Store(spark, arguments.store), cleaned_df)} sales lines"
        )
        return
    for source in filter(None, (arguments.source, arguments.data)):
        check_no_path_overlap(spark, source, arguments.output)
    print(f"Published {sales.publish_sales(cleaned_df, arguments.output)} sales lines")


def _merge_messages(arguments: argparse.Namespace) -> None:
    """Upsert new and corrected transactions from feed messages into a store's sales."""
    store = Store(_get_spark_session(), arguments.store)
    if not merging.has_sales(store):
        raise FileNotFoundError(f"No sales are stored in {store.path}")
    messages_df = enforce_schema(
        parquet.read(store.spark, arguments.source), FEED_SCHEMA
    )
    counts = merging.merge_feed(
        store, messages_df, _build_dataclass_from_args(ValidationRules, arguments)
    )
    print(f"Inserted {counts.inserted} transactions and updated {counts.updated}")


def _serve_view(arguments: argparse.Namespace) -> None:
    """Serve a view from published sales or a store, without cleaning the data again."""
    options = _get_provided_options(arguments, ["limit", "sort_by"])
    _validate_options(arguments.view, VIEWS[arguments.view], options)
    _output_result(
        _open_served_sales(arguments).view(
            arguments.view,
            _build_dataclass_from_args(SalesFilter, arguments),
            **options,
        ),
        arguments,
    )


def _print_page(arguments: argparse.Namespace) -> None:
    """Print a dashboard page as JSON, from published sales or a store."""
    options = _get_provided_options(arguments, ["sort_by"])
    _validate_options(arguments.page, PAGES[arguments.page], options)
    page = _open_served_sales(arguments).page(
        arguments.page, _build_dataclass_from_args(SalesFilter, arguments), **options
    )
    print(
        pages.dashboard_json(page)
        if arguments.page == "dashboard"
        else pages.page_json(page)
    )


def _publish_ledger(arguments: argparse.Namespace) -> None:
    """Price a ledger CSV and publish it as Parquet partitioned by region and category."""
    count = ledger.publish_ledger_csv(
        _get_spark_session(),
        arguments.source,
        arguments.output,
        multiline=arguments.multiline,
    )
    print(f"Published {count} ledger entries")


def _load_new_exports(arguments: argparse.Namespace) -> None:
    """Merge new CSV exports from a landing directory into a store."""
    count = landing.load_new_files(
        Store(_get_spark_session(), arguments.store),
        arguments.source,
        _build_dataclass_from_args(ValidationRules, arguments),
    )
    print(f"Loaded {count} new files")


def _follow_feed(arguments: argparse.Namespace) -> None:
    """Stream feed messages from a directory to keep a store up to date."""
    store = Store(_get_spark_session(), arguments.store)
    step = STREAMS[arguments.stream]
    if step is steps.track_trend and steps.TREND_TABLE not in store:
        if not arguments.sales:
            raise ValueError(
                "A new trend starts from published sales; name them with --sales"
            )
        steps.seed_trend(
            store, sales.read_published_sales(store.spark, arguments.sales)
        )
    feed.start(
        feed.read_feed_stream(store.spark, arguments.source),
        store,
        step,
        arguments.interval,
    ).awaitTermination()


def _show_table(arguments: argparse.Namespace) -> None:
    """Read a table from a store."""
    _output_result(
        Store(_get_spark_session(), arguments.store).read(arguments.table), arguments
    )


def _compact_table(arguments: argparse.Namespace) -> None:
    """Compact a stored table into a single directory and list the unused directories."""
    store = Store(_get_spark_session(), arguments.store)
    with store.transaction():
        store.compact(arguments.table)
    print(*store.unused_folders(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    filter_parser, rules_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    for name in ("start_date", "end_date"):
        filter_parser.add_argument(_format_flag(name), help="inclusive, yyyy-MM-dd")
    for name in DIMENSIONS:
        filter_parser.add_argument(
            _format_flag(name),
            nargs="+",
            help="keep the sales with any of these values",
        )
    for name in ("segments", "channels", "statuses"):
        rules_parser.add_argument(
            _format_flag(name), nargs="+", help="all allowed values"
        )
    for name in ("max_discount", "max_cost_ratio"):
        rules_parser.add_argument(
            _format_flag(name), type=Decimal, help="limit of a valid line"
        )
    output_parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows",
        type=int,
        help=f"rows to show; without it all as JSON, or {_DEFAULT_DISPLAY_ROWS} as a table",
    )
    output_parser.add_argument(
        "--json",
        action="store_true",
        help="show them as JSON, with amounts to two places",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *path_options: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        for option in path_options:
            subparser.add_argument(_format_flag(option), required=True, metavar="PATH")
        return subparser

    add_command("list", _list_jobs)
    run_parser = add_command(
        "run", _run_job, "data", parents=[filter_parser, rules_parser, output_parser]
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    for name, (option_type, help_text) in _JOB_OPTIONS.items():
        run_parser.add_argument(_format_flag(name), type=option_type, help=help_text)
    load_parser = add_command(
        "load",
        _load_exports,
        "source",
        parents=[rules_parser, _build_exclusive_path_parser("output", "store")],
    )
    load_parser.add_argument(
        "--data",
        metavar="PATH",
        help="a data folder whose raw lines are cleaned with the exports",
    )
    add_command("merge", _merge_messages, "source", "store", parents=[rules_parser])
    view_parser = add_command(
        "view",
        _serve_view,
        parents=[
            _build_exclusive_path_parser("sales", "store"),
            filter_parser,
            output_parser,
        ],
    )
    view_parser.add_argument(
        "view", choices=VIEWS, metavar="VIEW", help=", ".join(VIEWS)
    )
    for name in ("limit", "sort_by"):
        view_parser.add_argument(
            _format_flag(name), type=_JOB_OPTIONS[name][0], help=_JOB_OPTIONS[name][1]
        )
    page_parser = add_command(
        "page",
        _print_page,
        parents=[_build_exclusive_path_parser("sales", "store"), filter_parser],
    )
    page_parser.add_argument("page", choices=PAGES)
    page_parser.add_argument("--sort-by", help="measure of the product table")
    ledger_parser = add_command("publish-ledger", _publish_ledger, "source", "output")
    ledger_parser.add_argument(
        "--multiline", action="store_true", help="quoted cells may hold line breaks"
    )
    add_command(
        "load-new", _load_new_exports, "source", "store", parents=[rules_parser]
    )
    follow_parser = add_command("follow", _follow_feed, "source", "store")
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    follow_parser.add_argument(
        "--sales", metavar="PATH", help="published sales from which a new trend starts"
    )
    add_command("show", _show_table, "store", parents=[output_parser]).add_argument(
        "table"
    )
    add_command("compact", _compact_table, "store").add_argument("table")
    return parser


def _build_exclusive_path_parser(*path_options: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_mutually_exclusive_group(required=True)
    for option in path_options:
        group.add_argument(_format_flag(option), metavar="PATH")
    return parser


def _open_served_sales(arguments: argparse.Namespace) -> ServedSales:
    if arguments.store:
        return ServedSales.stored(Store(_get_spark_session(), arguments.store))
    return ServedSales.published(_get_spark_session(), arguments.sales)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_provided_options(arguments: argparse.Namespace, names) -> dict:
    values = {name: getattr(arguments, name) for name in names}
    return {
        name: tuple(value) if type(value) is list else value
        for name, value in values.items()
        if value is not None
    }


def _build_dataclass_from_args(dataclass_type: type, arguments: argparse.Namespace):
    return dataclass_type(
        **_get_provided_options(
            arguments, [field.name for field in fields(dataclass_type)]
        )
    )


def _validate_options(name: str, function: Callable, options: dict) -> None:
    if unknown_options := sorted(
        options.keys() - inspect.signature(function).parameters.keys()
    ):
        raise ValueError(f"{name} takes no {' or '.join(unknown_options)}")


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result_df.write.parquet(arguments.save)
    elif arguments.json:
        sys.stdout.writelines(
            iter_json_chunks(
                result_df if arguments.rows is None else result_df.limit(arguments.rows)
            )
        )
        print()
    else:
        result_df.show(
            _DEFAULT_DISPLAY_ROWS if arguments.rows is None else arguments.rows,
            truncate=False,
        )
