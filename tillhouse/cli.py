"""Clean a marketplace's exports, build and check its star schema, and report on it."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.gold import run_modelling
from tillhouse.jobs.publishing import (
    GATES,
    Destination,
    load_gold,
    publish_tables,
    release_if_sound,
)
from tillhouse.jobs.refresh import refresh
from tillhouse.jobs.silver import run_cleaning
from tillhouse.jobs.updates import apply_updates
from tillhouse.jobs.validation import check_lake
from tillhouse.plans.lake import Lake
from tillhouse.plans.layers import GOLD, LAYERS, SILVER
from tillhouse.quality.runner import get_failed_checks, summarize
from tillhouse.runtime.session import build_session, map_concurrently
from tillhouse.sources.csv import write_csv
from tillhouse.sources.raw import RawSource
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.alerts import OverdueOrders
from tillhouse.streaming.customers import CustomerFiles
from tillhouse.streaming.geolocation import ZipPositions
from tillhouse.streaming.reviews import DeliveryReviews, LatestReviews
from tillhouse.streaming.totals import CategoryRevenue, HourlyOrderActivity

# The login is read from the environment, because arguments are visible to other users.
CREDENTIAL_ENV_VARS = {"user": "TILLHOUSE_DB_USER", "password": "TILLHOUSE_DB_PASSWORD"}

STREAMING_JOBS = {
    job.name: job
    for job in (
        CategoryRevenue,
        CustomerFiles,
        DeliveryReviews,
        HourlyOrderActivity,
        LatestReviews,
        OverdueOrders,
        ZipPositions,
    )
}

MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the library that takes a session and ``data_dir``, by name."""
    found = {}
    for area in ("jobs", "reports", "models", "streaming"):
        package = import_module(f"tillhouse.{area}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(member).parameters.values()
                required = [p.name for p in parameters if p.default is p.empty]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    found[name] = member
    return found


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if checks failed or a release was blocked."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return (
        options.action(SparkSession.getActiveSession() or build_session(), options) or 0
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Rebuild silver and gold from the exports, check them, and optionally load a warehouse."""
    summary = refresh(
        spark,
        _source(spark, options),
        options.lake,
        _create_warehouse(options) if options.jdbc_url else None,
        resume=options.resume,
        profile=not options.no_profile,
        fail_on_violation=options.fail_on_violation,
    )
    _show(summary.orderBy("table_name"))


def _clean(spark: SparkSession, options: Options) -> None:
    """Profile and clean exports into silver tables."""
    source = _source(spark, options)
    lake = Lake(spark, options.lake)
    map_concurrently(
        spark, lambda name: run_cleaning(source, lake, name), options.tables
    )


def _model(spark: SparkSession, options: Options) -> None:
    """Build gold tables from the stored silver tables."""
    lake = Lake(spark, options.lake)
    map_concurrently(spark, lambda name: run_modelling(lake, name), options.tables)


def _validate(spark: SparkSession, options: Options) -> int:
    """Run the quality checks on stored tables."""
    report = check_lake(Lake(spark, options.lake), options.tables)
    _show(report.orderBy("check_no"))
    _show(summarize(report).orderBy("table_name"))
    return int(bool(get_failed_checks(report)))


def _publish(spark: SparkSession, options: Options) -> int:
    """Release the stored gold tables to readers if they pass a gate."""
    lake = Lake(spark, options.lake)
    report = check_lake(lake, GOLD)
    _show(report.orderBy("check_no"))
    destination = Destination(spark, options.to)
    return int(not release_if_sound(lake, report, GATES[options.gate], destination))


def _load(spark: SparkSession, options: Options) -> None:
    """Replace the gold tables in a SQL warehouse."""
    _show(load_gold(Lake(spark, options.lake), _create_warehouse(options)))


def _export(spark: SparkSession, options: Options) -> None:
    """Keep stored tables at fixed paths, as CSV and as Parquet, for other tools."""
    lake = Lake(spark, options.lake)
    publish_tables(
        spark, {name: lake.read(name) for name in options.tables}, options.to
    )


def _update(spark: SparkSession, options: Options) -> None:
    """Apply the export order_updates to the stored orders and facts."""
    apply_updates(
        Lake(spark, options.lake), _source(spark, options).read("order_updates")
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Query the stored tables in SQL."""
    Lake(spark, options.lake).register_views()
    _output_result(spark.sql(options.statement), options)


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current from the files that arrive in a folder."""
    job = STREAMING_JOBS[options.name](options.inbox, Lake(spark, options.lake))
    job.start(options.every).awaitTermination()


def _run(spark: SparkSession, options: Options) -> None:
    """Run a report, model or job by name, and show or export its result."""
    job = discover_jobs()[options.name]
    stores = "lake_dir" in inspect.signature(job).parameters
    result = job(spark, options.data, **({"lake_dir": options.lake} if stores else {}))
    _output_result(result, options)


def _source(spark: SparkSession, options: Options) -> RawSource:
    file_names = dict(assignment.split("=", 1) for assignment in options.file)
    return RawSource(
        spark, options.source, file_names, options.keep_empty, options.single_line
    )


def _create_warehouse(options: Options) -> Warehouse:
    login = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Warehouse(options.jdbc_url, login, options.connections, options.batch_size)


def _output_result(result: DataFrame, options: Options) -> None:
    if options.csv:
        write_csv(result, options.csv)
    else:
        _show(result)


def _show(frame: DataFrame) -> None:
    frame.show(MAX_DISPLAY_ROWS, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable, tables: Sequence[str] = ()
    ) -> Callable[..., argparse.Action]:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        sub.set_defaults(action=action)
        sub.add_argument(
            "--lake", required=action is not _run, help="folder of stored tables"
        )
        if tables:
            sub.add_argument("--tables", nargs="+", choices=tables, default=tables)
        return sub.add_argument

    def source_options(option: Callable[..., argparse.Action]) -> None:
        option("--source", required=True, help="folder of raw exports")
        option(
            "--file",
            nargs="+",
            default=[],
            metavar="EXPORT=FILE",
            help="other file names",
        )
        option(
            "--keep-empty",
            action="store_true",
            help="only unquoted empty fields are null",
        )
        option(
            "--single-line",
            nargs="+",
            default=[],
            metavar="EXPORT",
            help="exports without line breaks inside quotes, whose CSV files can be split",
        )

    def warehouse_options(
        option: Callable[..., argparse.Action], required: bool
    ) -> None:
        option("--jdbc-url", required=required, help="warehouse to load")
        option(
            "--connections",
            type=int,
            default=Warehouse.connections,
            help="writers per table",
        )
        option(
            "--batch-size",
            type=int,
            default=Warehouse.batch_size,
            help="rows per insert",
        )

    option = command(_refresh)
    source_options(option)
    warehouse_options(option, required=False)
    option(
        "--resume",
        action="store_true",
        help="finish the last refresh instead of a new one",
    )
    option(
        "--no-profile", action="store_true", help="add no figures to the audit trail"
    )
    option(
        "--fail-on-violation",
        action="store_true",
        help="stop before loading if a check fails",
    )

    source_options(command(_clean, list(SILVER)))
    command(_model, list(GOLD))
    command(_validate, list(LAYERS))

    option = command(_publish)
    option("--to", required=True, help="folder in which readers look up the release")
    option("--gate", choices=list(GATES), default="structural")

    source_options(command(_update))
    warehouse_options(command(_load), required=True)
    command(_export, list(LAYERS))("--to", required=True, help="folder for the exports")

    option = command(_sql)
    option("statement")
    option("--csv", help="export the whole result to this folder")

    option = command(_stream)
    option("name", choices=list(STREAMING_JOBS))
    option("--inbox", required=True, help="folder in which files arrive")
    option("--every", help="such as '1 minute'; without it, stop once caught up")

    option = command(_run)
    option(
        "name",
        choices=list(discover_jobs()),
        metavar="NAME",
        help="see the list command",
    )
    option("--data", required=True, help="folder of raw exports, or a refreshed lake")
    option("--csv", help="export the result to this folder")

    commands.add_parser("list", help="List what the run command can run.")
    return parser
