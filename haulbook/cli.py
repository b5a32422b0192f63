"""Keep a fleet's telemetry history current, and report on it.

Secrets are read from the environment, never from arguments: HAULBOOK_SERVICE_TOKEN, HAULBOOK_REGISTRY_USER,
HAULBOOK_REGISTRY_PASSWORD, HAULBOOK_HISTORY_USER and HAULBOOK_HISTORY_PASSWORD.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.periods import get_sync_window
from haulbook.jobs.compaction import compact_history
from haulbook.jobs.database import DatabaseHistory
from haulbook.jobs.fetch import Fetcher
from haulbook.jobs.history import HistoryTarget, StoredHistory
from haulbook.jobs.sync import Sync
from haulbook.plans.catalog import get_all_plans
from haulbook.session import session_builder
from haulbook.sources.database import Database, read_database_registry
from haulbook.sources.dialects import Relation
from haulbook.sources.service import TelemetryService
from haulbook.sources.storage import list_obsolete_paths
from haulbook.sources.tables import Registry, read_registry, read_table

# Parsers for plan arguments, keyed by type annotation.
_PARSERS: dict[str, Callable[[str], Any]] = {
    "date": date.fromisoformat,
    "int": int,
    "float": float,
    "str": str,
    "Sequence[date]": lambda text: [date.fromisoformat(day) for day in text.split(",")],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("haulbook").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="haulbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    sync = subparsers.add_parser("sync", help="bring the history up to yesterday")
    sync.add_argument(
        "--output",
        required=True,
        help="folder for the history, raw answers and audit tables",
    )
    sync.add_argument(
        "--source-tag", required=True, help="stored as the source of every row written"
    )
    sync.add_argument(
        "--run-date",
        nargs="+",
        type=date.fromisoformat,
        default=[date.today()],
        help="default: today",
    )
    sync.add_argument(
        "--tables", help="folder of input tables, for whatever no URL is given for"
    )
    sync.add_argument("--endpoint", help="URL of the telemetry service")
    sync.add_argument(
        "--max-concurrency",
        type=int,
        default=TelemetryService.max_concurrency,
        help="requests at once",
    )
    sync.add_argument(
        "--refetch",
        action="store_true",
        help="ask again although these runs' answers are stored",
    )
    sync.add_argument(
        "--registry-url", help="JDBC URL of the database that holds the registry"
    )
    sync.add_argument(
        "--history-url", help="JDBC URL of the database that holds the history"
    )
    sync.add_argument(
        "--stage",
        help="a prepared staging table, for an account that may not create or delete",
    )
    sync.add_argument(
        "--layout",
        type=_layout,
        default={},
        help="JSON file of the databases' table and column names",
    )
    sync.set_defaults(command=_sync)

    run = subparsers.add_parser(
        "run", help="run a job or report over a folder of input tables"
    )
    run.add_argument("plan", choices=list(get_all_plans()), metavar="PLAN")
    run.add_argument("tables", help="folder of input tables")
    run.add_argument(
        "settings",
        nargs="*",
        metavar="NAME=VALUE",
        help="plan arguments, such as as_of=2024-01-20",
    )
    run.add_argument(
        "--save-to",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the jobs and reports").set_defaults(
        command=_list
    )

    stage = subparsers.add_parser(
        "create-stage",
        help="prepare a staging table in the database that holds the history",
    )
    stage.add_argument("history_url", help="JDBC URL of that database")
    stage.add_argument("stage", help="name of the new table")
    stage.set_defaults(command=_create_stage, layout={})

    compact = subparsers.add_parser(
        "compact", help="merge the small files of a stored history"
    )
    compact.add_argument("history", help="folder of the history")
    compact.set_defaults(command=_compact)

    superseded = subparsers.add_parser(
        "superseded",
        help="list the files and folders that a stored table no longer uses",
    )
    superseded.add_argument("table", help="folder of the table")
    superseded.set_defaults(command=_superseded)
    return parser


def _layout(path: str) -> dict[str, Relation]:
    return {
        table: Relation(**config)
        for table, config in json.loads(Path(path).read_text(encoding="utf-8")).items()
    }


def _build_database(url: str, role: str, layout: Mapping[str, Relation]) -> Database:
    credentials = {
        name: os.environ.get(f"HAULBOOK_{role}_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(
        url, {name: value for name, value in credentials.items() if value}, layout
    )


def _load_registry(spark: SparkSession, options: argparse.Namespace) -> Registry:
    if not options.registry_url:
        return read_registry(spark, options.tables)
    _, last_day = get_sync_window(max(options.run_date))
    return read_database_registry(
        spark,
        _build_database(options.registry_url, "REGISTRY", options.layout),
        last_day,
    )


def _get_response_source(
    spark: SparkSession, options: argparse.Namespace
) -> Fetcher | DataFrame:
    if not options.endpoint:
        return read_table(spark, options.tables, "api_responses")
    token = os.environ.get("HAULBOOK_SERVICE_TOKEN")
    if not token:
        raise SystemExit(
            "--endpoint needs the service's token in HAULBOOK_SERVICE_TOKEN"
        )
    service = TelemetryService(
        options.endpoint, token, max_concurrency=options.max_concurrency
    )
    fetcher = Fetcher(service, f"{options.output}/responses")
    if options.refetch:
        fetcher.forget(spark, options.run_date)
    return fetcher


def _get_history_target(
    spark: SparkSession, options: argparse.Namespace
) -> HistoryTarget:
    if not options.history_url:
        return StoredHistory(spark, f"{options.output}/history")
    return _build_database_history(options)


def _build_database_history(options: argparse.Namespace) -> DatabaseHistory:
    database = _build_database(options.history_url, "HISTORY", options.layout)
    return DatabaseHistory(database, "telemetry_history", stage=options.stage)


def _sync(options: argparse.Namespace) -> None:
    if not options.tables and not (options.registry_url and options.endpoint):
        raise SystemExit(
            "sync needs --tables unless both --registry-url and --endpoint are given"
        )
    spark = session_builder().getOrCreate()
    sources = _load_registry(spark, options), _get_response_source(spark, options)
    report = Sync(
        *sources,
        _get_history_target(spark, options),
        options.source_tag,
        options.output,
    ).catch_up(options.run_date)
    print(*report.windows, report, sep="\n")
    if report.failed_plates == report.active_vehicles > 0:
        raise SystemExit(
            f"No vehicle got a usable answer; see {options.output}/rejected_responses"
        )


def _parse_plan_arguments(
    plan: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, Any]:
    optional_params = [
        p
        for p in inspect.signature(plan).parameters.values()
        if p.default is not p.empty
    ]
    parsers = {
        p.name: parse
        for p in optional_params
        if (parse := _PARSERS.get(p.annotation.removesuffix(" | None")))
    }
    plan_kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parsers:
            raise SystemExit(
                f"{plan.__name__} has no setting {name!r}; it has: {', '.join(parsers) or 'none'}"
            )
        try:
            plan_kwargs[name] = parsers[name](raw_value)
        except ValueError as exc:
            raise SystemExit(f"{name}: {exc}") from exc
    return plan_kwargs


def _run(options: argparse.Namespace) -> None:
    plan = get_all_plans()[options.plan]
    plan_kwargs = _parse_plan_arguments(plan, options.settings)
    result_df = plan(session_builder().getOrCreate(), options.tables, **plan_kwargs)
    if options.save_to:
        result_df.write.parquet(options.save_to)
    else:
        result_df.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    for name, plan in get_all_plans().items():
        print(f"{name:32} {inspect.getdoc(plan).splitlines()[0]}")


def _create_stage(options: argparse.Namespace) -> None:
    _build_database_history(options).create_stage(session_builder().getOrCreate())


def _compact(options: argparse.Namespace) -> None:
    report_df = compact_history(
        StoredHistory(session_builder().getOrCreate(), options.history)
    )
    report_df.orderBy("year", "month").show(report_df.count())


def _superseded(options: argparse.Namespace) -> None:
    for path in list_obsolete_paths(session_builder().getOrCreate(), options.table):
        print(path)
