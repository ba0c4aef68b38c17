"""Forecast weekly demand and measure delivery lead times."""

import logging
import sys
import tomllib
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from shelfcast import queries
from shelfcast.errors import ShelfcastError
from shelfcast.functions.periods import Calendar
from shelfcast.names import BASE_MODELS, STACKED_MODEL
from shelfcast.operators.accuracy import get_latest_forecasts
from shelfcast.operators.cleaning import clean_catalog
from shelfcast.plans.cycle import run_cycle
from shelfcast.plans.features import Features, write_snapshot
from shelfcast.plans.forecast import run_forecast, score_with_saved
from shelfcast.plans.inputs import write_holdout_split, prepare_inputs
from shelfcast.plans.lead_time_report import export_lead_times
from shelfcast.plans.store import refresh_store, updated_by
from shelfcast.session import build_session
from shelfcast.settings import (
    PRODUCTION_SETTINGS,
    ArrivalMonths,
    ForecastSettings,
    Weeks,
    apply_overrides,
)
from shelfcast.sources.schemas import EXPORT_LINES, ORDER_FACTS, RECEIPT_LOG, TABLES
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import CsvFormat, Tables
from shelfcast.streaming.orders import (
    ForecastErrorsJob,
    OrderIngestJob,
    SeriesLagsJob,
    WeeklyDemandJob,
)
from shelfcast.streaming.receipts import LeadTimeStatisticsJob
from shelfcast.streaming.sources import read_stream

# The columns of the files that each streaming job takes.
_STREAM_SOURCES = {
    "order-ingest": EXPORT_LINES,
    "weekly-demand": ORDER_FACTS,
    "series-lags": ORDER_FACTS,
    "errors": ORDER_FACTS,
    "lead-times": RECEIPT_LOG,
}


def forecast(tables: Tables, options: Namespace) -> None:
    """Fit the models, score them and publish their forecasts of the holdout week."""
    run_forecast(tables, options.output, _build_forecast_settings(options))


def cycle(tables: Tables, options: Namespace) -> None:
    """Take in new exports, refresh the catalogue and the lead times, refit, and forecast the coming week."""
    run_cycle(
        tables, options.output, options.run_time, _build_forecast_settings(options)
    )


def snapshot(tables: Tables, options: Namespace) -> None:
    """Save the train, validation and test rows without fitting a model."""
    write_snapshot(
        Features(tables, _build_forecast_settings(options).features), options.output
    )


def score(tables: Tables, options: Namespace) -> None:
    """Forecast the holdout week with a saved model, before any of its orders are known."""
    rows = Features(tables, _build_forecast_settings(options).features).coming_week()
    score_with_saved(rows, options.fitted, options.model, options.output)


def prepare(tables: Tables, options: Namespace) -> None:
    """Write the orders, the catalogue and the lead times as typed tables."""
    prepare_inputs(tables, options.output, _calendar(options)).show()


def cut(tables: Tables, options: Namespace) -> None:
    """Cut the raw order log into history and holdout files."""
    write_holdout_split(
        tables["order_log"], options.output, options.week, _calendar(options)
    )


def lead_times(tables: Tables, options: Namespace) -> None:
    """Export lead-time statistics per manufacturer and warehouse."""
    export_lead_times(
        tables["receipt_log"], options.output, ArrivalMonths(*options.months)
    )


def refresh(tables: Tables, options: Namespace) -> None:
    """Load newer exports into a store, and update its catalogue, lead times, demand and panel."""
    refresh_store(
        tables, options.output, ArrivalMonths(*options.months), _calendar(options)
    )


def stream(tables: Tables, options: Namespace) -> None:
    """Keep a table up to date from Parquet files that land in a folder."""
    match options.job:
        case "order-ingest":
            job = OrderIngestJob(tables.spark, options.output, _calendar(options))
        case "weekly-demand":
            job = WeeklyDemandJob(
                options.output,
                clean_catalog(tables["item_catalog"]),
                calendar=_calendar(options),
            )
        case "series-lags":
            job = SeriesLagsJob(
                options.output,
                clean_catalog(tables["item_catalog"]),
                calendar=_calendar(options),
            )
        case "errors":
            job = ForecastErrorsJob(
                options.output,
                get_latest_forecasts(tables["issued_forecasts"]),
                _calendar(options),
            )
        case "lead-times":
            job = LeadTimeStatisticsJob(tables.spark, options.output)
    arriving = read_stream(
        tables.spark,
        options.landing,
        _STREAM_SOURCES[options.job],
        options.files_per_batch,
    )
    job.start(arriving, options.interval).awaitTermination()


def query(tables: Tables, options: Namespace) -> None:
    """Run a ready-made query, and store its result or else show its first rows."""
    result = queries.get_query_registry()[options.name](tables.spark, options.tables)
    if options.output:
        StoredTable(tables.spark, options.output, file_format=options.format).replace(
            result
        )
    else:
        result.show(truncate=False)


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        options.command(_resolve_tables(options), options)
    except ShelfcastError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("shelfcast", description=__doc__)
    parser.set_defaults(
        table=[], separator=None, single_lines=False, store=None, weeks=None
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Tables, Namespace], None], *groups: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=groups
        )
        added.add_argument(
            "--master", help="the Spark master, if spark-submit has not set one"
        )
        added.set_defaults(command=command)
        return added

    job = ArgumentParser(add_help=False)
    job.add_argument(
        "--tables",
        metavar="FOLDER",
        help="the folder that holds each raw table as NAME.parquet",
    )
    job.add_argument(
        "--table",
        metavar="NAME=PATH",
        type=_table_path,
        action="append",
        default=[],
        help="a table's own path(s)",
    )
    job.add_argument(
        "--separator",
        help="the separator of tables that are CSV files (default: a comma)",
    )
    job.add_argument(
        "--single-lines",
        action="store_true",
        help="no CSV field spans lines, so files can be split",
    )
    job.add_argument(
        "--continuous-weeks",
        action=BooleanOptionalAction,
        help="number weeks without jumps at New Year (default: only in `cycle`)",
    )
    job.add_argument(
        "--base-year", type=int, default=Calendar().base_year, help="the year of week 1"
    )
    job.add_argument(
        "--output", metavar="FOLDER", required=True, help="where the results go"
    )

    models = ArgumentParser(add_help=False)
    models.add_argument(
        "--production",
        action="store_true",
        help="keep incomplete orders and trim by percentiles",
    )
    models.add_argument(
        "--narrow", action="store_true", help="round the snapshot into small types"
    )
    models.add_argument(
        "--settings",
        metavar="FILE",
        type=Path,
        help="a TOML file of changes to the settings",
    )

    history = ArgumentParser(add_help=False)
    history.add_argument(
        "--weeks",
        nargs=4,
        type=int,
        metavar=("FIRST", "LAST_TRAIN", "LAST_VALIDATION", "HOLDOUT"),
    )
    history.add_argument(
        "--store",
        metavar="FOLDER",
        help="take in the updates that `refresh` keeps in this folder",
    )

    months = ArgumentParser(add_help=False)
    months.add_argument(
        "--months",
        nargs=2,
        type=_month,
        default=[],
        metavar="YYYY-MM",
        help="first and last arrival",
    )

    add(forecast, job, models, history)
    add(cycle, job, models).add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="an ISO day or time (default: that of the latest order export)",
    )
    add(snapshot, job, models, history)
    scoring = add(score, job, models, history)
    scoring.add_argument(
        "--fitted",
        metavar="FOLDER",
        required=True,
        help="the output of an earlier forecast",
    )
    scoring.add_argument(
        "--model", choices=[*BASE_MODELS, STACKED_MODEL], default="ridge"
    )
    add(prepare, job)
    add(cut, job).add_argument(
        "--week", type=int, default=Weeks().holdout, help="the last full week"
    )
    add(lead_times, job, months)
    add(refresh, job, months)
    streaming = add(stream, job)
    streaming.add_argument("job", choices=_STREAM_SOURCES)
    streaming.add_argument(
        "--landing", metavar="FOLDER", required=True, help="where the files land"
    )
    streaming.add_argument(
        "--interval",
        help="such as '5 minutes' (default: take what has landed and stop)",
    )
    streaming.add_argument("--files-per-batch", type=int)
    asking = add(query)
    asking.add_argument(
        "name",
        choices=sorted(queries.get_query_registry()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    asking.add_argument("--tables", metavar="FOLDER", required=True)
    asking.add_argument("--output", metavar="FOLDER")
    asking.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    return parser


def _resolve_tables(options: Namespace) -> Tables:
    paths = defaultdict(list)
    for name, path in options.table:
        paths[name].append(path)
    is_csv = options.separator or options.single_lines
    csv = (
        CsvFormat(options.separator or ",", not options.single_lines)
        if is_csv
        else None
    )
    tables = Tables(build_session(options.master), options.tables, paths, csv)
    return updated_by(tables, options.store) if options.store else tables


def _calendar(options: Namespace) -> Calendar:
    chosen = options.continuous_weeks
    return Calendar(
        options.command is cycle if chosen is None else chosen, options.base_year
    )


def _build_forecast_settings(options: Namespace) -> ForecastSettings:
    settings = PRODUCTION_SETTINGS if options.production else ForecastSettings()
    features = replace(
        settings.features, calendar=_calendar(options), narrow=options.narrow
    )
    settings = replace(settings, features=features)
    if options.settings:
        settings = apply_overrides(
            settings, tomllib.loads(options.settings.read_text(encoding="utf-8"))
        )
    if options.weeks:
        settings = replace(
            settings, features=replace(settings.features, weeks=Weeks(*options.weeks))
        )
    return settings


def _table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLES or not path:
        raise ArgumentTypeError(
            f"expected NAME=PATH, with one of the names {', '.join(TABLES)}"
        )
    return name, path


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
