"""Run a forecasting job. Scheduling is handled externally."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from tillcast.functions.dates import month_range, utc_today
from tillcast.operators.accuracy import select_holdout
from tillcast.plans import (
    assistant,
    layers,
    modelling,
    monthly,
    planning,
    registry,
    track_record,
)
from tillcast.plans.bootstrap import attach, bootstrap
from tillcast.plans.collect import COLLECTORS, collect
from tillcast.plans.onboarding import onboard
from tillcast.plans.publish import publish
from tillcast.session import build_session
from tillcast.sources import files, tables
from tillcast.sources.downloads import Downloads
from tillcast.sources.inputs import stream_input
from tillcast.sources.landing import Landing
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.assistant import log_calls, track_sessions
from tillcast.streaming.drift import monitor_drift
from tillcast.streaming.retail import ingest, reject_update, upsert_panel

# Maps each streamable input table to the job that consumes it.
STREAMING_JOBS = {
    "retail_landing": upsert_panel,
    "prediction_history": monitor_drift,
    "tool_calls": log_calls,
    "agent_exchanges": track_sessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        _query(spark, args)
    else:
        args.job(Warehouse(spark, args.warehouse, args.buckets), args)


def _bootstrap(warehouse: Warehouse, _: Namespace) -> None:
    """Create any missing layers and tables."""
    bootstrap(warehouse).show(truncate=False)


def _collect(warehouse: Warehouse, args: Namespace) -> None:
    """Convert downloads to landing files."""
    for feed in args.feeds:
        collect(
            feed,
            Downloads(warehouse.spark, args.downloads, args.segment),
            _build_landing(warehouse, args),
        )


def _onboard(warehouse: Warehouse, args: Namespace) -> None:
    """Build the bronze, silver and gold layers from the available downloads."""
    downloads = Downloads(warehouse.spark, args.downloads, args.segment, optional=True)
    onboard(downloads, _build_landing(warehouse, args), warehouse).show(truncate=False)


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Run the monthly refresh."""
    refresh_options = {
        "allow_retraining": not args.keep_champion,
        "settle_overrides": args.settle,
    }
    monthly.refresh(
        _build_landing(warehouse, args), warehouse, args.run_date, **refresh_options
    ).show(vertical=True)


def _close_month(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh with the current champion model, reconcile overrides with actuals and write the planning forecasts."""
    planning.close_month(_build_landing(warehouse, args), warehouse, args.run_date)
    planning.build_planning_feed(warehouse).show(truncate=False)


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill forecasts for past monthly runs using the champion model."""
    bronze_df = warehouse.read(tables.BRONZE_RETAIL)
    champion = registry.load_champion(warehouse)
    track_record.replay_runs(
        warehouse, bronze_df, champion, month_range(args.first_run, args.run_date)
    )


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL statement against the warehouse's tables and table functions."""
    attach(warehouse)
    warehouse.spark.sql(args.statement).show(truncate=False)


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Stream new retail landing files through the data quality rules."""
    ingest(_build_landing(warehouse, args), warehouse, args.run_date)


def _reject(warehouse: Warehouse, args: Namespace) -> None:
    """Reject a failed micro-batch so that `ingest` can skip it."""
    reject_update(warehouse, args.update_id, args.reason)


def _follow(warehouse: Warehouse, args: Namespace) -> None:
    """Stream an input table's new files into the panel, drift, tool call log or session tables."""
    STREAMING_JOBS[args.table](
        stream_input(warehouse.spark, args.folder, args.table), warehouse
    )


def _register(warehouse: Warehouse, args: Namespace) -> None:
    """Register a stored model table as the champion model."""
    registry.register_champion(
        warehouse, files.qualify_path(warehouse.spark, args.model)
    ).show(truncate=False)


def _baselines(warehouse: Warehouse, _: Namespace) -> None:
    """Evaluate the naive baseline forecasts and record their metrics."""
    modelling.score_baselines(warehouse, warehouse.read(tables.GOLD_FEATURES)).show(
        truncate=False
    )


def _retrain(warehouse: Warehouse, _: Namespace) -> None:
    """Train, promote and explain a model regardless of the drift check result."""
    modelling.retrain(warehouse, warehouse.read(tables.GOLD_FEATURES))


def _assess(warehouse: Warehouse, _: Namespace) -> None:
    """Compute holdout accuracy and feature importance for the current champion model."""
    features_df = warehouse.read(tables.GOLD_FEATURES)
    champion = registry.load_champion(warehouse)
    modelling.measure_accuracy(
        warehouse, champion.score(select_holdout(features_df))
    ).show(truncate=False)
    modelling.explain(warehouse, features_df, champion)


def _try_signals(warehouse: Warehouse, _: Namespace) -> None:
    """Enrich the features with external signals and evaluate whether they improve accuracy."""
    layers.enrich_gold(
        warehouse,
        warehouse.read(tables.GOLD_FEATURES),
        warehouse.read(tables.SILVER_SIGNALS),
    )
    modelling.evaluate_signals(
        warehouse, warehouse.read(tables.ENRICHED_FEATURES)
    ).show(truncate=False)


def _settle(warehouse: Warehouse, _: Namespace) -> None:
    """Update pending overrides with actuals."""
    track_record.settle_overrides(
        warehouse, warehouse.read(tables.SILVER_RETAIL)
    ).groupBy("outcome").count().show()


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Write the champion model's forecasts as JSON documents."""
    publish(
        warehouse.read(tables.GOLD_FEATURES),
        registry.load_champion(warehouse),
        warehouse.read(tables.ACCURACY, optional=True),
        warehouse.read(tables.PREDICTIONS, optional=True),
        args.run_date,
        args.output,
    )


def _score_answers(warehouse: Warehouse, args: Namespace) -> None:
    """Score the assistant's answers to open-ended questions with an LLM judge."""
    assistant.score_open_answers(
        warehouse, warehouse.read(tables.EXCHANGES), resolve_name(args.connect)
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder."""
    result_df = resolve_name(f"tillcast.queries.{args.name}")(spark, args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_landing(warehouse: Warehouse, args: Namespace) -> Landing:
    folder = args.landing or warehouse.landing.folder
    return Landing(warehouse.spark, folder, not args.single_line, args.landed_segment)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    landing_options = ArgumentParser(add_help=False)
    landing_options.add_argument(
        "--landing", help="landing folder (default: `landing` in the warehouse)"
    )
    landing_options.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so split large files",
    )
    landing_options.add_argument(
        "--landed-segment",
        type=int,
        help="segment of landed files that have no such column",
    )
    download_options = ArgumentParser(add_help=False)
    download_options.add_argument(
        "--segment", type=int, help="segment of downloads that have no such column"
    )
    date_options = ArgumentParser(add_help=False)
    date_options.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=utc_today(),
        help="default: today in UTC",
    )

    def add_job(
        name: str,
        handler: Callable[[Warehouse, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument("warehouse", help="root folder of the warehouse")
        subparser.add_argument(
            "--buckets", type=int, help="buckets of segments, if the warehouse is new"
        )
        subparser.set_defaults(job=handler)
        return subparser

    add_job("bootstrap", _bootstrap)
    collect_parser = add_job("collect", _collect, landing_options, download_options)
    collect_parser.add_argument("downloads", help="folder of the downloaded archives")
    collect_parser.add_argument(
        "--feeds", nargs="+", choices=list(COLLECTORS), default=list(COLLECTORS)
    )
    add_job("onboard", _onboard, landing_options, download_options).add_argument(
        "downloads", help="folder of the downloaded archives"
    )
    refresh_parser = add_job("refresh", _refresh, landing_options, date_options)
    refresh_parser.add_argument(
        "--keep-champion", action="store_true", help="never retrain"
    )
    refresh_parser.add_argument(
        "--settle", action="store_true", help="also settle pending overrides"
    )
    add_job("close-month", _close_month, landing_options, date_options)
    add_job("replay", _replay, date_options).add_argument(
        "first_run", type=date.fromisoformat, help="date of the first run"
    )
    add_job("sql", _sql).add_argument(
        "statement", help="such as `SELECT * FROM get_data_freshness()`"
    )
    add_job("ingest", _ingest, landing_options, date_options)
    reject_parser = add_job("reject", _reject)
    reject_parser.add_argument("update_id", type=int, help="as named in the failure")
    reject_parser.add_argument("reason", help="for the decision log")
    follow_parser = add_job("follow", _follow)
    follow_parser.add_argument("folder", help="folder of the input tables")
    follow_parser.add_argument("table", choices=list(STREAMING_JOBS))
    add_job("register", _register).add_argument(
        "model", help="Parquet table with one row per tree"
    )
    add_job("baselines", _baselines)
    add_job("retrain", _retrain)
    add_job("assess", _assess)
    add_job("try-signals", _try_signals)
    add_job("settle", _settle)
    add_job("publish", _publish, date_options).add_argument(
        "output", help="folder for the documents"
    )
    add_job("score-answers", _score_answers).add_argument(
        "connect", help="`module:function` that connects to the model"
    )

    query_parser = subparsers.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    query_parser.add_argument(
        "name", help="topic and query, such as forecasts.forecast_next_month"
    )
    query_parser.add_argument("folder", help="folder of the input tables")
    query_parser.add_argument(
        "--output", help="write Parquet here instead of showing the first rows"
    )
    return parser
