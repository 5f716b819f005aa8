"""Run built-in queries, batch jobs and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from txnrisk.jobs import export, feature_tables, promotion
from txnrisk.jobs.release import release_from_export
from txnrisk.jobs.scoring import write_scoring_responses
from txnrisk.models.trees import TreeModel
from txnrisk.plans import (
    cards,
    drift,
    feature_store,
    graph,
    ingestion,
    monitoring,
    sampling,
    scoring,
    training,
    velocity,
)
from txnrisk.session import build_session
from txnrisk.sources.hourly_chunks import payments_table
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import FolderTopic, KafkaTopic
from txnrisk.streaming.features import start_velocity, velocity_table
from txnrisk.streaming.runner import run, stop_request

QUERIES = {
    name: query
    for module in (
        ingestion,
        feature_store,
        velocity,
        cards,
        graph,
        sampling,
        training,
        scoring,
        drift,
        monitoring,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

_MAINTAINED_TABLES = {
    "payments": payments_table,
    "velocity": velocity_table,
    "rollup": feature_tables.hourly_stats_table,
}


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = QUERIES[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _stream_velocity(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream events from a topic into the velocity windows table."""
    if options.kafka:
        starting_offsets = "earliest" if options.backlog else "latest"
        messages = KafkaTopic(options.kafka).stream(
            spark, starting_offsets, max_records_per_batch=options.batch_limit
        )
    else:
        messages = FolderTopic(options.folder).stream(
            spark, max_files_per_batch=options.batch_limit
        )
    table = velocity_table(spark, options.table)
    with stop_request() as stop_requested:
        run(
            start_velocity(
                messages, table, options.checkpoint, live=not options.backlog
            ),
            until=stop_requested,
        )


def _refresh_rollup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the recent hours of the per-user rollup."""
    rollup_table = feature_tables.hourly_stats_table(spark, options.table)
    feature_tables.refresh_hourly_stats(
        rollup_table, read_table(spark, options.data, "payments"), options.now
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the last 30 days of payments and their stored features as CSV."""
    payments, windows = (
        read_table(spark, options.data, name) for name in ("payments", "velocity_store")
    )
    export.export_training_data(payments, windows, options.now, options.output)


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare a candidate model with the production model on a labelled Parquet or CSV holdout set."""
    candidate, baseline = (
        TreeModel.load(spark, *model_args)
        for model_args in (options.candidate, options.baseline)
    )
    promotion.compare_models(
        spark,
        candidate,
        baseline,
        options.holdout,
        options.report,
        multiline=options.multiline,
    )


def _promote(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register a saved model as the current serving model."""
    promotion.set_current_model(spark, options.registry, *options.model)


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a model on an export and promote it if it passes the comparison with the current model."""
    release_from_export(spark, options.export, options.output, options.registry)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the requests in a data directory with the current model."""
    model = promotion.load_current_model(spark, options.registry)
    if model is None:
        raise SystemExit(f"No model is marked as current in {options.registry}.")
    requests, windows = (
        read_table(spark, options.data, name)
        for name in ("score_requests", "velocity_store")
    )
    write_scoring_responses(requests, windows, model, options.output)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a maintained table's batches and print the directories that can be deleted afterwards."""
    for obsolete_dir in _MAINTAINED_TABLES[options.kind](
        spark, options.table
    ).compact():
        print(obsolete_dir)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnrisk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    query_subparsers = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    ).add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        query_parser = query_subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        query_parser.set_defaults(job=_run_query)
        query_parser.add_argument("--data", required=True, metavar="PATH")
        query_parser.add_argument(
            "--output",
            metavar="PATH",
            help="a new Parquet table; without it the first rows are shown",
        )

    stream_parser = add_command(
        "stream-velocity", _stream_velocity, "table", "checkpoint"
    )
    source_group = stream_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", metavar="SERVERS")
    source_group.add_argument("--folder", metavar="PATH")
    stream_parser.add_argument(
        "--batch-limit", type=int, help="the most Kafka records, or files, in one batch"
    )
    stream_parser.add_argument(
        "--backlog",
        action="store_true",
        help="take what is there, however late, and stop",
    )

    refresh_parser = add_command("refresh-rollup", _refresh_rollup, "data", "table")
    for job_parser in (
        refresh_parser,
        add_command("export", _export, "data", "output"),
    ):
        job_parser.add_argument(
            "--now",
            type=_instant,
            default=datetime.now(UTC),
            help="an ISO time; UTC if it has no zone",
        )

    compare_parser = add_command("compare", _compare, "holdout", "report")
    for role in ("candidate", "baseline"):
        compare_parser.add_argument(
            f"--{role}", nargs=2, required=True, metavar=("FOLDER", "NAME")
        )
    compare_parser.add_argument(
        "--no-multiline",
        dest="multiline",
        action="store_false",
        help="split large CSV files",
    )

    promote_parser = add_command("promote", _promote, "registry")
    promote_parser.add_argument(
        "--model", nargs=2, required=True, metavar=("FOLDER", "NAME")
    )
    add_command("release", _release, "export", "output", "registry")
    add_command("score", _score, "data", "output", "registry")
    add_command("compact", _compact, "table").add_argument(
        "--kind", required=True, choices=_MAINTAINED_TABLES
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    options.job(SparkSession.getActiveSession() or build_session(), options)
