"""Command-line interface for running individual stages, a full refresh or a named query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.ingest.landing import LandedFiles, read_landing_folder
from quayside.lake import Lake
from quayside.plans import gold, models, publish, refresh, silver
from quayside.registry import discover_queries
from quayside.run import RunContext
from quayside.session import build_session
from quayside.sources.targets import JdbcTarget

JDBC_CONF_PREFIX = "spark.quayside.jdbc."

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and show its result or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    result = args.command(spark or build_session(args.master), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the latest bronze snapshots into new silver versions."""
    lake = Lake(spark, args.root, args.database)
    return silver.refresh_silver(
        _get_bronze_source(lake, args), lake.silver, RunContext.start(args.run_id)
    )


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Aggregate the latest silver versions into new gold versions."""
    lake = Lake(spark, args.root, args.database)
    return gold.refresh_gold(lake.silver, lake.gold, RunContext.start(args.run_id))


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the silver and gold versions into the catalog or an SQL warehouse."""
    lake = Lake(spark, args.root, args.database)
    jdbc_options = {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONF_PREFIX)
    }
    target = (
        JdbcTarget(spark, args.jdbc_url, jdbc_options)
        if args.jdbc_url
        else lake.catalog
    )
    return publish.publish_tables(
        lake.silver, lake.gold, target, args.run_id, args.as_text
    )


def _run_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the staging views and the scorecard over the published silver tables."""
    catalog = Lake(spark, args.root, args.database).catalog
    models.materialize_models(catalog, RunContext.start(args.run_id))
    return models.compute_model_metrics(catalog)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the silver, gold, publish and models stages under one run ID."""
    if args.resume and not args.run_id:
        raise SystemExit("--resume needs the --run-id of the stopped run")
    lake = Lake(spark, args.root, args.database)
    return refresh.full_refresh(
        _get_bronze_source(lake, args), lake, RunContext.start(args.run_id), args.resume
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    query = discover_queries()[args.name]
    options = {name: vars(args)[name] for name in ("root", "as_of") if vars(args)[name]}
    unsupported_options = options.keys() - inspect.signature(query).parameters.keys()
    if unsupported_options:
        raise SystemExit(
            f"{args.name} takes no {' or '.join(sorted(unsupported_options))}"
        )
    return query(spark, args.data_dir, **options)


def _get_bronze_source(lake: Lake, args: argparse.Namespace) -> silver.BronzeSource:
    if args.landing:
        return LandedFiles(read_landing_folder(lake.spark, args.landing))
    return lake.bronze


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="Describe the named queries.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--root", required=command is not _run_query, help="folder of the lake"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--output", help="new folder to which the result is written as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to show without --output"
        )
        if command is not _run_query:
            subparser.add_argument(
                "--run-id", help="YYYYMMDD_HHMMSS; by default now, or the latest"
            )
            subparser.add_argument(
                "--database", help="publish to <database>_SILVER and <database>_GOLD"
            )
        if command in (_silver, _run_refresh):
            subparser.add_argument(
                "--landing", help="folder of JSON arrays to read instead of bronze"
            )
        return subparser

    add_command("silver", _silver)
    add_command("gold", _run_gold)
    publish_parser = add_command("publish", _run_publish)
    publish_parser.add_argument(
        "--jdbc-url", help=f"its options are the settings {JDBC_CONF_PREFIX}*"
    )
    publish_parser.add_argument(
        "--as-text", action="store_true", help="load times and flags as text"
    )
    add_command("models", _run_models)
    add_command("refresh", _run_refresh).add_argument(
        "--resume",
        action="store_true",
        help="keep the versions that the run has finished",
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="folder of the input tables")
    query_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="day of a dated query"
    )
    return parser
