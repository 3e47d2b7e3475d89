"""Credit-risk jobs on Spark. Every job reads and writes named tables in a warehouse folder."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendwright import schemas
from lendwright.functions.risk import BASE_POLICY, RiskPolicy
from lendwright.model.decisions import RECALL_PERCENT, STANDARD_TERMS, LendingTerms
from lendwright.model.forest import (
    DEFAULT_MODEL,
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
)
from lendwright.operators.frames import create_small_dataframe
from lendwright.plans import (
    feature_store,
    feature_updates,
    reporting,
    risk_drivers,
    scoring,
    staging,
    training,
    variants,
)
from lendwright.plans.export import export_outputs
from lendwright.plans.full_run import FullRun
from lendwright.plans.rescoring import rescore_increment
from lendwright.session import build_session
from lendwright.sources.database import Database
from lendwright.sources.folders import open_tables
from lendwright.sources.scorecard import scorecard_scores, with_scores
from lendwright.sources.tables import CatalogTables, ParquetFolder, Tables
from lendwright.sources.warehouse import Warehouse
from lendwright.streaming.feeds import FEEDS

_QUERY_PACKAGES = (
    "sources",
    "features",
    "quality",
    "drilldown",
    "model",
    "evaluation",
    "portfolio",
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendwright").setLevel(logging.INFO)
    try:
        arguments.job(
            arguments, Warehouse(build_session(arguments.master), arguments.warehouse)
        )
    except (FileNotFoundError, ValueError, reporting.ReconciliationError) as problem:
        raise SystemExit(f"lendwright: {problem}") from problem


def stage(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Load deliveries of CSV files into the staging tables."""
    for folder in arguments.deliveries:
        loads = staging.stage_delivery(folder, warehouse, _typing_from_args(arguments))
        create_small_dataframe(warehouse.spark, loads, staging.FILE_LOAD_SCHEMA).show(
            truncate=False
        )


def features(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Build the feature store from the whole history."""
    stored = feature_store.build_feature_table(
        _resolve_table_source(arguments, warehouse), warehouse
    )
    print(
        f"{feature_store.LABELLED_FEATURES} has {stored.count()} rows and {len(stored.columns)} columns."
    )


def train(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Train, validate and save the model, and write both score tables and the submission."""
    tables = _resolve_table_source(arguments, warehouse)
    training.train_and_submit(
        tables,
        warehouse,
        _forest_settings_from_args(arguments),
        _risk_policy_from_args(arguments),
        arguments.single_file,
    )
    _show_validation(warehouse)


def run(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Stage, build features and train. Given the id of a stopped run, go on from its first unfinished stage."""
    settings = (
        _forest_settings_from_args(arguments),
        _risk_policy_from_args(arguments),
        _typing_from_args(arguments),
        arguments.single_file,
    )
    stages = FullRun(arguments.run_id, arguments.deliveries, *settings).execute(
        warehouse
    )
    print(f"Stages run: {', '.join(stages) or 'none, as the run had finished'}.")
    _show_validation(warehouse)


def variant(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Train and save a further model from the stored feature table, and show how it does on the held-out rows."""
    if arguments.model == variants.TUNED_MODEL:
        variants.build_tuned_model(warehouse).show()
        return
    if arguments.model == variants.HIGH_RECALL_MODEL:
        decided = variants.build_high_recall_model(warehouse, arguments.recall_percent)
    else:
        decided = variants.build_business_model(
            warehouse, LendingTerms(arguments.margin, arguments.loss_given_default)
        )
    decided.filter("held_out").groupBy(
        "cutoff", schemas.LABEL, "predicted"
    ).count().show()


def score(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Score the new applicants with a saved model."""
    scores = scoring.score_new_applicants(
        _resolve_table_source(arguments, warehouse),
        warehouse,
        _risk_policy_from_args(arguments),
        arguments.model,
    )
    print(f"Scored {scores.count()} applicants with {arguments.model}.")


def report(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Refresh the tables behind the portfolio dashboards."""
    tables = _resolve_table_source(arguments, warehouse)
    if arguments.scorecard:
        scores = scorecard_scores(tables.read(schemas.SCORECARD))
        portfolio = with_scores(tables.read(schemas.LABELLED_APPLICATIONS), scores)
    else:
        portfolio = training.read_scored_portfolio(warehouse)
    reporting.refresh_reports(
        portfolio, warehouse, _risk_policy_from_args(arguments)
    ).show(truncate=False)


def explain(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Refresh the risk-driver tables from the saved model that made the stored scores."""
    risk_drivers.refresh_risk_drivers(warehouse)
    warehouse.read(risk_drivers.IMPORTANCES).orderBy("importance_rank").show(
        arguments.rows, truncate=False
    )


def update(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Merge an increment of history and applications into the feature store."""
    stored = feature_updates.apply_increment(
        arguments.increment, _resolve_table_source(arguments, warehouse), warehouse
    )
    stored.groupBy("merge_action").count().show()


def rescore(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Merge an increment, bring the scores up to date with the saved model, and show who changes bucket."""
    scored = rescore_increment(
        arguments.increment,
        _resolve_table_source(arguments, warehouse),
        warehouse,
        _risk_policy_from_args(arguments),
    )
    scored.groupBy("bucket_before", "risk_bucket").count().show()


def export(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Publish the feature table, both score tables and the submission under fixed names in a folder."""
    export_outputs(warehouse, arguments.folder, arguments.catalog)


def stream(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Keep a table current as Parquet files arrive, resuming where the last run stopped."""
    folder = ParquetFolder(warehouse.spark, arguments.tables)
    FEEDS[arguments.table](folder, warehouse, arguments.interval).awaitTermination()


def publish(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Replace tables in the relational database that reporting tools read."""
    reporting.publish(
        warehouse,
        arguments.names,
        _database_from_config(warehouse.spark, arguments.database),
    )


def query(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Run a ready-made query, store its result under the query's name and show the first rows."""
    rows = discover_queries()[arguments.name](
        warehouse.spark, arguments.tables or warehouse.root
    )
    warehouse.replace(arguments.name, rows).show(arguments.rows, truncate=40)


def show(arguments: argparse.Namespace, warehouse: Warehouse) -> None:
    """Say where an output lies and, if it is a table, show its first rows."""
    print(warehouse.location(arguments.name))
    if warehouse.current(arguments.name).schema:
        warehouse.read(arguments.name).show(arguments.rows, truncate=40)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of the ``queries`` modules, by names such as ``portfolio.risk_segmentation``."""
    modules = {
        package: importlib.import_module(f"lendwright.{package}.queries")
        for package in _QUERY_PACKAGES
    }
    return {
        f"{package}.{name}": function
        for package, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendwright", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        job: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        layout = argparse.RawDescriptionHelpFormatter
        command = jobs.add_parser(
            job.__name__,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=layout,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--warehouse",
            required=True,
            help="folder for all outputs, shared by the executors",
        )
        command.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        for add_options in option_groups:
            add_options(command)
        return command

    add(stage, _delivery_options)
    add(features, _input_options)
    add(train, _input_options, _training_options, _policy_options)
    add(run, _delivery_options, _training_options, _policy_options).add_argument(
        "--run-id", required=True
    )
    add(score, _input_options, _policy_options).add_argument(
        "--model", default=DEFAULT_MODEL, help="the saved model"
    )
    add(report, _input_options, _policy_options).add_argument(
        "--scorecard",
        action="store_true",
        help="report the older scorecard's scores instead of the model's",
    )

    command = add(variant)
    command.add_argument(
        "model",
        choices=(
            variants.HIGH_RECALL_MODEL,
            variants.BUSINESS_MODEL,
            variants.TUNED_MODEL,
        ),
    )
    command.add_argument(
        "--recall-percent",
        type=int,
        default=RECALL_PERCENT,
        help="the share of defaults to catch",
    )
    command.add_argument(
        "--margin",
        type=float,
        default=STANDARD_TERMS.margin,
        help="what a repaid credit earns",
    )
    command.add_argument(
        "--loss-given-default",
        type=float,
        default=STANDARD_TERMS.loss_given_default,
        metavar="SHARE",
    )

    add(explain, _display_options)
    add(update, _increment_options)
    add(rescore, _increment_options, _policy_options)

    command = add(export)
    command.add_argument("folder", metavar="FOLDER")
    command.add_argument(
        "--catalog",
        metavar="DATABASE",
        help="the database in Spark's catalog that gets the views",
    )

    command = add(stream)
    command.add_argument("table", choices=FEEDS, help="the table to keep current")
    command.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="folder of <table>.parquet inputs",
    )
    command.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '5 minutes'",
    )

    command = add(publish)
    command.add_argument("names", nargs="+", metavar="TABLE")
    command.add_argument(
        "--database",
        required=True,
        metavar="FILE",
        help="JSON with the JDBC url and other options",
    )

    command, queries = add(query, _display_options), discover_queries()
    command.add_argument("name", choices=queries, metavar="QUERY")
    command.add_argument(
        "--tables",
        metavar="FOLDER",
        help="read <table>.parquet here instead of the staged tables",
    )
    command.epilog = "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )

    add(show, _display_options).add_argument("name", metavar="OUTPUT")
    return parser


def _delivery_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "deliveries",
        nargs="+",
        metavar="DELIVERY",
        help="folders of CSV files, oldest first",
    )
    command.add_argument(
        "--undeclared-as-text",
        action="store_true",
        help="do not infer undeclared columns' types",
    )
    command.add_argument(
        "--decimal-integers",
        action="store_true",
        help="let integer columns take fields like 12.0",
    )


def _increment_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--increment",
        required=True,
        metavar="ID",
        help="names the new rows, which are applied once",
    )
    _input_options(command, "the increment", required=True)


def _input_options(
    command: argparse.ArgumentParser,
    title: str = "input, if not the staged tables",
    required: bool = False,
) -> None:
    source = command.add_argument_group(title).add_mutually_exclusive_group(
        required=required
    )
    source.add_argument(
        "--tables", metavar="FOLDER", help="a folder of <table>.parquet"
    )
    source.add_argument(
        "--catalog", metavar="DATABASE", help="a database in Spark's catalog"
    )
    source.add_argument(
        "--database", metavar="FILE", help="JSON with the JDBC url and other options"
    )


def _training_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--trees", type=int, default=DEFAULT_FOREST_SETTINGS.trees)
    command.add_argument(
        "--max-depth", type=int, default=DEFAULT_FOREST_SETTINGS.max_depth
    )
    command.add_argument("--seed", type=int, default=DEFAULT_FOREST_SETTINGS.seed)
    command.add_argument(
        "--single-file", action="store_true", help="write the submission as one file"
    )


def _policy_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--thresholds",
        type=float,
        nargs="+",
        default=BASE_POLICY.thresholds,
        metavar="PD",
    )
    command.add_argument(
        "--labels",
        nargs="+",
        default=BASE_POLICY.labels,
        help="one more than there are thresholds",
    )
    command.add_argument(
        "--loss-given-default",
        type=float,
        default=BASE_POLICY.loss_given_default,
        metavar="SHARE",
    )


def _display_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _resolve_table_source(
    arguments: argparse.Namespace, warehouse: Warehouse
) -> Tables:
    if arguments.tables:
        return open_tables(warehouse.spark, arguments.tables)
    if arguments.catalog:
        return CatalogTables(warehouse.spark, arguments.catalog)
    return (
        _database_from_config(warehouse.spark, arguments.database)
        if arguments.database
        else warehouse
    )


def _database_from_config(spark: SparkSession, settings_file: str) -> Database:
    """Connection settings come from a file, which keeps the login off the command line."""
    options = json.loads(Path(settings_file).read_text())
    return Database(spark, options.pop("url"), options)


def _typing_from_args(arguments: argparse.Namespace) -> staging.Typing:
    inferring = not arguments.undeclared_as_text
    return staging.Typing(
        infer_undeclared=inferring, decimal_integers=arguments.decimal_integers
    )


def _forest_settings_from_args(arguments: argparse.Namespace) -> ForestSettings:
    return ForestSettings(
        trees=arguments.trees, max_depth=arguments.max_depth, seed=arguments.seed
    )


def _risk_policy_from_args(arguments: argparse.Namespace) -> RiskPolicy:
    return RiskPolicy(
        tuple(arguments.thresholds),
        tuple(arguments.labels),
        arguments.loss_given_default,
    )


def _show_validation(warehouse: Warehouse) -> None:
    for name in (
        training.VALIDATION_SUMMARY,
        training.VALIDATION_REPORT,
        training.VALIDATION_CONFUSION,
    ):
        warehouse.read(name).show()
