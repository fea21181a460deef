"""The command line: ``python -m returnrisk COMMAND --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from returnrisk.errors import ReturnRiskError
from returnrisk.functions.decisions import DEFAULT_THRESHOLD
from returnrisk.models.bundle import describe_bundle, load_bundle
from returnrisk.models.classifiers import TrainingSettings
from returnrisk.operators.features import FeatureRules
from returnrisk.operators.records import from_records
from returnrisk.operators.review import CONTROLS_SCHEMA, select_review_columns
from returnrisk.plans import (
    estimates,
    evaluation,
    features,
    history,
    intake,
    investigations,
    preparation,
    production,
    renewal,
    scoring,
    training,
)
from returnrisk.session import build_session
from returnrisk.sources.files import SharedPath
from returnrisk.sources.sqlite import SqliteSource
from returnrisk.sources.store import Store
from returnrisk.sources.tables import (
    CatalogSource,
    FolderSource,
    Source,
    read_full_table,
)
from returnrisk.sources.uploads import read_feature_csv, upload_files
from returnrisk.streaming import lines, refresh, scores
from returnrisk.streaming.feeds import Feed
from returnrisk.streaming.tables import OUTPUT_TABLES, read_output_snapshot

SOURCE_TYPES: dict[str, Callable[[SparkSession, str], Source]] = {
    "parquet": FolderSource,
    "orc": partial(FolderSource, file_format="orc"),
    "sqlite": SqliteSource,
    "catalog": CatalogSource,
}

Arguments = argparse.Namespace
Action = Callable[[SparkSession, Arguments], DataFrame]
Option = Callable[[argparse.ArgumentParser], object]

COMMANDS: dict[Action, Sequence[Option]] = {}


def _discover_jobs(*modules) -> dict[str, Callable[..., DataFrame]]:
    """The modules' public functions that take a session and a source."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


STREAMING_JOBS = _discover_jobs(lines, scores)
JOBS = (
    _discover_jobs(intake, features, history, refresh, investigations, preparation)
    | _discover_jobs(training, renewal, scoring, production, evaluation, estimates)
    | STREAMING_JOBS
)


def register_command(*options: Option) -> Callable[[Action], Action]:
    """Make a function the command of its name, with its docstring as the help."""

    def register(action: Action) -> Action:
        COMMANDS[action] = options
        return action

    return register


def option(name: str, **details) -> Option:
    return lambda parser: parser.add_argument(name, **details)


def boolean_option(name: str, **details) -> Option:
    """An option that is on unless turned off with ``--no-NAME``."""
    return option(name, action=argparse.BooleanOptionalAction, default=True, **details)


def dataclass_options(kind: type) -> Option:
    """One option for each field of a dataclass."""

    def add_to(parser: argparse.ArgumentParser) -> None:
        group = parser.add_argument_group(kind.__name__, inspect.getdoc(kind))
        for field in fields(kind):
            reading = (
                {"action": "store_true"} if field.type is bool else {"type": field.type}
            )
            name = "--" + field.name.replace("_", "-")
            group.add_argument(
                name, default=field.default, help="default: %(default)s", **reading
            )

    return add_to


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def probability(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError(
            f"expected a probability from 0 to 1, got {text}"
        )
    return float(text)


SOURCE_TYPE_OPTION = option("--source-type", choices=SOURCE_TYPES, default="parquet")
SOURCE_OPTIONS = SOURCE_TYPE_OPTION, option(
    "--source-path", required=True, help="folder, file or database name"
)
OPTIONAL_SOURCE_OPTIONS = SOURCE_TYPE_OPTION, option(
    "--source-path", help="folder, file or database name"
)
DESTINATION_OPTION = option(
    "--destination", required=True, help="folder for stored tables"
)
MODEL_OPTION = option("--model", required=True, help="the destination of save-model")
THRESHOLD_OPTION = option("--threshold", type=probability, default=DEFAULT_THRESHOLD)
REVIEW_OPTIONS = (
    MODEL_OPTION,
    THRESHOLD_OPTION,
    DESTINATION_OPTION,
    option("--min-probability", type=probability, help="default: the threshold"),
    option("--top-features", type=int, default=scoring.TOP_FEATURES),
    boolean_option("--only-fraud", help="export only predicted frauds"),
)


def _build_source(spark: SparkSession, args: Arguments) -> Source | None:
    return (
        SOURCE_TYPES[args.source_type](spark, args.source_path)
        if args.source_path
        else None
    )


def _dataclass_from_args[T](kind: type[T], args: Arguments) -> T:
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})


def _get_review_kwargs(args: Arguments) -> dict:
    return {
        name: getattr(args, name)
        for name in ("min_probability", "only_fraud", "top_features")
    }


def _call_job(
    job: Callable[..., DataFrame], spark: SparkSession, source: Source | Feed, **offered
) -> DataFrame:
    accepted = inspect.signature(job).parameters
    return job(
        spark, source, **{name: offered[name] for name in offered if name in accepted}
    )


@register_command(
    *SOURCE_OPTIONS,
    DESTINATION_OPTION,
    dataclass_options(FeatureRules),
    dataclass_options(TrainingSettings),
)
def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build and store the features, then train and compare the models."""
    settings = _dataclass_from_args(TrainingSettings, args)
    rules = _dataclass_from_args(FeatureRules, args)
    source = _build_source(spark, args)
    return training.run_full_workflow(spark, source, args.destination, settings, rules)


@register_command(*SOURCE_OPTIONS, DESTINATION_OPTION, dataclass_options(FeatureRules))
def build_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Only build and store the features."""
    store = Store(spark, args.destination)
    features.write_feature_table(
        _build_source(spark, args), store, _dataclass_from_args(FeatureRules, args)
    )
    return store.read(features.FEATURE_REPORT)


@register_command(DESTINATION_OPTION, dataclass_options(TrainingSettings))
def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Only train and compare the models, on the features stored in the destination."""
    store = Store(spark, args.destination)
    return training.compare_on_stored_features(
        store, _dataclass_from_args(TrainingSettings, args)
    )


@register_command(DESTINATION_OPTION, dataclass_options(TrainingSettings))
def save_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the production forest on the features stored in the destination, and save it there."""
    store = Store(spark, args.destination)
    return training.train_and_save_from_stored_features(
        store, _dataclass_from_args(TrainingSettings, args)
    )


@register_command(
    DESTINATION_OPTION,
    option(
        "--depths",
        type=int,
        nargs="+",
        default=renewal.DEPTHS,
        help="default: %(default)s",
    ),
    dataclass_options(TrainingSettings),
)
def tune_depth(spark: SparkSession, args: Arguments) -> DataFrame:
    """Choose the forest's depth on the stored features, and save the winner in tuned_model."""
    store = Store(spark, args.destination)
    settings = _dataclass_from_args(TrainingSettings, args)
    return renewal.tune_on_stored_features(store, args.depths, settings).sort(
        "max_depth", "fold"
    )


@register_command(*SOURCE_OPTIONS, MODEL_OPTION, dataclass_options(TrainingSettings))
def retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain the forest, and replace the saved model if that loses on the latest returns."""
    settings = _dataclass_from_args(TrainingSettings, args)
    return renewal.retrain_and_promote_model(
        spark, _build_source(spark, args), args.model, settings
    )


@register_command(
    *SOURCE_OPTIONS,
    DESTINATION_OPTION,
    option(
        "--bare-lines",
        action="store_true",
        help="the lines have no amount and loaded_at",
    ),
)
def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the three source tables into the destination, to use that as the source from then on."""
    return intake.ingest_tables(
        _build_source(spark, args), args.destination, args.bare_lines
    )


@register_command(*SOURCE_OPTIONS, DESTINATION_OPTION)
def merge_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the source's lines, as the next load, into the history features in the destination."""
    tables = _build_source(spark, args)
    stored = refresh.HistoryTable(Store(spark, args.destination), tables)
    stored.apply(stored.next_load, tables.read("transaction_lines"))
    return stored.read().groupBy("merge_action").count()


@register_command(
    option("--csv-folder"),
    option(
        "--controls",
        help=f"a CSV file of upload_id and any of {', '.join(CONTROLS_SCHEMA)}",
    ),
    *OPTIONAL_SOURCE_OPTIONS,
    *REVIEW_OPTIONS,
)
def review_uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score, summarise and export a folder of CSV files, or the source's table of uploads."""
    if not (args.csv_folder or args.source_path):
        raise ReturnRiskError("Name the uploads with --csv-folder or --source-path")
    if args.controls and not SharedPath(spark, args.controls).exists():
        raise ReturnRiskError(f"Controls not found: {args.controls}")
    overrides = spark.read.csv(args.controls, header=True) if args.controls else None
    model = load_bundle(Store(spark, args.model))
    store = Store(spark, args.destination)
    files = upload_files(
        spark, _build_source(spark, args), args.csv_folder, args.threshold
    )
    scoring.review_uploads(
        model, files, store, **_get_review_kwargs(args), overrides=overrides
    )
    return scoring.report_on_uploads(model, store)


@register_command(
    option("csv", help="a file, or a folder of files that form one table"),
    *REVIEW_OPTIONS,
)
def review_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score, summarise and export one CSV table of any size, and set its bad records aside."""
    model = load_bundle(Store(spark, args.model))
    store = Store(spark, args.destination)
    table = read_feature_csv(spark, args.csv)
    bad = store.replace("bad_records", table.bad_records).count()
    scoring.score_and_export_table(
        model, table.rows, store, args.threshold, **_get_review_kwargs(args)
    )
    return store.read("review_overview").selectExpr("*", f"{bad} AS bad_records")


@register_command(
    option("table", help="a name in the source, or a Parquet path"),
    *OPTIONAL_SOURCE_OPTIONS,
    *REVIEW_OPTIONS,
)
def score_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score, summarise and export a stored table with the saved model."""
    model = load_bundle(Store(spark, args.model))
    store = Store(spark, args.destination)
    rows = read_full_table(spark, _build_source(spark, args), args.table)
    scoring.score_and_export_table(
        model, rows, store, args.threshold, **_get_review_kwargs(args)
    )
    return store.read("review_overview")


@register_command(*SOURCE_OPTIONS, MODEL_OPTION, THRESHOLD_OPTION, DESTINATION_OPTION)
def score_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score every return with the saved model, from transaction lines and customer links alone."""
    source = _build_source(spark, args)
    return production.score_raw_returns(
        spark, source, args.destination, args.model, args.threshold
    )


@register_command(MODEL_OPTION)
def describe_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the saved model's size, and its predictors from the most important down."""
    described = production.describe_saved_model(spark, None, model_folder=args.model)
    return described.orderBy("importance_rank")


@register_command(MODEL_OPTION)
def show_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the saved model's kind, predictors, fill values and feature rules."""
    return describe_bundle(Store(spark, args.model))


@register_command(
    option("name", choices=OUTPUT_TABLES),
    option("--where", default="true", help="a condition in SQL"),
    DESTINATION_OPTION,
)
def look_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show current rows of a table that a feed job keeps in the destination."""
    return read_output_snapshot(spark, args.destination, args.name).filter(args.where)


@register_command(
    option("values", type=_pair, nargs="*", metavar="FEATURE=VALUE"),
    MODEL_OPTION,
    THRESHOLD_OPTION,
)
def score_entry(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score one return given as FEATURE=VALUE pairs; the other features take the form's presets."""
    entry = from_records(spark, [dict(args.values)])
    return select_review_columns(
        load_bundle(Store(spark, args.model)).score(entry, args.threshold)
    )


@register_command(
    option("name", choices=JOBS, metavar="NAME", help=", ".join(JOBS)),
    option("--model", help="the destination of save-model, for the jobs that score"),
    *SOURCE_OPTIONS,
    DESTINATION_OPTION,
)
def job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run any job by name and store its result under results/NAME in the destination."""
    folders = {"destination": args.destination, "model_folder": args.model}
    result = _call_job(JOBS[args.name], spark, _build_source(spark, args), **folders)
    return Store(spark, args.destination).replace(f"results/{args.name}", result)


@register_command(
    option("name", choices=STREAMING_JOBS),
    option("--feed", required=True, help="folder of arriving Parquet files"),
    option("--files-per-batch", type=int),
    option("--model", help="the destination of save-model, for stream_score_returns"),
    *OPTIONAL_SOURCE_OPTIONS,
    DESTINATION_OPTION,
)
def follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Let a streaming job work off the files that have reached a feed folder since its last run."""
    feed = Feed(args.feed, args.files_per_batch)
    lookups = {"tables": _build_source(spark, args), "model_folder": args.model}
    return _call_job(
        STREAMING_JOBS[args.name], spark, feed, destination=args.destination, **lookups
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "returnrisk", description="Find abusive retail returns."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, options in COMMANDS.items():
        name = action.__name__.replace("_", "-")
        summary = inspect.getdoc(action)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for add_to in options:
            add_to(subparser)
        subparser.add_argument(
            "--conf", type=_pair, action="append", help="a Spark SETTING=VALUE"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("returnrisk").setLevel(logging.INFO)
    try:
        result = args.action(build_session(settings=dict(args.conf or [])), args)
        result.show(truncate=False)
    except (ReturnRiskError, ValueError) as error:
        print(f"returnrisk: {error}", file=sys.stderr)
        return 1
    return 0
