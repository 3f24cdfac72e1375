"""Command-line interface. Run with `python -m kerbside JOB ...` or through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import ACCIDENTS, SEED
from kerbside.jobs import (
    datasets,
    evaluation,
    preparation,
    promotion,
    register,
    serving,
    training,
    upkeep,
)
from kerbside.models.bundle import Bundle
from kerbside.operators.synthesis import generate_accidents
from kerbside.runtime import build_session, prepare_session
from kerbside.sources.tables import read_dictionary, read_table
from kerbside.sources.versions import Versions
from kerbside.streaming.arrivals import read_parquet_stream
from kerbside.streaming.running import StreamTarget
from kerbside.streaming.scoring import score_with_latest_bundle, score_request_files

# Shared argparse settings. Each command accepts the options that match its parameter names.
_OPTIONS = {
    "tables": {"help": "folder that holds the input tables"},
    "output": {"help": "folder to publish in"},
    "models": {
        "help": "output folder of a training job, or a folder with the model tables"
    },
    "seed": {"type": int, "help": "seed of all random choices"},
    "rows": {"type": int, "help": "number of accidents to draw"},
    "steps": {"type": int, "help": "number of training steps"},
    "files": {"help": "folder of input files"},
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "only these days, as 2025-01-31",
    },
    "interval": {
        "help": "keep running with this time between batches, such as '1 minute'"
    },
    "name": {
        "help": "module and function in kerbside.plans, such as risk.rule_baseline"
    },
}


def generate(
    spark: SparkSession, output: str, rows: int = 3000, seed: int = SEED
) -> None:
    """Generate a synthetic labelled dataset and write it as CSV."""
    datasets.generate_dataset(spark, rows, output, seed=seed)


def export_csv(spark: SparkSession, tables: str, output: str) -> None:
    """Export the accident register as a CSV dataset."""
    datasets.export_dataset(read_table(spark, tables, "accidents"), output)


def load_csv(spark: SparkSession, files: str, output: str) -> None:
    """Load labelled CSV files and quarantine invalid lines."""
    datasets.load_dataset(spark, files, output)


def merge_reports(spark: SparkSession, tables: str, output: str) -> None:
    """Recode text-valued reports and merge them into a copy of the register."""
    accidents = read_table(spark, tables, "accidents")
    reports = read_table(spark, tables, "accident_reports")
    register.merge_reports(accidents, reports, read_dictionary(spark, tables), output)


def split(spark: SparkSession, tables: str, output: str, seed: int = SEED) -> None:
    """Write scaled training and test tables with their scaler."""
    preparation.write_split_tables(
        read_table(spark, tables, "accidents"), ACCIDENTS, output, seed
    )


def train(
    spark: SparkSession,
    output: str,
    tables: str | None = None,
    rows: int = 3000,
    seed: int = SEED,
) -> DataFrame:
    """Train, cross-validate, compare and save the three models, on synthetic data by default."""
    if tables is None:
        accidents = generate_accidents(spark.range(rows).toDF(ACCIDENTS.key), seed=seed)
    else:
        accidents = read_table(spark, tables, "accidents")
    return training.train_and_compare(
        accidents, ACCIDENTS, output, seed=seed
    ).comparison


def results(spark: SparkSession, models: str) -> DataFrame:
    """Show the stored metrics of the training runs in a directory, newest first."""
    metrics_df = evaluation.read_training_results(spark, models).drop("report")
    return metrics_df.orderBy(["version", "model"], ascending=[False, True])


def recalibrate(
    spark: SparkSession, tables: str, models: str, output: str
) -> DataFrame:
    """Refit the SVM's sigmoid calibration on the register and publish it with the other models."""
    saved_models = Bundle.load(spark, _resolve_latest_model_path(spark, models)).models
    accidents = read_table(spark, tables, "accidents")
    return upkeep.recalibrate_svm(
        accidents, ACCIDENTS, saved_models["svm"], output, saved_models
    )


def fine_tune(
    spark: SparkSession, tables: str, models: str, output: str, steps: int = 10
) -> DataFrame:
    """Fine-tune the saved neural network and publish it with the other models; rerun to resume."""
    saved_models = Bundle.load(spark, _resolve_latest_model_path(spark, models)).models
    accidents = read_table(spark, tables, "accidents")
    return upkeep.fine_tune_network(
        accidents, ACCIDENTS, saved_models["nn"], output, steps, saved_models
    )


def retrain(
    spark: SparkSession, tables: str, models: str, output: str, seed: int = SEED
) -> None:
    """Retrain on the register and promote the new models only if they outperform the saved ones."""
    champion = Bundle.load(spark, _resolve_latest_model_path(spark, models))
    accidents = read_table(spark, tables, "accidents")
    promotion.retrain_and_promote(accidents, ACCIDENTS, champion, output, seed=seed)


def divide_requests(
    spark: SparkSession, tables: str, output: str, days: Sequence[date] = ()
) -> None:
    """Split the request log into accepted and rejected requests, by day."""
    serving.divide_requests(read_table(spark, tables, "score_requests"), output, days)


def score(
    spark: SparkSession, tables: str, models: str, output: str, files: str | None = None
) -> DataFrame:
    """Score requests from the request log or from JSON Lines files."""
    requests = files or read_table(spark, tables, "score_requests")
    return serving.score_requests(
        spark, requests, _resolve_latest_model_path(spark, models), tables, output
    )


def respond(
    spark: SparkSession, tables: str, models: str, output: str, files: str | None = None
) -> None:
    """Like score, but write each result as a JSON response."""
    requests = files or read_table(spark, tables, "score_requests")
    serving.write_responses(
        spark, requests, _resolve_latest_model_path(spark, models), tables, output
    )


def score_stream(
    spark: SparkSession,
    files: str,
    tables: str,
    models: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Score a stream of JSON Lines request files and write JSON responses."""
    target = StreamTarget(output, interval)
    score_request_files(
        spark, files, _resolve_latest_model_path(spark, models), tables, target
    ).query.awaitTermination()


def follow_models(
    spark: SparkSession,
    files: str,
    models: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Score a stream of Parquet request files with the latest published models."""
    requests = read_parquet_stream(spark, files, "score_requests")
    target = StreamTarget(output, interval)
    score_with_latest_bundle(
        requests, Versions(spark, models), target
    ).query.awaitTermination()


def publish_evaluation(spark: SparkSession, tables: str, output: str) -> None:
    """Write the metrics and reports of every run in the prediction log as JSON."""
    evaluation.publish_evaluation(read_table(spark, tables, "eval_predictions"), output)


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query and, if an output is given, publish it as the `result` table."""
    module_name, _, function_name = name.partition(".")
    result_df = getattr(import_module(f"kerbside.plans.{module_name}"), function_name)(
        spark, tables
    )
    if output is None:
        return result_df
    with Versions(spark, output).publish() as version_dir:
        result_df.write.parquet(f"{version_dir}/result")
    return spark.read.parquet(f"{version_dir}/result")


_COMMANDS = (
    generate,
    export_csv,
    load_csv,
    merge_reports,
    split,
    train,
    results,
    recalibrate,
    fine_tune,
    retrain,
    divide_requests,
    score,
    respond,
    score_stream,
    follow_models,
    publish_evaluation,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    spark = prepare_session(SparkSession.getActiveSession() or build_session())
    result = options.pop("command")(spark, **options)
    if result is not None:
        result.show(truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_options(subparsers.add_parser(name, help=command.__doc__), command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.description = command.__doc__
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        kwargs = {"required": True} if required else {"default": parameter.default}
        parser.add_argument(f"--{parameter.name}", **_OPTIONS[parameter.name], **kwargs)


def _resolve_latest_model_path(spark: SparkSession, models: str) -> str:
    """Return the latest version directory under `models`, or `models` itself if there is none."""
    return next(Versions(spark, models).newest_first(), models)
