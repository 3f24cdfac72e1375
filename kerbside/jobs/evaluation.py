"""Jobs that publish and read evaluation results: metrics documents, reports and chart tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit

from kerbside.domain import ACCIDENTS, CLASSES, METRICS, Task
from kerbside.models.bundle import Bundle
from kerbside.models.forest import Forest
from kerbside.models.selection import count_cell_predictions
from kerbside.models.training_set import TrainingSet
from kerbside.operators import documents, metrics
from kerbside.operators.charts import CHART_COLUMNS, build_chart_data
from kerbside.operators.features import compute_class_distribution
from kerbside.operators.prediction_log import judged
from kerbside.operators.rows import count_rows
from kerbside.runtime import (
    checkpoint_dataframe,
    run_in_parallel,
    create_local_dataframe,
    materialize_bounded,
)
from kerbside.sources.keyed_table import KeyedTable
from kerbside.sources.versions import Versions, parse_version_number


def publish_evaluation(prediction_log: DataFrame, output_dir: str) -> None:
    """Write a `metrics` and a `reports` document for each run in a prediction log.

    The documents are upserted into a table keyed by run and kind. Existing documents for the same
    runs are replaced; other runs are unaffected.
    """
    spark = prediction_log.sparkSession
    group_cols = ["run_id", "model"]
    confusion_df = checkpoint_dataframe(
        count_rows(
            judged(prediction_log, "test", "cv"),
            [*group_cols, "stage", "fold", "actual", "predicted"],
        )
    )
    class_scores = metrics.compute_class_scores(
        confusion_df.filter("stage = 'test'"), group_cols, CLASSES, "n_rows"
    )
    fold_accuracy = metrics.compute_fold_accuracy(
        confusion_df.filter("stage = 'cv'"), group_cols, "n_rows"
    )
    comparison = metrics.compare_models(class_scores, fold_accuracy, group_cols)
    reports = metrics.classification_report(class_scores, group_cols, ACCIDENTS.names)
    document_dfs = (
        documents.build_metrics_documents(comparison, ["run_id"]).withColumn(
            "kind", lit("metrics")
        ),
        documents.build_report_documents(reports, ["run_id"]).withColumn(
            "kind", lit("reports")
        ),
    )
    table = _run_documents_table(spark, output_dir)
    with table.versions.publish() as version_dir:
        version = lit(parse_version_number(version_dir))
        table.write(
            version_dir,
            DataFrame.unionByName(*document_dfs).withColumn("version", version),
        )


def read_run_documents(spark: SparkSession, output_dir: str, kind: str) -> DataFrame:
    """Read the latest 'metrics' or 'reports' document for each run."""
    latest_df = _run_documents_table(spark, output_dir).read()
    return latest_df.filter(col("kind") == kind).select("document", "run_id")


def read_published_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Parse the published metrics documents into one row per run and model."""
    schema = f"map<string, struct<{', '.join(f'{name}: double' for name in METRICS)}>>"
    entries = explode(from_json("document", schema)).alias("model", "measures")
    metrics_df = read_run_documents(spark, output_dir, "metrics").select(
        "run_id", entries
    )
    return metrics_df.select("run_id", "model", "measures.*")


def load_stored_results(run_documents: DataFrame, output_dir: str) -> DataFrame:
    """Return the archived metrics and reports per model, and publish the `unreadable` documents."""
    latest_df = checkpoint_dataframe(documents.get_latest_documents(run_documents))
    with Versions(run_documents.sparkSession, output_dir).publish() as version_dir:
        documents.filter_unreadable_documents(latest_df).write.parquet(
            f"{version_dir}/unreadable"
        )
    return documents.extract_stored_results(latest_df)


def read_training_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read metrics and reports for each completed training run in `output_dir`, by `version`."""
    run_dirs = Versions(spark, output_dir).complete(holding=documents.METRICS_FILE)
    if not run_dirs:
        raise FileNotFoundError(
            f"no training run has published results in {output_dir}"
        )
    paths = [
        f"{run_dir}/{name}" for run_dir in run_dirs for name in documents.RESULT_FILES
    ]
    archive_df = spark.read.text(paths, wholetext=True).selectExpr(
        "bigint(regexp_extract(_metadata.file_path, '([0-9]+)/[^/]+$')) AS archive_id",
        "archive_id AS document_id",
        "_metadata.file_name",
        "_metadata.file_modification_time AS written_at",
        "value AS body",
    )
    results = documents.extract_stored_results(
        documents.get_latest_documents(archive_df)
    )
    return results.withColumnRenamed("archive_id", "version")


def publish_charts(
    df: DataFrame, task: Task, bundle: Bundle, output_dir: str
) -> DataFrame:
    """Evaluate saved models on labelled data, then publish and return the chart tables."""
    spark = df.sparkSession
    dataset = TrainingSet(df, task)
    forests = {
        key: model for key, model in bundle.models.items() if isinstance(model, Forest)
    }
    prediction_counts = count_cell_predictions(dataset.cells, task, bundle.models)
    confusion_df, importances = run_in_parallel(
        spark,
        [
            lambda: materialize_bounded(
                prediction_counts, len(bundle.models) * len(task.classes) ** 2
            ),
            lambda: {
                key: forest.importances_on(dataset) for key, forest in forests.items()
            },
        ],
    )
    if not dataset.n_rows:
        zero_counts = [
            (key, task.classes[0], task.classes[0], 0) for key in bundle.models
        ]
        confusion_df = create_local_dataframe(spark, zero_counts, confusion_df.schema)
    class_scores = metrics.compute_class_scores(
        confusion_df, ["model"], task.classes, "n_rows"
    )
    charts = build_chart_data(
        task,
        metrics.compute_overall_scores(class_scores, ["model"]),
        ["accuracy", "f1"],
        confusion_df,
        importances,
        compute_class_distribution(dataset.cells, task, weight="n_rows"),
    )
    with Versions(spark, output_dir).publish() as version_dir:
        write_charts(charts, version_dir)
    return (
        spark.read.schema(charts.schema)
        .parquet(f"{version_dir}/charts")
        .select(*CHART_COLUMNS)
    )


def write_charts(charts: DataFrame, version_dir: str) -> None:
    """One table per chart, as `charts/chart=NAME`."""
    charts.write.partitionBy("chart").parquet(f"{version_dir}/charts")


def _run_documents_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(Versions(spark, output_dir), ["run_id", "kind"], ["version"])
