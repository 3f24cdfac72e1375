"""Train and evaluate the three models on the accident register."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode

from kerbside.domain import ACCIDENTS, CLASSES, LABEL, Task
from kerbside.functions.numbers import probability_columns
from kerbside.jobs import promotion, training, tuning
from kerbside.models import selection
from kerbside.models.bundle import Bundle
from kerbside.models.forest_learner import ForestLearner
from kerbside.models.inference import predict_classes
from kerbside.models.network_learner import NetworkLearner
from kerbside.models.svm_learner import SvmLearner
from kerbside.models.training_set import TrainingSet
from kerbside.operators.charts import rank_feature_importances
from kerbside.operators.codes import source_severity_of_class
from kerbside.operators.features import build_vector_task
from kerbside.operators.metrics import CLASS_METRICS, compute_class_scores
from kerbside.operators.sampling import IS_TEST, IS_TRAIN, stratified_split
from kerbside.plans import register
from kerbside.runtime import checkpoint_dataframe, run_in_parallel, scratch_folder
from kerbside.sources.tables import read_dimension, read_table

BACKTEST_START = date(2024, 1, 1)
EMBEDDING_DIM = 64


def forest_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a random forest and return predictions and probabilities for the train and test sets."""
    return _fit_and_score(spark, sf_dir, ForestLearner())


def forest_class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a random forest and return test set metrics for each severity class."""
    split_df, train_set = _split_accidents(spark, sf_dir)
    forest = ForestLearner().fit(train_set)
    confusion_df = selection.count_predictions(
        split_df.filter(IS_TEST), ACCIDENTS, {"rf": forest}
    )
    return (
        compute_class_scores(confusion_df, [], CLASSES, "n_rows")
        .withColumnRenamed("label", "severity_index")
        .join(
            read_dimension(spark, sf_dir, "severity_classes"), "severity_index", "left"
        )
        .select("severity", "support", "predictions", "hits", *CLASS_METRICS)
    )


def forest_importance_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a random forest and rank its features by importance."""
    _, train_set = _split_accidents(spark, sf_dir)
    return rank_feature_importances(spark, ForestLearner().fit(train_set).importances())


def svm_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an SVM and return margins and vote-based predictions for the train and test sets."""
    split_df, train_set = _split_accidents(spark, sf_dir)
    svm = SvmLearner().fit(train_set)
    return svm.transform(split_df).select(
        "accident_id",
        "split",
        col(LABEL).alias("actual"),
        "predicted",
        *svm.margin_columns(),
    )


def svm_calibrated_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an SVM and predict by voting, with probabilities calibrated on out-of-fold margins."""
    return _fit_and_score(spark, sf_dir, SvmLearner(calibrate=True))


def network_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a neural network and return predictions and probabilities for the train and test sets."""
    return _fit_and_score(spark, sf_dir, NetworkLearner())


def network_early_stopping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a network, save the selected epoch's weights and scaler, and return the history."""
    _, train_set = _split_accidents(spark, sf_dir)
    return training.train_network(train_set, scratch_folder(spark, "network"))


def cross_validate_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three models' out-of-fold predictions for each usable accident."""
    accidents = read_table(spark, sf_dir, "accidents")
    return tuning.cross_validate(
        accidents, ACCIDENTS, scratch_folder(spark, "cross-validation")
    )


def forest_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate four combinations of tree count and depth, then test the best one once."""
    accidents = read_table(spark, sf_dir, "accidents")
    return tuning.search_forest(accidents, ACCIDENTS, scratch_folder(spark, "forest"))


def time_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on accidents before `BACKTEST_START` and predict later ones, as in production."""
    usable_df = ACCIDENTS.usable(read_table(spark, sf_dir, "accidents"))
    before_cutoff = expr(f"occurred_at < TIMESTAMP_NTZ '{BACKTEST_START}'")
    learners = selection.without_calibration(selection.LEARNERS)
    models = selection.fit_models(
        TrainingSet(usable_df.filter(before_cutoff), ACCIDENTS), learners
    )
    predictions = selection.classify(
        usable_df.filter(~before_cutoff), ACCIDENTS, models
    )
    return predictions.select("model", "accident_id", "actual", "predicted")


def train_and_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full training job on the register and return the three models' metrics."""
    accidents = read_table(spark, sf_dir, "accidents")
    output_dir = scratch_folder(spark, "training")
    return training.train_and_compare(accidents, ACCIDENTS, output_dir).comparison


def embeddings_train_and_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the training job on labelled embeddings and return each model's prediction per row."""
    df, task = _load_embedding_task(spark, sf_dir)
    learners = selection.without_calibration(selection.LEARNERS)
    output_dir = scratch_folder(spark, "training")
    run = training.train_and_compare(
        df, task, output_dir, learners, folds=None, export_rows=False
    )
    predictions = selection.classify(run.split, task, run.bundle.models)
    return predictions.select("model", "vec_id", "split", "actual", "predicted")


def bundle_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return two different bundles' predictions before and after a save/load round trip.

    One bundle is trained on the accidents' source severity codes, the other on embedding labels.
    """
    recoded_df = read_table(spark, sf_dir, "accidents").withColumn(
        LABEL, source_severity_of_class(col(LABEL))
    )
    recoded_task = replace(
        ACCIDENTS, classes=(1, 2, 3), class_names=ACCIDENTS.class_names[::-1]
    )
    embedding_learners = selection.without_calibration(selection.LEARNERS)
    round_trips = [
        partial(
            _run_round_trip, "accidents", recoded_df, recoded_task, selection.LEARNERS
        ),
        partial(
            _run_round_trip,
            "embeddings",
            *_load_embedding_task(spark, sf_dir),
            embedding_learners,
        ),
    ]
    return DataFrame.unionByName(*run_in_parallel(spark, round_trips))


def retrain_and_promote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain on the corrected register and return champion, challenger and served predictions."""
    merged_df = register.report_merge(spark, sf_dir)
    champion = Bundle.from_tables(spark, sf_dir)
    df = checkpoint_dataframe(merged_df.select(*ACCIDENTS.columns))
    output_dir = scratch_folder(spark, "bundles")
    result = promotion.retrain_and_promote(df, ACCIDENTS, champion, output_dir)
    served_bundle = Bundle.load(spark, result.folder)
    predictions = _score_with_bundles(
        result.split,
        saved_class=champion,
        new_class=result.challenger,
        served_class=served_bundle,
    )
    return predictions.selectExpr(
        *(
            "model",
            "accident_id",
            "split",
            f"{LABEL} AS actual",
            "saved_class",
            "new_class",
        ),
        *(f"{result.promoted} AS promoted", "served_class"),
    )


def _load_embedding_task(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, Task]:
    embeddings = read_table(spark, sf_dir, "embeddings")
    return build_vector_task(embeddings, "vec_id", "embedding", "label", EMBEDDING_DIM)


def _run_round_trip(
    name: str, rows: DataFrame, task: Task, learners: selection.Learners
) -> DataFrame:
    spark = rows.sparkSession
    train_df = stratified_split(rows, task).filter(IS_TRAIN)
    fitted = training.fit_bundle(TrainingSet(train_df, task), learners)
    bundle_dir = scratch_folder(spark, "bundle")
    fitted.save(spark, bundle_dir)
    loaded = Bundle.load(spark, bundle_dir)
    return _score_with_bundles(
        task.complete(rows), predicted_before=fitted, predicted=loaded
    ).select(
        lit(name).alias("bundle"),
        "model",
        col(task.key).alias("row_id"),
        lit(len(loaded.scaler.features)).alias("n_features"),
        lit(",".join(map(str, loaded.classes))).alias("classes"),
        "predicted_before",
        "predicted",
    )


def _score_with_bundles(rows: DataFrame, **bundles: Bundle) -> DataFrame:
    """Return one row per input row and `model` key, with a prediction column for each bundle."""
    model_keys = list(selection.LEARNERS)
    models = [bundle.models[key] for key in model_keys for bundle in bundles.values()]
    class_exprs = (
        f"classes[number * {len(bundles)} + {i}] AS {name}"
        for i, name in enumerate(bundles)
    )
    return (
        rows.withColumn("classes", predict_classes(models))
        .select("*", posexplode(lit(model_keys)).alias("number", "model"))
        .selectExpr(*rows.columns, "model", *class_exprs)
    )


def _split_accidents(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, TrainingSet]:
    split_df = stratified_split(read_table(spark, sf_dir, "accidents"), ACCIDENTS)
    return split_df, TrainingSet(split_df.filter(IS_TRAIN), ACCIDENTS)


def _fit_and_score(
    spark: SparkSession, sf_dir: str, learner: selection.Learner
) -> DataFrame:
    split_df, train_set = _split_accidents(spark, sf_dir)
    predictions = learner.fit(train_set).transform(split_df)
    return predictions.select(
        "accident_id",
        "split",
        col(LABEL).alias("actual"),
        "predicted",
        *probability_columns("probabilities", ACCIDENTS.class_names),
    )
