"""Jobs that update saved models with newly labelled data, without a full retrain."""

import hashlib
import io
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from kerbside.domain import Task
from kerbside.models.bundle import Bundle
from kerbside.models.calibration import fit_sigmoids, with_sigmoids
from kerbside.models.network import Network
from kerbside.models.network_learner import Adam, full_batch_steps
from kerbside.models.selection import Models
from kerbside.models.svm import Svm
from kerbside.models.training_set import TrainingSet
from kerbside.operators.rows import count_rows, spread
from kerbside.runtime import create_local_dataframe
from kerbside.sources import files
from kerbside.sources.versions import Versions


def recalibrate_svm(
    df: DataFrame,
    task: Task,
    svm: Svm,
    output_path: str,
    other_models: Models | None = None,
) -> DataFrame:
    """Recalibrate an SVM on held-out data and return the fitted sigmoid for each class pair.

    Publishes a bundle containing the model as 'svm', its scaler and any `other_models`.
    """
    spark = df.sparkSession
    counts_df = count_rows(task.usable(df), [*task.features, task.label])
    sigmoids = fit_sigmoids(
        svm, svm.transform(spread(counts_df, task.features)), task.label
    )
    with Versions(spark, output_path).publish() as version_dir:
        Bundle(
            svm.scaler, dict(other_models or {}, svm=with_sigmoids(svm, sigmoids))
        ).save(spark, version_dir)
    return create_local_dataframe(
        spark,
        [
            (classifier.pair, fit.low_rows, fit.high_rows, fit.a, fit.b, fit.loss)
            for classifier, fit in zip(svm.machines, sigmoids, strict=True)
        ],
        """pair string, low_rows bigint, high_rows bigint, sigmoid_a double, sigmoid_b double,
           loss double""",
    )


def fine_tune_network(
    df: DataFrame,
    task: Task,
    network: Network,
    output_path: str,
    steps: int = 10,
    other_models: Models | None = None,
) -> DataFrame:
    """Fine-tune a saved network with full-batch Adam.

    Publishes a bundle containing the model as 'nn', its scaler and any `other_models`.
    Returns the loss and accuracy before the first step and after each step. Every completed step
    is checkpointed under `output_path`, keyed by a fingerprint of the network and the data. A run
    with the same inputs resumes from the latest checkpoint; different inputs start from scratch.
    """
    spark = df.sparkSession
    training_set = TrainingSet(df, task)
    history = []
    if training_set.n_rows:
        checkpoint_store = Versions(
            spark, f"{output_path}/progress-{_fingerprint(network, training_set)}"
        )
        checkpoint_dirs = checkpoint_store.complete()[: steps + 1]
        parameters = network.parameters
        state = Adam.start(network.parameters)
        if checkpoint_dirs:
            checkpoint = np.load(
                io.BytesIO(files.read_bytes(spark, f"{checkpoint_dirs[-1]}/step.npz"))
            )
            history, parameters = (
                checkpoint["history"].tolist(),
                checkpoint["parameters"],
            )
            state = Adam(*checkpoint["next_state"], steps=len(history))
        step_iterator = full_batch_steps(network, training_set, state)
        while len(history) <= steps:
            parameters = state.parameters
            loss, accuracy, state = next(step_iterator)
            history.append([loss, accuracy])
            _save_checkpoint(
                checkpoint_store,
                history=history,
                parameters=parameters,
                next_state=state[:3],
            )
        network = replace(network, parameters=parameters)
    with Versions(spark, output_path).publish() as version_dir:
        Bundle(network.scaler, dict(other_models or {}, nn=network)).save(
            spark, version_dir
        )
    history_rows = [(step, *scores) for step, scores in enumerate(history)]
    return create_local_dataframe(
        spark, history_rows, "step int, loss double, accuracy double"
    )


def _fingerprint(network: Network, training_set: TrainingSet) -> str:
    checksum = training_set.cells.agg(
        bit_xor(xxhash64(*training_set.cells.columns))
    ).first()[0]
    payload = repr((checksum, network.scaler)).encode() + network.parameters.tobytes()
    return hashlib.sha256(payload).hexdigest()[:16]


def _save_checkpoint(checkpoint_store: Versions, **arrays) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    with checkpoint_store.publish() as version_dir:
        files.write_bytes(
            checkpoint_store.spark, f"{version_dir}/step.npz", buffer.getvalue()
        )
