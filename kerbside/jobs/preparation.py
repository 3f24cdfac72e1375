"""Jobs that publish model inputs for use outside the training job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kerbside.domain import SEED, Task
from kerbside.models.kernel import KernelMap
from kerbside.models.scaler import Scaler
from kerbside.models.training_set import sample_cells
from kerbside.operators.rows import count_rows
from kerbside.operators.sampling import stratified_split
from kerbside.runtime import run_in_parallel
from kerbside.sources.tables import write_tables
from kerbside.sources.versions import Versions

_SPLITS = ("train", "test")


def write_split_tables(
    df: DataFrame, task: Task, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Publish `train` and `test` with raw and scaled features, plus the scaler fitted on `train`.

    Returns the union of both written tables, with a `split` column identifying each row's table.
    """
    spark = df.sparkSession
    split_df = stratified_split(df, task, seed=seed)
    subsets = {name: split_df.filter(col("split") == name) for name in _SPLITS}
    scaler = Scaler.fit(subsets["train"], task.features)
    scaled_cols = [
        scaler.column(name).alias(f"{name}_scaled") for name in task.features
    ]
    tables = {
        name: subset.select(task.key, *task.features, *scaled_cols, task.label)
        for name, subset in subsets.items()
    }
    with Versions(spark, output_dir).publish() as version_dir:
        writes = [
            lambda: write_tables(version_dir, **tables),
            lambda: scaler.save(spark, version_dir),
        ]
        run_in_parallel(spark, writes)
    train_df, test_df = (
        spark.read.schema(table.schema)
        .parquet(f"{version_dir}/{name}")
        .withColumn("split", lit(name))
        for name, table in tables.items()
    )
    return train_df.unionByName(test_df)


def publish_kernel_map(
    df: DataFrame,
    scaler: Scaler,
    output_dir: str,
    n_landmarks: int = 128,
    seed: int = SEED,
) -> KernelMap:
    """Fit a kernel map on rows with no null features and publish it for use on new data."""
    sample = sample_cells(
        count_rows(df, scaler.features), scaler.features, n_landmarks, seed
    )
    kernel_map = KernelMap.fit(sample, scaler, gamma=1 / len(scaler.features))
    with Versions(df.sparkSession, output_dir).publish() as version_dir:
        kernel_map.save(df.sparkSession, version_dir)
    return kernel_map
