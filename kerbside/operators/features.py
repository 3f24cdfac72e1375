"""Feature preparation and training statistics: vectors, moments, class counts and weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from kerbside.domain import Task
from kerbside.functions.literals import lookup
from kerbside.functions.numbers import safe_divide, weighted_count_if
from kerbside.operators.sampling import IS_TEST, IS_TRAIN
from kerbside.runtime import collect_bounded

# More distinct labels than this indicates a mistake, such as passing an ID column as the label.
MAX_CLASSES = 1000


def project_features(df: DataFrame, task: Task) -> DataFrame:
    """Project valid rows to (key, features, label), without re-encoding feature codes or labels."""
    return task.usable(df).selectExpr(
        task.key,
        f"cast(array({', '.join(task.features)}) AS array<double>) AS features",
        f"{task.label} AS label",
    )


def build_vector_task(
    df: DataFrame, key_col: str, vector_col: str, label_col: str, width: int
) -> tuple[DataFrame, Task]:
    """Expand labelled vectors into one column per component and build the matching `Task`.

    Only vectors of exactly `width` finite values are kept. A label needs at least two such vectors
    to become a class, since a single example cannot be used for both training and testing.
    """
    features = tuple(f"{vector_col}_{i}" for i in range(width))
    valid_df = df.filter(
        f"""{label_col} IS NOT NULL AND array_size({vector_col}) = {width}
            AND forall({vector_col}, value -> abs(value) < double('infinity'))"""
    )
    labels_df = (
        valid_df.groupBy(label_col).count().filter("count > 1").orderBy(label_col)
    )
    classes = tuple(row[label_col] for row in collect_bounded(labels_df, MAX_CLASSES))
    components = (
        f"get({vector_col}, {i}) AS {name}" for i, name in enumerate(features)
    )
    return valid_df.selectExpr(key_col, *components, label_col), Task(
        key_col, features, label_col, classes
    )


def compute_feature_moments(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute feature_no, n_rows, mean, population variance and scale per group and feature.

    A constant feature has a variance of exactly 0 and a scale of 1. `df` must have no missing
    values and may be a streaming DataFrame.
    """
    moment_exprs = (
        f"""struct('{name}' AS feature, {i} AS feature_no, count(*) AS n_rows,
                   if(min({name}) = max({name}), double(min({name})), avg({name})) AS mean,
                   if(min({name}) = max({name}), 0D, var_pop({name})) AS variance)"""
        for i, name in enumerate(features)
    )
    return (
        df.groupBy(*group_cols)
        .agg(expr(f"array({', '.join(moment_exprs)}) AS moments"))
        .select(*group_cols, inline("moments"))
        .filter("n_rows > 0")
        .withColumn("scale", expr("if(variance = 0, 1D, sqrt(variance))"))
    )


def compute_rbf_gamma(moments_df: DataFrame) -> DataFrame:
    """Compute gamma = 1 / (n_features * variance of all values) for raw and scaled features.

    The overall variance is the mean within-feature variance plus the variance of the feature means,
    so it can be derived from `compute_feature_moments` without another pass over the data.
    """
    return (
        moments_df.selectExpr(
            """stack(2, 'raw', mean, variance, 'scaled', 0D, double(variance > 0))
               AS (basis, mean, variance)"""
        )
        .groupBy("basis")
        .agg(
            expr("avg(variance) + var_pop(mean) AS cell_variance"),
            expr("count(*) AS width"),
        )
        .selectExpr(
            "basis",
            "cell_variance",
            "coalesce(try_divide(1, width * cell_variance), 1D) AS gamma",
        )
    )


def compute_class_distribution(
    df: DataFrame, task: Task, group_cols: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute `n_rows` and `percent` per group and class, including classes with no rows."""
    count_exprs = (
        f"struct({code} AS label, {weighted_count_if(f'{task.label} = {code}', weight)} AS n_rows)"
        for code in task.classes
    )
    return (
        df.filter(task.is_labelled())
        .groupBy(*group_cols)
        .agg(
            expr(f"array({', '.join(count_exprs)}) AS tallies"),
            expr(f"sum({weight}) AS total"),
        )
        .select(*group_cols, inline("tallies"), "total")
        .select(
            *group_cols,
            "label",
            "n_rows",
            safe_divide(100.0 * col("n_rows"), "total").alias("percent"),
        )
    )


def compute_split_sizes(df: DataFrame, task: Task, weight: str = "1") -> DataFrame:
    """Count rows per split and class name, with 'all' for totals and 0 for empty combinations."""
    split_filters = {"train": IS_TRAIN, "test": IS_TEST, "all": "true"}
    class_filters = {
        name: f"{task.label} = {code}" for code, name in task.names.items()
    }
    count_exprs = [
        struct(
            lit(split),
            lit(name),
            expr(weighted_count_if(f"{in_split} AND {in_class}", weight)),
        )
        for split, in_split in split_filters.items()
        for name, in_class in (class_filters | {"all": "true"}).items()
    ]
    sizes_df = df.agg(array(*count_exprs).alias("cells"))
    return sizes_df.selectExpr("inline(cells) AS (split, class_name, n_rows)")


def compute_balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute row weights that balance the classes present: n_rows / (n_classes * class_count)."""
    total = sum(class_counts.values())
    return {
        code: total / (len(class_counts) * count)
        for code, count in class_counts.items()
    }


def with_class_weights(df: DataFrame, task: Task) -> DataFrame:
    """Return the valid rows with their balanced class `weight`."""
    valid_df = task.usable(df)
    weights = compute_balanced_weights(
        dict(valid_df.groupBy(task.label).count().collect())
    )
    return valid_df.withColumn(
        "weight", lookup(col(task.label), weights, "bigint", "double")
    )
