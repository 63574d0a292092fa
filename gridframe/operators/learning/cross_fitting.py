"""Out-of-fold prediction and evaluation metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.operators.groups import GroupWindows, HotKeys
from gridframe.runtime import materialize, run_concurrently

_MAX_ITERATIONS = 5000


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble SQL expressions into a `features` vector column."""
    values = expr(f"array({sql_list(f'double({feature})' for feature in features)})")
    return df.withColumn("features", array_to_vector(values))


def materialize_sorted(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize partitions sorted by `keys`, so that a seeded fit ignores input row order."""
    return materialize(df.hint("rebalance", *keys).sortWithinPartitions(*keys))


def fit_to_convergence(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a copy of `estimator`, raising `ArithmeticError` if it fails to converge."""
    if not estimator.hasParam("maxIter"):
        return estimator.copy().fit(df)
    model = estimator.copy().setMaxIter(_MAX_ITERATIONS).fit(df)
    summary = model.summary
    n_iterations = (
        summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    )
    if n_iterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"{type(estimator).__name__} did not settle in {n_iterations} steps"
        )
    return model


def cross_predict(
    df: DataFrame, estimator: Estimator, n_folds: int, score: Column | None = None
) -> DataFrame:
    """Replace `features` with `predicted`, the `score` of a model trained on the other folds.

    `df` must have `fold`, `features` and a nullable numeric `label`. If the training folds contain
    only one distinct label, that is the prediction; if they contain none, the prediction is null.
    """
    passthrough_columns = [name for name in df.columns if name != "features"]
    score = col("prediction") if score is None else score
    label_bounds = (
        df.groupBy("fold")
        .agg(*aliased_columns(low="min(label)", high="max(label)"))
        .collect()
    )

    def predict_fold(fold: int) -> DataFrame:
        held_out = df.filter(f"fold = {fold}")
        labels = {
            label for row in label_bounds if row.fold != fold for label in row[1:]
        } - {None}
        if len(labels) < 2:
            constant_label = lit(min(labels, default=None)).cast("double")
            return held_out.select(
                *passthrough_columns, constant_label.alias("predicted")
            )
        model = fit_to_convergence(
            estimator, df.filter(f"fold != {fold} AND label IS NOT NULL")
        )
        # Materialize each fold, or all the models would be serialized to every task of the union.
        return materialize(
            model.transform(held_out).select(
                *passthrough_columns, score.alias("predicted")
            )
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, predict_fold, range(n_folds)),
    )


def binary_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the accuracy and exact ROC AUC of `probability` against `target` for each key."""
    histogram = materialize(
        predictions.groupBy(*keys, "probability").agg(
            *aliased_columns(
                positives="count_if(target = 1)", negatives="count_if(target = 0)"
            )
        )
    )

    def with_negatives_below(df: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.with_sum_before(
            df, ["probability"], "negatives_below", "negatives"
        )

    concordant_pairs = "sum(positives * (negatives_below + negatives / 2))"
    return (
        HotKeys.of(histogram, keys)
        .per_group(histogram, with_negatives_below)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n="sum(positives + negatives)",
                accuracy="sum(if(probability > 0.5, positives, negatives)) / n",
                roc_auc=f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))",
            )
        )
    )
