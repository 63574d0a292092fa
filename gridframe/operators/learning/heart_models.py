"""Classifiers that predict the outcome of a heart exam."""

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.operators.exams import IS_COMPLETE, IS_LABELLED, MEASURES, distinct_exams
from gridframe.operators.learning.cross_fitting import (
    fit_to_convergence,
    cross_predict,
    materialize_sorted,
    with_features,
)
from gridframe.runtime import materialize, run_concurrently

N_FOLDS = 5

# Chest pain type is categorical, so it is one-hot encoded; the other measures are used as numbers.
FEATURES = [
    *(f"int(cp_type = {category})" for category in (1, 2, 3)),
    *(name for name in MEASURES if name != "cp_type"),
]


def _positive_class_probability() -> Column:
    return vector_to_array("probability")[1].alias("probability")


def predict_risk_scores(exams: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Score every complete exam with a logistic regression trained on the labelled ones.

    The fit minimises mean log loss plus `l2_penalty` times the squared weights of the standardised
    features. Probabilities are null unless the training data contains both classes.
    """
    complete = materialize(
        distinct_exams(exams, IS_COMPLETE).selectExpr(
            "*", f"({IS_LABELLED}) IS TRUE AS labelled"
        )
    )
    stddev_exprs = (f"if(min({x}) < max({x}), stddev_pop({x}), 0)" for x in FEATURES)
    train_stats = (
        complete.filter("labelled")
        .select(
            *aliased_columns(
                both_outcomes="min(target) < max(target)",
                means=f"array({sql_list(f'avg({x})' for x in FEATURES)})",
                spreads=f"array({sql_list(stddev_exprs)})",
            )
        )
        .first()
    )
    if not train_stats.both_outcomes:
        return complete.selectExpr("exam_id", "labelled", "double(NULL) AS probability")

    # Standardise here because MLlib would scale the penalty by the sample standard deviation.
    standardised = with_features(
        complete,
        [
            f"({x} - {mean}D) / {stddev}D" if stddev else "0"
            for x, mean, stddev in zip(
                FEATURES, train_stats.means, train_stats.spreads, strict=True
            )
        ],
    )
    estimator = LogisticRegression(
        labelCol="target", regParam=2 * l2_penalty, standardization=False, tol=1e-9
    )
    model = fit_to_convergence(estimator, standardised.filter("labelled"))
    return model.transform(standardised).select(
        "exam_id", "labelled", _positive_class_probability()
    )


def compare_models(exams: DataFrame) -> DataFrame:
    """Return each labelled exam's out-of-fold probability from a linear model and a random forest.

    The probability defaults to 0.5 when the training folds are empty.
    """
    labelled = distinct_exams(exams, f"{IS_COMPLETE} AND {IS_LABELLED}")
    dataset = materialize_sorted(
        with_features(labelled, FEATURES).selectExpr(
            "exam_id",
            f"int(pmod(exam_id, {N_FOLDS})) AS fold",
            "target AS label",
            "features",
        ),
        "exam_id",
    )
    estimators = {
        "linear": LogisticRegression(regParam=0.001, tol=1e-4),
        "trees": RandomForestClassifier(
            numTrees=16, maxDepth=5, subsamplingRate=0.5, seed=0
        ),
    }

    def predict_out_of_fold(name: str) -> DataFrame:
        return cross_predict(
            dataset, estimators[name], N_FOLDS, _positive_class_probability()
        ).selectExpr(
            f"'{name}' AS model",
            "exam_id",
            "fold",
            "label AS target",
            "coalesce(predicted, 0.5) AS probability",
        )

    linear_df, forest_df = run_concurrently(
        exams.sparkSession, predict_out_of_fold, estimators
    )
    return linear_df.unionByName(forest_df)
