"""Test model fits against NumPy reference implementations on synthetic exam records."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from gridframe.operators.exams import MEASURES
from gridframe.plans import exams, models
from tests.support.odd_corpus import make_edge_case_exams
from tests.support.tables import assert_same_rows, collect_sorted_rows, write_tables

RECORDS = make_edge_case_exams(Random(0), 1500)
ALL = pd.DataFrame(RECORDS)
COMPLETE_EXAMS = ALL.dropna(subset=MEASURES).query(
    "blood_pressure > 0 and cholesterol > 0"
)
LABELLED_EXAMS = COMPLETE_EXAMS.query("target in (0, 1)")
LABELLED_RECORDS = [RECORDS[i] for i in LABELLED_EXAMS.index]
PREDICTORS = ["age", "blood_pressure", "cholesterol"]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("exams"), heart_exams=RECORDS + RECORDS[:200]
    )


def build_design_matrix(
    features: pd.DataFrame, train_index: pd.Index | None = None
) -> np.ndarray:
    """Return an intercept column followed by the standardised features."""
    train_features = features if train_index is None else features.loc[train_index]
    scaled = (features - train_features.mean()) / train_features.std(ddof=0).replace(
        0, np.inf
    )
    return np.column_stack([np.ones(len(features)), scaled])


def compute_roc_auc(scores: pd.Series, targets: pd.Series) -> float:
    pairwise_signs = np.sign(
        np.subtract.outer(scores[targets == 1].values, scores[targets == 0].values)
    )
    return (pairwise_signs.mean() + 1) / 2


def test_least_squares_matches_numpy(spark, tables):
    x = np.column_stack([np.ones(len(COMPLETE_EXAMS)), COMPLETE_EXAMS[PREDICTORS]])
    y = COMPLETE_EXAMS.max_heart_rate
    coefficients, (squared_error,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(
        np.linalg.inv(x.T @ x).diagonal() * squared_error / (len(y) - 4)
    )

    expected = zip(
        ["intercept", *PREDICTORS], coefficients, std_errors, [len(y)] * 4, strict=True
    )
    assert_same_rows(
        collect_sorted_rows(exams.least_squares_fit(spark, tables)), expected
    )


@pytest.mark.parametrize(
    "records",
    [
        pytest.param([], id="no exams"),
        pytest.param(LABELLED_RECORDS[:4], id="no degree of freedom"),
        pytest.param(
            [exam | {"age": 50} for exam in LABELLED_RECORDS[:30]], id="constant"
        ),
        pytest.param(
            [
                exam | {"cholesterol": 3 * exam["blood_pressure"] + 7}
                for exam in LABELLED_RECORDS[:30]
            ],
            id="collinear",
        ),
    ],
)
def test_least_squares_returns_nulls_for_degenerate_input(spark, tmp_path, records):
    fit_df = exams.least_squares_fit(spark, write_tables(tmp_path, heart_exams=records))
    assert collect_sorted_rows(fit_df.drop("term")) == [(None, None, len(records))] * 4


def test_learning_rate_schedules_match_full_batch_gradient_descent(spark, tables):
    train_pdf = ALL.dropna(subset=["age", "max_heart_rate"])
    x = build_design_matrix(train_pdf[["age"]])
    y = train_pdf.max_heart_rate.values
    t = np.arange(100)
    schedules = {
        "constant": [0.01] * 100,
        "slow": [0.001] * 100,
        "exponential": 0.01 * np.exp(-t / 100),
        "inverse": 1 / (100 + t),
        "step": np.repeat([0.01, 0.005, 0.0025, 0.00125], 25),
    }
    expected = []
    for name, rates in schedules.items():
        weights = np.zeros(2)
        for n_updates, rate in enumerate(rates, start=1):
            weights = weights - rate * 2 * (x @ weights - y) @ x / len(y)
            expected.append(
                (
                    name,
                    n_updates,
                    weights[1],
                    weights[0],
                    np.mean((x @ weights - y) ** 2),
                )
            )

    assert_same_rows(
        collect_sorted_rows(exams.gradient_descent_schedules(spark, tables)), expected
    )


def test_line_search_uses_optimal_step_size(spark, tables):
    x = build_design_matrix(COMPLETE_EXAMS[PREDICTORS])
    y = COMPLETE_EXAMS.max_heart_rate.values
    weights, expected = np.zeros(4), []
    for n_updates in range(1, 11):
        descent_direction = (y - x @ weights) @ x
        (step_size,), *_ = np.linalg.lstsq(
            (x @ descent_direction)[:, None], y - x @ weights
        )
        weights = weights + step_size * descent_direction
        expected.append((n_updates, *weights, np.mean((x @ weights - y) ** 2)))

    assert_same_rows(
        collect_sorted_rows(exams.line_search_descent(spark, tables)), expected
    )


def test_line_search_leaves_weights_unchanged_on_zero_gradient(spark, tmp_path):
    history_df = exams.line_search_descent(
        spark, write_tables(tmp_path, heart_exams=LABELLED_RECORDS[:1])
    )
    assert (
        collect_sorted_rows(history_df.drop("n_updates"))
        == [(LABELLED_RECORDS[0]["max_heart_rate"], 0, 0, 0, 0)] * 10
    )


@pytest.mark.parametrize(
    "records",
    [
        pytest.param(LABELLED_RECORDS, id="typical"),
        pytest.param(LABELLED_RECORDS[:8], id="fewer than a batch"),
        pytest.param(
            [LABELLED_RECORDS[0] | {"cholesterol": 10**9}, *LABELLED_RECORDS[1:]],
            id="outlier",
        ),
        pytest.param(
            [
                LABELLED_RECORDS[0] | {"age": 9999, "cholesterol": 999_999},
                *LABELLED_RECORDS[1:],
            ],
            id="lever",
        ),
        pytest.param(
            [
                LABELLED_RECORDS[0] | {"age": 999_999, "cholesterol": 999_999_999},
                *LABELLED_RECORDS[1:],
            ],
            id="long lever",
        ),
        pytest.param(
            [
                exam | {"cholesterol": 2 * exam["blood_pressure"]}
                for exam in LABELLED_RECORDS
            ],
            id="collinear",
        ),
        pytest.param([exam | {"age": 50} for exam in LABELLED_RECORDS], id="constant"),
        pytest.param(
            [exam | {"exam_id": i} for i, exam in enumerate(LABELLED_RECORDS * 50)],
            id="several shards",
        ),
    ],
)
def test_minibatch_loss_is_within_one_percent_of_least_squares(
    limited, tmp_path, records
):
    train_pdf = pd.DataFrame(records)
    x = build_design_matrix(train_pdf[PREDICTORS])
    y = train_pdf.max_heart_rate.values
    optimal_loss = np.mean((x @ np.linalg.lstsq(x, y)[0] - y) ** 2)

    fit_df = exams.minibatch_descent(
        limited(1000), write_tables(tmp_path, heart_exams=records)
    )

    ((n_exams, *weights, loss),) = collect_sorted_rows(fit_df)
    assert n_exams == len(records)
    assert loss == pytest.approx(np.mean((x @ weights - y) ** 2))
    assert loss <= 1.01 * optimal_loss


def test_minibatch_descent_is_independent_of_partitioning(spark, limited, tables):
    limited_session = limited(7)
    limited_session.conf.set("spark.sql.shuffle.partitions", 11)
    fits = (
        collect_sorted_rows(exams.minibatch_descent(session, tables))
        for session in (spark, limited_session)
    )
    assert_same_rows(*fits)


def test_minibatch_descent_fits_single_exam_exactly(spark, tmp_path):
    fit_df = exams.minibatch_descent(
        spark, write_tables(tmp_path, heart_exams=LABELLED_RECORDS[:1])
    )
    assert collect_sorted_rows(fit_df) == [
        (1, LABELLED_RECORDS[0]["max_heart_rate"], 0, 0, 0, 0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        exams.gradient_descent_schedules,
        exams.line_search_descent,
        exams.minibatch_descent,
        models.heart_risk_model,
        models.heart_model_comparison,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_risk_model_matches_l2_regularised_logistic_regression(spark, tables):
    pain_dummies = {
        f"pain_{cp_type}": (COMPLETE_EXAMS.cp_type == cp_type).astype(float)
        for cp_type in (1, 2, 3)
    }
    x = build_design_matrix(
        COMPLETE_EXAMS[MEASURES].drop(columns="cp_type").assign(**pain_dummies),
        LABELLED_EXAMS.index,
    )
    is_labelled = COMPLETE_EXAMS.index.isin(LABELLED_EXAMS.index)
    x_train = x[is_labelled]
    weights = np.zeros(13)
    l2_penalty = np.diag([0] + [0.01] * 12)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        gradient = (probabilities - LABELLED_EXAMS.target.values) @ x_train / len(
            x_train
        ) + l2_penalty @ weights
        hessian = (
            x_train.T * probabilities * (1 - probabilities) @ x_train / len(x_train)
            + l2_penalty
        )
        weights -= np.linalg.solve(hessian, gradient)

    exam_ids, labelled, probabilities = zip(
        *collect_sorted_rows(models.heart_risk_model(spark, tables)), strict=True
    )

    assert (list(exam_ids), list(labelled)) == (
        list(COMPLETE_EXAMS.exam_id),
        list(is_labelled),
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-x @ weights)), abs=1e-6)


def test_risk_probability_is_null_without_both_classes(spark, tmp_path):
    records = [LABELLED_RECORDS[0] | {"target": 1}, LABELLED_RECORDS[1] | {"target": 2}]
    predictions_df = models.heart_risk_model(
        spark, write_tables(tmp_path, heart_exams=records)
    )
    assert collect_sorted_rows(predictions_df, "labelled", "probability") == [
        (False, None),
        (True, None),
    ]


@pytest.fixture(scope="module")
def comparison(spark, tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("comparison")
    return models.heart_model_comparison(spark, tables, str(output_dir)), output_dir


def test_both_models_beat_single_feature_auc_on_held_out_exams(comparison):
    feature_aucs = [
        compute_roc_auc(LABELLED_EXAMS[name], LABELLED_EXAMS.target)
        for name in MEASURES
    ]
    predictions_by_model = dict(list(comparison[0].toPandas().groupby("model")))

    assert list(predictions_by_model) == ["linear", "trees"]
    for model_pdf in predictions_by_model.values():
        assert sorted(model_pdf.exam_id) == list(LABELLED_EXAMS.exam_id)
        assert (model_pdf.fold == model_pdf.exam_id % 5).all()
        assert compute_roc_auc(model_pdf.probability, model_pdf.target) > max(
            max(feature_aucs), 1 - min(feature_aucs)
        )


def test_metrics_are_stored_per_model_and_fold(comparison):
    predictions_df, output_dir = comparison
    expected = [
        (
            *key,
            len(fold_pdf),
            ((fold_pdf.probability > 0.5) == fold_pdf.target).mean(),
            compute_roc_auc(fold_pdf.probability, fold_pdf.target),
        )
        for key, fold_pdf in predictions_df.toPandas().groupby(["model", "fold"])
    ]
    assert_same_rows(collect_sorted_rows(output_dir / "metrics"), expected)


def test_held_out_labels_do_not_leak_into_fold_predictions(spark, comparison, tmp_path):
    flipped_records = [
        exam | {"target": 1 - exam["target"]} if exam["exam_id"] % 5 == 2 else exam
        for exam in LABELLED_RECORDS
    ]
    rerun_df = models.heart_model_comparison(
        spark, write_tables(tmp_path, heart_exams=flipped_records)
    )
    before_df, after_df = (
        df.where("fold = 2").drop("target") for df in (comparison[0], rerun_df)
    )
    assert_same_rows(collect_sorted_rows(after_df), collect_sorted_rows(before_df))


def test_comparison_predicts_equal_class_probabilities_for_single_exam(spark, tmp_path):
    predictions_df = models.heart_model_comparison(
        spark, write_tables(tmp_path, heart_exams=LABELLED_RECORDS[:1])
    )
    assert collect_sorted_rows(predictions_df, "model", "probability") == [
        ("linear", 0.5),
        ("trees", 0.5),
    ]
