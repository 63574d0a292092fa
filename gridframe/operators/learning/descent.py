"""Linear regression on standardised features by gradient descent.

The full-batch gradient of the squared error depends only on the data's moments. The batch methods
therefore scan the data once, not once per update, and still produce the same iterates.
"""

from collections.abc import Callable, Iterable
from math import ceil, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridframe.functions.sql import sql_list
from gridframe.operators.groups import SkewedGroupWindows
from gridframe.operators.learning.regression import Moments, compute_moments
from gridframe.runtime import materialize, create_local_dataframe

# Learning rate schedules, as functions of the zero-based update index t.
SCHEDULES: dict[str, Callable[[int], float]] = {
    "constant": lambda t: 0.01,
    "slow": lambda t: 0.001,
    "exponential": lambda t: 0.01 * exp(-0.01 * t),
    "inverse": lambda t: 0.01 / (1 + 0.01 * t),
    "step": lambda t: 0.01 * 0.5 ** (t // 25),
}

# A gradient below this fraction of the initial gradient is treated as zero.
_ROUNDING_TOLERANCE = 1e-13

# Mini-batch training runs until the loss is within this relative tolerance of the minimum.
_CONVERGENCE_TOLERANCE = 0.002
# The minimum number of tasks per epoch, and the maximum number of batches per task.
_MIN_SEGMENTS = 8
_BATCHES_PER_SEGMENT = 5000


class SquaredLoss:
    """The mean squared error as a function of the intercept and the standardised weights."""

    def __init__(self, moments: Moments):
        covariance = moments.covariance.astype(float)
        scales = moments.scales[:-1]
        self.gram = np.eye(len(scales) + 1)
        self.gram[1:, 1:] = covariance[:-1, :-1] * np.outer(scales, scales)
        self.pull = np.append(float(moments.means[-1]), covariance[:-1, -1] * scales)
        self._variance = covariance[-1, -1]

    def __call__(self, parameters: np.ndarray) -> float:
        bias = parameters[0] - self.pull[0]
        weights = parameters[1:]
        explained_variance = weights @ (2 * self.pull[1:] - self.gram[1:, 1:] @ weights)
        return float(bias**2 + max(self._variance - explained_variance, 0))

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the full-batch gradient."""
        return 2 * (self.gram @ parameters - self.pull)

    def best_rate(self, gradient: np.ndarray) -> float:
        """Return the optimal step size along the negative gradient (exact line search)."""
        return (gradient @ gradient) / (2 * gradient @ self.gram @ gradient)


def scheduled_descent(df: DataFrame, x: str, y: str, n_updates: int = 100) -> DataFrame:
    """Return the parameters and loss after each batch gradient descent update, per schedule."""
    history = []
    if moments := compute_moments(df, [x, y]):
        loss = SquaredLoss(moments)
        for name, schedule in SCHEDULES.items():
            parameters = np.zeros(2)
            for t in range(n_updates):
                parameters -= schedule(t) * loss.gradient(parameters)
                history.append(
                    (name, t + 1, parameters[1], parameters[0], loss(parameters))
                )
    schema = (
        "schedule string, n_updates int, slope double, intercept double, loss double"
    )
    return create_local_dataframe(df.sparkSession, history, schema)


def steepest_descent(
    df: DataFrame, features: dict[str, str], response: str, n_updates: int = 10
) -> DataFrame:
    """Return parameters after each exact line search. `features` maps weight names to columns."""
    history = []
    if moments := compute_moments(df, [*features.values(), response]):
        loss = SquaredLoss(moments)
        parameters = np.zeros(len(loss.pull))
        best_loss = np.inf
        for t in range(n_updates):
            gradient = loss.gradient(parameters)
            if np.linalg.norm(gradient) > _ROUNDING_TOLERANCE * np.linalg.norm(
                loss.pull
            ):
                parameters -= loss.best_rate(gradient) * gradient
            # At the optimum, rounding error alone could make the loss appear to increase.
            best_loss = min(best_loss, loss(parameters))
            history.append((t + 1, *parameters, best_loss))
    return create_local_dataframe(
        df.sparkSession, history, f"n_updates int, {_result_schema(features)}"
    )


def minibatch_descent(
    df: DataFrame,
    row_id: str,
    features: dict[str, str],
    response: str,
    batch_size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Fit by mini-batch SGD and return one row with `n`, the parameters and the full-data loss.

    The rows are shuffled once, and each epoch batches them from a new random offset. Gradients are
    computed on whitened features, so that outliers and collinearity do not slow convergence.
    Each update is an affine map of the parameters, so tasks compose segments of updates in
    parallel, with the same result as applying all updates sequentially.

    Training runs until the loss is within 0.2% of the exact minimum, computed from the moments.
    """
    spark = df.sparkSession
    columns = [*features.values(), response]
    schema = f"n bigint, {_result_schema(features)}"
    hashed = df.selectExpr(
        "0 AS whole", f"xxhash64({row_id}, {seed}) AS draw", row_id, *columns
    )
    shuffled = SkewedGroupWindows(["whole"]).with_rank(
        hashed, ["draw", row_id], "place"
    )
    df = materialize(shuffled.select("place", *columns))
    moments = compute_moments(df, columns)
    if moments is None:
        return create_local_dataframe(spark, [], schema)

    space = _WhitenedSpace(moments)
    rng = np.random.default_rng(seed)
    n_batches = ceil(moments.n / batch_size)
    segment_size = batch_size * min(
        ceil(n_batches / _MIN_SEGMENTS), _BATCHES_PER_SEGMENT
    )
    weights, learning_rate = space.start, 1.0
    while not space.is_near_optimum(weights):
        offset = rng.integers(moments.n)
        rotated = df.withColumn("place", expr(f"(place + {offset}) % {moments.n}"))
        compose_updates = _make_update_composer(
            space, batch_size, learning_rate / moments.n
        )
        segments = rotated.groupBy(expr(f"place div {segment_size}"))
        affine_maps = segments.applyInArrow(
            compose_updates, "first bigint, map array<double>"
        )
        candidate = np.append(weights, 1)
        for _, affine_map in sorted(affine_maps.collect()):
            candidate = np.reshape(affine_map, (len(candidate), -1)) @ candidate
        if space.excess(candidate[:-1]) < (1 - learning_rate / 4) * space.excess(
            weights
        ):
            weights = candidate[:-1]
        elif (learning_rate := learning_rate / 2) < _ROUNDING_TOLERANCE:
            raise ArithmeticError(
                "Rounding errors keep the descent from reaching the minimum"
            )
    result = (
        moments.n,
        *space.parameters(weights),
        space.least_loss + space.excess(weights),
    )
    return create_local_dataframe(spark, [result], schema)


class _WhitenedSpace:
    """Coordinates in which the features are uncorrelated with unit variance, intercept first.

    In this space, the excess loss equals the squared distance to the optimum. The axes are computed
    in exact fractions to distinguish constant and collinear features from nearly collinear ones.
    """

    def __init__(self, moments: Moments):
        covariance = moments.covariance[:-1, :-1]
        response_cov = moments.covariance[:-1, -1]
        axes, variances = [], []
        for axis in np.eye(len(covariance), dtype=object):
            for prev_axis, variance in zip(axes, variances, strict=True):
                axis = axis - prev_axis * (prev_axis @ covariance @ axis / variance)
            if variance := axis @ covariance @ axis:
                axes.append(axis)
                variances.append(variance)
        axes = np.array(axes, object).reshape(-1, len(covariance))
        projected_cov = axes @ response_cov
        stddevs = np.sqrt(np.array(variances, float))

        self.centre = moments.means[:-1].astype(float)
        self.axes = axes.astype(float).T / stddevs
        self.start = np.append(float(moments.means[-1]), np.zeros(len(axes)))
        self.least_loss = float(
            moments.covariance[-1, -1] - sum(projected_cov**2 / variances)
        )
        self._optimum = np.append(self.start[0], projected_cov.astype(float) / stddevs)
        self._deviations = np.sqrt(covariance.diagonal().astype(float))

    def excess(self, weights: np.ndarray) -> float:
        return float(((weights - self._optimum) ** 2).sum())

    def is_near_optimum(self, weights: np.ndarray) -> bool:
        abs_tolerance = _ROUNDING_TOLERANCE * self.excess(self.start)
        return (
            self.excess(weights)
            <= _CONVERGENCE_TOLERANCE * self.least_loss + abs_tolerance
        )

    def parameters(self, weights: np.ndarray) -> np.ndarray:
        """Convert whitened `weights` to the intercept and the standardised feature weights."""
        return np.append(weights[0], self.axes @ weights[1:] * self._deviations)


def _make_update_composer(
    space: _WhitenedSpace, batch_size: int, step_size: float
) -> Callable[[pa.Table], pa.Table]:
    """Build a UDF that composes a segment's updates, in order, into a matrix on `[*weights, 1]`."""

    def compose_updates(segment: pa.Table) -> pa.Table:
        row_numbers, *features, response = segment.sort_by("place").columns
        whitened = (np.column_stack(features) - space.centre) @ space.axes
        design = np.column_stack(
            [np.ones(len(segment)), whitened, -np.array(response, float)]
        )
        affine_map = np.eye(design.shape[1])
        for batch in np.split(design, range(batch_size, len(segment), batch_size)):
            affine_map[:-1] -= step_size * batch[:, :-1].T @ (batch @ affine_map)
        return pa.table({"first": row_numbers[:1], "map": [affine_map.ravel()]})

    return compose_updates


def _result_schema(features: Iterable[str]) -> str:
    return sql_list(f"{name} double" for name in ("intercept", *features, "loss"))
