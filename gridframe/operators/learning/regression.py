"""Least-squares regression, solved in closed form from moments that Spark aggregates in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame

from gridframe.functions.sql import aliased_columns
from gridframe.runtime import create_local_dataframe


@dataclass(frozen=True)
class Moments:
    """The count, means and population covariances of integer columns, as exact fractions."""

    n: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def scales(self) -> np.ndarray:
        """Standardisation factor for each centred column: 1 / stddev, or 0 if it is constant."""
        variances = self.covariance.diagonal()
        return np.array(
            [1 / sqrt(variance) if variance else 0 for variance in variances]
        )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of non-null integer columns, or return None if `df` is empty."""
    terms = ["1", *columns]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = df.selectExpr(
        *(
            f"sum(CAST(bigint({terms[i]}) * {terms[j]} AS decimal(28, 0)))"
            for i, j in pairs
        )
    ).first()
    if sums[0] is None:
        return None
    raw_moments = np.empty((len(terms), len(terms)), object)
    for (i, j), total in zip(pairs, sums, strict=True):
        raw_moments[i, j] = raw_moments[j, i] = Fraction(int(total), int(sums[0]))
    means = raw_moments[0, 1:]
    return Moments(int(sums[0]), means, raw_moments[1:, 1:] - np.outer(means, means))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], response: str
) -> DataFrame:
    """Fit an OLS model and return each term's coefficient and standard error, with row count `n`.

    Both estimates are null if the solution is not unique or there are no residual degrees of
    freedom. The arithmetic is exact, so detecting singularity needs no tolerance.
    """
    terms = ["intercept", *features]
    moments = compute_moments(df, [*features, response])
    n = moments.n if moments else 0
    estimates = [(None, None)] * len(terms)
    inverse = (
        _invert_covariance(moments.covariance[:-1, :-1]) if n > len(terms) else None
    )
    if inverse is not None:
        mean_x = moments.means[:-1]
        cov_xy = moments.covariance[:-1, -1]
        slopes = inverse @ cov_xy
        variance_scale = (moments.covariance[-1, -1] - slopes @ cov_xy) / (
            n - len(terms)
        )
        coefficients = [moments.means[-1] - slopes @ mean_x, *slopes]
        variance_factors = [1 + mean_x @ inverse @ mean_x, *inverse.diagonal()]
        estimates = [
            (float(c), sqrt(variance_scale * v))
            for c, v in zip(coefficients, variance_factors, strict=True)
        ]
    return create_local_dataframe(
        df.sparkSession,
        [(term, *estimate, n) for term, estimate in zip(terms, estimates, strict=True)],
        "term string, coefficient double, std_error double, n bigint",
    )


def _invert_covariance(covariance: np.ndarray) -> np.ndarray | None:
    """Invert a covariance matrix exactly. Return None on a zero pivot, which implies singularity."""
    size = len(covariance)
    augmented = np.hstack([covariance, np.eye(size, dtype=object)])
    for pivot in range(size):
        if augmented[pivot, pivot] == 0:
            return None
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return augmented[:, size:]


def fit_stratum_weighted_lines(
    df: DataFrame, keys: Sequence[str], stratum: str, x: str, y: str
) -> DataFrame:
    """Fit a least-squares line of `y` on `x` per key, giving every stratum equal weight.

    With these weights, a group's moments are the average within-stratum moments plus the moments
    of the stratum means, so no per-row weights are needed.
    """
    stratum_stats = df.groupBy(*keys, stratum).agg(
        *aliased_columns(
            n="count(*)",
            low=f"min({x})",
            high=f"max({x})",
            mean_x=f"avg({x})",
            mean_y=f"avg({y})",
            xx=f"var_pop({x})",
            xy=f"covar_pop({x}, {y})",
            yy=f"var_pop({y})",
        )
    )
    group_stats = stratum_stats.groupBy(*keys).agg(
        *aliased_columns(
            n="sum(n)",
            varies="min(low) < max(high)",
            mean_x="avg(mean_x)",
            mean_y="avg(mean_y)",
            xx="avg(xx) + var_pop(mean_x)",
            xy="avg(xy) + covar_pop(mean_x, mean_y)",
            yy="avg(yy) + var_pop(mean_y)",
        )
    )
    return group_stats.selectExpr(
        *keys,
        "n",
        "if(varies, xy / xx, NULL) AS slope",
        "mean_y - slope * mean_x AS intercept",
        "if(varies, greatest(yy - slope * xy, 0), NULL) AS weighted_mse",
    )
