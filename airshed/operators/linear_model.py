"""Multiple linear regression by least squares, computed from a single aggregation."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from airshed.operators.readings import filter_finite

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12
# A column is treated as constant if its standard deviation is at most this fraction of its mean (numerical noise).
_CONSTANT_FEATURE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model, with its feature means and goodness-of-fit metrics on the ``n`` training rows."""

    intercept: float
    coefficients: dict[str, float]
    means: dict[str, float]
    n: int
    is_unique: bool
    rmse: float | None
    r2: float | None

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from a row's feature columns."""
        terms = (f"{weight}D * {name}" for name, weight in self.coefficients.items())
        return expr(" + ".join([f"{self.intercept}D", *terms]))

    def effect(self) -> Column:
        """Return an expression for a row's prediction minus the mean prediction on the training data."""
        terms = (
            f"{weight}D * ({name} - {self.means[name]}D)"
            for name, weight in self.coefficients.items()
        )
        return expr(" + ".join(terms))


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], target: str, ridge: float = 0.0
) -> LinearModel:
    """Regress ``target`` on ``features`` with an intercept, using only rows where all of them are finite.

    Spark aggregates the covariance matrix, which has one row per feature, and NumPy solves the normal equations.
    ``ridge`` is an L2 penalty on the standardised coefficients, equivalent to that many pseudo-observations with no
    effect. If several models fit equally well, the one with the smallest standardised coefficients is returned and
    ``is_unique`` is false.
    """
    columns = [*features, target]
    return _solve_normal_equations(
        filter_finite(train_df, *columns).agg(*_moment_aggregates(columns)).first(),
        features,
        ridge,
    )


def fit_least_squares_by_group(
    train_df: DataFrame,
    group_col: str,
    features: Sequence[str],
    target: str,
    ridge: float = 0.0,
) -> dict[str, LinearModel]:
    """Fit a ``fit_least_squares`` model for each value of the low-cardinality ``group_col``, in a single pass."""
    columns = [*features, target]
    group_moments = (
        filter_finite(train_df, *columns)
        .groupBy(group_col)
        .agg(*_moment_aggregates(columns))
    )
    return {
        moments[group_col]: _solve_normal_equations(moments, features, ridge)
        for moments in group_moments.collect()
    }


def _moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the aggregates ``n``, ``means`` and ``upper`` (the upper triangle of the covariance matrix)."""
    covariance_exprs = (
        f"covar_pop({a}, {b})"
        for a, b in itertools.combinations_with_replacement(columns, 2)
    )
    return [
        expr("count(*) AS n"),
        expr(f"array({', '.join(f'avg({name})' for name in columns)}) AS means"),
        expr(f"array({', '.join(covariance_exprs)}) AS upper"),
    ]


def _solve_normal_equations(
    moments: Row, features: Sequence[str], ridge: float
) -> LinearModel:
    n_cols = len(features) + 1
    means = np.zeros(n_cols)
    covariance = np.zeros((n_cols, n_cols))
    # Extreme values can overflow the aggregates. Leave the moments at zero in that case, as no fit is possible.
    if moments.n and np.isfinite(moments.means + moments.upper).all():
        means[:] = moments.means
        covariance[np.triu_indices(n_cols)] = covariance.T[np.triu_indices(n_cols)] = (
            moments.upper
        )
    is_constant = np.sqrt(np.diag(covariance)) <= _CONSTANT_FEATURE_TOLERANCE * np.abs(
        means
    )
    covariance[is_constant] = covariance[:, is_constant] = 0

    scale = np.sqrt(np.diag(covariance)[:-1])
    scale[scale == 0] = np.inf
    correlations = covariance[:-1, :-1] / np.outer(scale, scale)
    regularised = correlations + np.eye(len(features)) * ridge / max(moments.n, 1)
    weights = (
        np.linalg.lstsq(
            regularised, covariance[:-1, -1] / scale, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        / scale
    )

    residual_weights = np.append(-weights, 1.0)
    mse = max(float(residual_weights @ covariance @ residual_weights), 0.0)
    target_variance = float(covariance[-1, -1])
    return LinearModel(
        intercept=float(residual_weights @ means),
        coefficients=dict(zip(features, weights.tolist())),
        means=dict(zip(features, means.tolist())),
        n=moments.n,
        is_unique=bool(
            np.linalg.eigvalsh(correlations).min() >= _COLLINEARITY_TOLERANCE
        ),
        rmse=mse**0.5 if moments.n else None,
        r2=1 - mse / target_variance if target_variance else None,
    )
