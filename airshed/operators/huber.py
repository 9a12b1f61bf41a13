"""Outlier-robust linear regression that minimises the Huber loss."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from airshed.functions.values import lookup
from airshed.operators.readings import filter_finite
from airshed.operators.statistics import exceeds_tolerance_sql
from airshed.runtime import checkpoint, create_small_df

_MAX_PASSES = 500
# A fit has converged once the step size is below this fraction of the Huber threshold,
# or below the numerical precision of the coefficients and the loss.
_TOLERANCE = 1e-11
_PRECISION = 1e-15


def fit_huber_by_group(
    pairs: DataFrame, group_col: str, groups: Sequence[str], threshold: float
) -> DataFrame:
    """Fit a Huber regression of ``y`` on ``x`` for each of ``groups``.

    Returns ``group_col, n, slope, intercept, mean_loss``; the last three are null if x is constant. Each
    iteration runs one aggregation over the distinct pairs, shared by all groups. The loss is piecewise
    quadratic, so Newton's method reaches the exact minimum in a few iterations.
    """
    pair_counts = checkpoint(
        filter_finite(pairs, "x", "y")
        .filter(col(group_col).isin(*groups))
        .groupBy(group_col, "x", "y")
        .count()
    )
    group_stats = pair_counts.groupBy(group_col).agg(
        expr("sum(count) AS n"),
        expr("approx_percentile(x, 0.5, 100) AS mid_x"),
        expr("approx_percentile(y, 0.5, 100) AS mid_y"),
        expr(
            f"IF({exceeds_tolerance_sql('min(x)', 'max(x)')}, max(x) - min(x), 0) AS span"
        ),
    )
    stats_by_group = {row[group_col]: row for row in group_stats.collect()}
    solvers = {
        group: _NewtonSolver(row.mid_x, row.span, np.array([row.mid_y, 0.0]))
        for group, row in stats_by_group.items()
        if row.span
    }

    active_solvers = dict(solvers)
    for _ in range(_MAX_PASSES):
        if not active_solvers:
            break
        for loss_terms in _aggregate_loss_terms(
            pair_counts, group_col, active_solvers, threshold
        ):
            if solvers[loss_terms[group_col]].advance(loss_terms, threshold):
                del active_solvers[loss_terms[group_col]]
    if active_solvers:
        raise ArithmeticError(
            f"The robust fit did not converge for {sorted(active_solvers)}."
        )

    rows = []
    for group in groups:
        n = stats_by_group[group].n if group in stats_by_group else 0
        rows.append(
            (
                group,
                n,
                *(solvers[group].result(n) if group in solvers else (None, None, None)),
            )
        )
    schema = f"{group_col} string, n bigint, slope double, intercept double, mean_loss double"
    return create_small_df(pairs.sparkSession, rows, schema)


@dataclass
class _NewtonSolver:
    """Damped Newton solver for ``y = line[0] + line[1] * (x - centre) / span``.

    A damping of 1 gives an iteratively reweighted least squares (IRLS) step, which always lowers the loss.
    A damping near 0 gives a Newton step, which converges much faster. The damping decreases after an
    accepted step and increases after a rejected one.
    """

    centre: float
    span: float
    line: np.ndarray
    damping: float = 0.01
    best_line: np.ndarray | None = None
    best: Row | None = None

    def advance(self, loss_terms: Row, threshold: float) -> bool:
        """Update ``line`` from the loss terms evaluated at it, and return whether the fit has converged."""
        if self.best is None or self.damping == 1 or self._improves(loss_terms):
            self.best_line, self.best = self.line, loss_terms
            self.damping = max(self.damping / 10, 1e-9)
        else:
            self.damping = min(self.damping * 5, 1)
        hessian = self._matrix("inner") + self.damping * self._matrix("outer")
        neg_gradient = np.array([self.best.pull0, self.best.pull1])
        self.line = self.best_line + np.linalg.lstsq(hessian, neg_gradient)[0]
        irls_step = np.linalg.lstsq(
            self._matrix("inner") + self._matrix("outer"), neg_gradient
        )[0]
        return (
            np.abs(irls_step).max()
            <= _TOLERANCE * threshold + _PRECISION * np.abs(self.best_line).max()
        )

    def result(self, n: int) -> tuple[float, float, float]:
        """Return the slope, intercept and mean loss of the best fit."""
        slope = float(self.best_line[1] / self.span)
        return slope, float(self.best_line[0] - slope * self.centre), self.best.loss / n

    def _improves(self, loss_terms: Row) -> bool:
        """Return whether the loss decreased, using the gradients at both ends of the step to resolve near ties."""
        if not math.isclose(loss_terms.loss, self.best.loss, rel_tol=1000 * _PRECISION):
            return loss_terms.loss < self.best.loss
        return (self.line - self.best_line) @ [
            loss_terms.pull0 + self.best.pull0,
            loss_terms.pull1 + self.best.pull1,
        ] > 0

    def _matrix(self, prefix: str) -> np.ndarray:
        return np.array(
            [
                [self.best[f"{prefix}{row + column}"] for column in (0, 1)]
                for row in (0, 1)
            ]
        )


def _aggregate_loss_terms(
    pair_counts: DataFrame,
    group_col: str,
    solvers: dict[str, _NewtonSolver],
    threshold: float,
) -> list[Row]:
    """Compute each group's loss, negative gradient (``pull``), and inlier and outlier curvature (``inner``, ``outer``)."""
    params_by_group = {
        group: [solver.centre, solver.span, *solver.line.tolist()]
        for group, solver in solvers.items()
    }
    residuals = (
        pair_counts.filter(col(group_col).isin(*solvers))
        .withColumn("line", lookup(group_col, params_by_group))
        .selectExpr("*", "(x - line[0]) / line[1] AS u")
        .selectExpr("*", "y - line[2] - line[3] * u AS residual")
        .selectExpr(
            "*", f"greatest(least(residual, {threshold}D), -{threshold}D) AS pull"
        )
    )
    weights = {
        "pull": "pull",
        "inner": "IF(pull = residual, 1D, 0D)",
        "outer": "IF(pull = residual, 0D, pull / residual)",
    }
    sum_exprs = [
        f"sum(count * {weight} * {term}) AS {prefix}{power}"
        for prefix, weight in weights.items()
        for power, term in enumerate(("1", "u", "u * u"))
    ]
    return (
        residuals.groupBy(group_col)
        .agg(*map(expr, [*sum_exprs, "sum(count * pull * (residual - pull / 2)) loss"]))
        .collect()
    )
