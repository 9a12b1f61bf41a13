"""Summary statistics, correlations and linear regressions, each computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
)

from airshed.domain import SUMMARY_PARAMETERS

# Means of identical values can differ by floating-point error. A range below this is treated as rounding noise.
ABSOLUTE_TOLERANCE = 1e-9
# A range below this fraction of the values' magnitude is also treated as rounding noise.
_RELATIVE_TOLERANCE = 1e-11

_AGG_FUNCTIONS = {
    "count": count,
    "mean": avg,
    "std": stddev_samp,
    "min": F.min,
    "max": F.max,
}


def build_summary_aggs(columns: Sequence[str], stats: Sequence[str]) -> list[Column]:
    """Build aggregates named ``<statistic>_<column>``. Supports count, mean, std, min and max."""
    return [
        _AGG_FUNCTIONS[stat](name).cast("double").alias(f"{stat}_{name}")
        for name in columns
        for stat in stats
    ]


def unpivot_summary(
    summary_df: DataFrame, columns: Sequence[str], stats: Sequence[str]
) -> DataFrame:
    """Unpivot a row of ``build_summary_aggs`` results into one row per ``statistic``."""
    stat_structs = [
        struct(lit(stat), *(col(f"{stat}_{name}").alias(name) for name in columns))
        for stat in stats
    ]
    return summary_df.select(inline(array(*stat_structs)).alias("statistic", *columns))


def compute_summary_stats(
    wide_df: DataFrame,
    columns: Sequence[str] = SUMMARY_PARAMETERS,
    stats: Sequence[str] = ("mean", "max"),
) -> DataFrame:
    """Return one row per ``statistic`` with its value for each of ``columns``."""
    return unpivot_summary(
        wide_df.agg(*build_summary_aggs(columns, stats)), columns, stats
    )


def build_regression_aggs(x: str, y: str, min_span: float = 0.0) -> dict[str, Column]:
    """Build the aggregates ``n, slope, intercept, r2, x_min, x_max`` for a least-squares regression of ``y`` on ``x``.

    Only rows with both values are used. The fit is null if x is constant, and ``r2`` is also null if y is constant.
    Values that differ only by rounding error, or whose range is below ``min_span``, are treated as constant.
    """
    x_varies = _has_variation_sql(x, y, min_span)
    y_varies = _has_variation_sql(y, x, min_span)
    agg_exprs = {
        "n": f"regr_count({y}, {x})",
        "slope": f"IF({x_varies}, regr_slope({y}, {x}), NULL)",
        "intercept": f"IF({x_varies}, regr_intercept({y}, {x}), NULL)",
        "r2": f"IF({x_varies} AND {y_varies}, regr_r2({y}, {x}), NULL)",
        "x_min": f"min({_paired_value_sql(x, y)})",
        "x_max": f"max({_paired_value_sql(x, y)})",
    }
    return {name: F.expr(expr) for name, expr in agg_exprs.items()}


def fit_linear_regression(
    wide_df: DataFrame,
    x: str,
    y: str = "pm25",
    by: Sequence[str] = (),
    min_span: float = 0.0,
) -> DataFrame:
    """Compute ``build_regression_aggs`` for each ``by`` group, or over all rows if ``by`` is empty."""
    return wide_df.groupBy(*by).agg(
        *(
            column.alias(name)
            for name, column in build_regression_aggs(x, y, min_span).items()
        )
    )


def safe_corr(x: str, y: str, min_span: float = 0.0) -> Column:
    """Return a Pearson correlation aggregate that is null if either column is constant, where ``corr`` would fail."""
    pearson_sql = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    return F.expr(
        f"IF({_has_variation_sql(x, y, min_span)} AND {_has_variation_sql(y, x, min_span)}, {pearson_sql}, NULL)"
    )


def exceeds_tolerance_sql(min_sql: str, max_sql: str) -> str:
    """Return a SQL predicate for whether a range exceeds the rounding error from averaging identical values."""
    return f"{max_sql} - {min_sql} > {_RELATIVE_TOLERANCE}D * least(abs({min_sql}), abs({max_sql}))"


def _paired_value_sql(value_col: str, paired_col: str) -> str:
    return f"IF({paired_col} IS NULL, NULL, {value_col})"


def _has_variation_sql(value_col: str, paired_col: str, min_span: float) -> str:
    min_sql = f"min({_paired_value_sql(value_col, paired_col)})"
    max_sql = f"max({_paired_value_sql(value_col, paired_col)})"
    return f"({exceeds_tolerance_sql(min_sql, max_sql)} AND {max_sql} - {min_sql} >= {min_span}D)"
