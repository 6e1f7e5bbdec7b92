"""Forecast evaluation metrics. All are single-pass aggregates that combine map-side."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mse(predicted: str = "predicted", actual: str = "actual") -> Column:
    """Return the mean squared error."""
    error = F.col(predicted) - F.col(actual)
    return F.avg(error * error)


def mae(predicted: str = "predicted", actual: str = "actual") -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(F.col(predicted) - F.col(actual)))


def rmse(predicted: str = "predicted", actual: str = "actual") -> Column:
    """Return the root mean squared error."""
    return F.sqrt(mse(predicted, actual))


def r2(predicted: str = "predicted", actual: str = "actual") -> Column:
    """Return the coefficient of determination (may be negative), or null if `actual` is constant.

    Spark's `regr_r2` computes the squared correlation instead, which ignores forecast bias.
    """
    return F.when(
        is_non_constant(actual),
        1 - F.try_divide(mse(predicted, actual), F.var_pop(actual)),
    )


def error_metrics() -> list[Column]:
    """Return `mse`, `mae`, `rmse` and `r2` aggregates for the `predicted` and `actual` columns."""
    return [
        mse().alias("mse"),
        mae().alias("mae"),
        rmse().alias("rmse"),
        r2().alias("r2"),
    ]


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    Spark's `corr` fails on a constant column in ANSI mode.
    """
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        is_non_constant(left) & is_non_constant(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )


def is_non_constant(col_name: str) -> Column:
    """Check for at least two distinct values, avoiding the rounding error of a variance check."""
    return F.min(col_name) < F.max(col_name)
