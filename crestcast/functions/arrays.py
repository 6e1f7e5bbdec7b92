"""Expressions over array columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_or_truncate(values: Column, length: int) -> Column:
    """Truncate the array or right-pad it with zeros to exactly `length` doubles.

    A null array is treated as empty.
    """
    zeros = F.array_repeat(F.lit(0.0), length)
    return F.coalesce(
        F.slice(F.concat(values.cast("array<double>"), zeros), 1, length), zeros
    )


def filter_positive(values: Column) -> Column:
    """Keep positive values, preserving order. In a window of highs, these are the trading days."""
    return F.filter(values, lambda value: value > 0)


def last_positive(values: Column) -> Column:
    """Return the last positive value, or null if there is none."""
    return F.try_element_at(filter_positive(values), F.lit(-1))


def total(values: Column) -> Column:
    """Return the sum of the array as a double, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def standardize(
    values: Column, centers: Sequence[float], scales: Sequence[float]
) -> Column:
    """Compute `(value - center) / scale` element-wise, returning 0 where the scale is 0."""
    center = _double_array_literal(centers)
    scale = _double_array_literal(scales)

    def rescale(value: Column, i: Column) -> Column:
        return F.when(scale[i] != 0, (value - center[i]) / scale[i]).otherwise(0.0)

    return F.transform(values, rescale)


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of the array and `weights`."""
    return total(
        F.zip_with(
            values, _double_array_literal(weights), lambda value, weight: value * weight
        )
    )


def evaluate_once(expr: Column) -> Column:
    """Prevent re-evaluation of an expensive expression. Use as a top-level column in a `select`.

    Catalyst inlines an expression into every filter it pushes down, including null checks inferred
    from joins. Wrapping the expression in a generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def _double_array_literal(values: Sequence[float]) -> Column:
    """Build an array literal, passing it to the JVM in one call instead of one per element."""
    return F.split(F.lit(",".join(repr(float(x)) for x in values)), ",").cast(
        "array<double>"
    )
