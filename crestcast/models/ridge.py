"""Ridge regression on standardised features, used as the baseline for the networks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.functions.arrays import dot
from crestcast.functions.vectors import to_matrix
from crestcast.models.sums import KeyedVectors, sum_vectors
from crestcast.settings import DEFAULT_SPEC
from crestcast.sources.tables import create_small_df

_SCHEMA = "intercept double, coefficients array<double>"


def fit_ridge(
    df: DataFrame, penalty: float = 0.01, width: int = DEFAULT_SPEC.width
) -> DataFrame:
    """Regress `label` on `scaled` and return one row of `intercept` and `coefficients`.

    Empty input gives an empty result. The fit minimises the mean squared error plus `penalty` times
    the sum of squared coefficients. It aggregates second moments in one pass and solves the normal
    equations. MLlib's `LinearRegression` would rescale the penalty by the label's standard deviation.
    """

    def compute_batch_moments(batches: Iterable[pa.RecordBatch]) -> KeyedVectors:
        for batch in batches:
            augmented = np.column_stack(
                [
                    np.ones(len(batch)),
                    to_matrix(batch["scaled"], width),
                    batch["label"].to_numpy(),
                ]
            )
            yield from enumerate(augmented.T @ augmented)

    sums = sum_vectors(df.select("scaled", "label"), compute_batch_moments)
    if not sums:
        return create_small_df(df.sparkSession, [], _SCHEMA)
    moments = np.array(list(sums.values())) / sums[0][0]
    penalties = np.diag([0.0] + [penalty] * width)
    solution = np.linalg.solve(moments[:-1, :-1] + penalties, moments[:-1, -1])
    return create_small_df(df.sparkSession, [(solution[0], solution[1:])], _SCHEMA)


def predict_ridge(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add a `predicted` column, which is null if the model had no training data."""
    model_row = model.first()
    if model_row is None:
        return df.withColumn("predicted", F.lit(None).cast("double"))
    predicted = dot(F.col("scaled"), model_row.coefficients) + model_row.intercept
    return df.withColumn("predicted", predicted)
