"""Classifier evaluation against hand-labelled headlines."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestcast.classifiers.base import Classifier
from crestcast.functions.sentiment import CLASSES
from crestcast.sources.tables import create_small_df


def predict_labels(labelled_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add `predicted` and `confidence` columns alongside the ground-truth `sentiment`."""
    scored_df = classifier(labelled_df.withColumnRenamed("sentiment", "given"))
    new_cols = {
        "predicted": F.col("sentiment.label"),
        "confidence": F.col("sentiment.score"),
    }
    return (
        scored_df.withColumns(new_cols)
        .drop("sentiment")
        .withColumnRenamed("given", "sentiment")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of `headlines` and the prediction `accuracy`."""
    is_correct = (F.col("predicted") == F.col("sentiment")).cast("double")
    return predictions.agg(
        F.count("*").alias("headlines"), F.avg(is_correct).alias("accuracy")
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return counts, class proportions and mean score for all nine (`actual`, `predicted`) pairs.

    On the diagonal, `share_of_actual` is recall and `share_of_predicted` is precision.
    """
    keys = ["actual", "predicted"]
    class_pairs = itertools.product(CLASSES, CLASSES)
    grid = create_small_df(
        predictions.sparkSession, class_pairs, "actual string, predicted string"
    )
    observed_df = predictions.select(
        F.col("sentiment").alias("actual"),
        "predicted",
        "confidence",
        F.lit(True).alias("seen"),
    )
    grouped = observed_df.unionByName(grid, allowMissingColumns=True).groupBy(*keys)
    cells = grouped.agg(
        F.count("seen").alias("headlines"), F.avg("confidence").alias("mean_score")
    )

    def normalize_by(col_name: str) -> Column:
        class_total = F.sum("headlines").over(Window.partitionBy(col_name))
        return F.try_divide("headlines", class_total).alias(f"share_of_{col_name}")

    return cells.select(*keys, "headlines", *map(normalize_by, keys), "mean_score")
