"""The headline classifier interface."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from crestcast.operators.joins import salted_join
from crestcast.sources.workspace import checkpoint

# A classifier takes a DataFrame with a `headline` column and adds a `sentiment` column: a struct
# of `label` (bearish, neutral or bullish) and `score`, or null if the headline is null.
Classifier = Callable[[DataFrame], DataFrame]


def deduplicating_classifier(classifier: Classifier) -> Classifier:
    """Wrap an expensive classifier to score each distinct headline once, at the cost of a shuffle.

    Duplicates are combined map-side, and skewed headlines are salted when the predictions are
    joined back. Streaming DataFrames are classified without deduplication.
    """

    def classify(df: DataFrame) -> DataFrame:
        if df.isStreaming:
            return classifier(df)
        df = checkpoint(df)
        predictions_df = classifier(df.select("headline").distinct())
        return salted_join(df, predictions_df, ["headline"], "left")

    return classify
