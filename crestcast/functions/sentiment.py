"""Sentiment classes, their numeric encoding, and aggregates over scored headlines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three sentiment classes and their numeric encoding in feature vectors.
POLARITY = {"bearish": -1, "neutral": 0, "bullish": 1}
CLASSES = list(POLARITY)

SENTIMENT_TYPE = "struct<label:string,score:double>"


def polarity(label: Column) -> Column:
    """Encode `bearish` as -1, `bullish` as 1 and anything else, including null, as 0."""
    return F.when(label == "bearish", -1).when(label == "bullish", 1).otherwise(0)


def sentiment_from_score(net_score: Column) -> Column:
    """Map the sign of a score to a sentiment class."""
    return (
        F.when(net_score > 0, "bullish")
        .when(net_score < 0, "bearish")
        .otherwise("neutral")
    )


def class_counts() -> list[Column]:
    """Return `bullish`, `neutral` and `bearish` aggregates that count rows by `sentiment_label`."""
    label = F.col("sentiment_label")
    return [
        F.count_if(label == POLARITY[name]).alias(name) for name in reversed(CLASSES)
    ]


def confidence(score: Column) -> Column:
    """Cast a classifier score to double, defaulting to 0 if it is missing or invalid."""
    return F.coalesce(score.try_cast("double"), F.lit(0.0))
