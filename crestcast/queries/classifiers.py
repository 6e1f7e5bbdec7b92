"""Queries that evaluate, train and apply headline classifiers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from crestcast.classifiers import quality
from crestcast.classifiers.pretrained import onnx_classifier
from crestcast.classifiers.trained import (
    TrainedClassifier,
    filter_valid_labels,
    split_by_text,
)
from crestcast.operators.splits import side
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.queries.news import lexicon_scores_sql
from crestcast.sources.parquet import write_table

log = logging.getLogger(__name__)

MODEL_CONFIG_KEY = "spark.crestcast.sentimentModel"


def score_sentiment_pretrained(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Add `label` and `confidence` to each watchlist headline using a pretrained ONNX model.

    `model_folder` defaults to the Spark config value `spark.crestcast.sentimentModel`.
    """
    model_folder = model_folder or spark.conf.get(MODEL_CONFIG_KEY, None)
    if not model_folder:
        raise ValueError(
            f"name the folder of an exported model, or set {MODEL_CONFIG_KEY}"
        )
    stories = Dataset(spark, data_dir).stories()
    classified = onnx_classifier(spark, model_folder)(stories)
    predictions = classified.select(*stories.columns, "sentiment.*")
    return predictions.withColumnRenamed("score", "confidence")


def sentiment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon classifier's confusion matrix on the hand-labelled headlines."""
    dataset = Dataset(spark, data_dir)
    labelled = filter_valid_labels(dataset.table("labeled_headlines"))
    return quality.confusion_matrix(
        quality.predict_labels(labelled, dataset.classifier())
    )


SENTIMENT_CONFUSION_SQL = f"""
WITH classes AS (SELECT unnest(['bearish', 'neutral', 'bullish']) AS name), grid AS (
    SELECT a.name AS actual, p.name AS predicted FROM classes a, classes p
), verdicts AS (
    SELECT sentiment AS actual, label AS predicted, score
    FROM labeled_headlines JOIN ({lexicon_scores_sql("FROM labeled_headlines")}) USING (headline)
)
SELECT actual, predicted, count(score) AS headlines,
    count(score) / nullif(sum(count(score)) OVER (PARTITION BY actual), 0) AS share_of_actual,
    count(score) / nullif(sum(count(score)) OVER (PARTITION BY predicted), 0) AS share_of_predicted,
    avg(score) AS mean_score
FROM grid LEFT JOIN verdicts USING (actual, predicted) GROUP BY actual, predicted"""


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the hand-labelled headlines and return predictions for both splits.

    Writes the `classifier` for the news job and its test `accuracy` to `output`, which must be a
    new folder.
    """
    output = resolve_output_folder(spark, output)
    labelled = split_by_text(Dataset(spark, data_dir).table("labeled_headlines"))
    classifier = TrainedClassifier.fit(side(labelled, "train"))
    classifier.save(f"{output}/classifier")
    predictions = quality.predict_labels(labelled, classifier)
    accuracy = write_table(
        quality.accuracy(side(predictions, "test")), f"{output}/accuracy"
    )
    log.info("headline classifier on its test rows: %s", accuracy.first().asDict())
    return predictions.select(
        "label_id", "sentiment", "split", "predicted", "confidence"
    )
