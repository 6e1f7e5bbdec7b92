"""A classifier trained on hand-labelled headlines, for when no pretrained model is available."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.functions.draws import hash_bernoulli
from crestcast.functions.sentiment import CLASSES
from crestcast.settings import SEED
from crestcast.sources.tables import create_small_df


@dataclass(frozen=True)
class TrainedClassifier:
    """Naive Bayes over hashed unigrams and bigrams; bigrams capture negations like "no windfall".

    Training takes a single counting pass, and model size is independent of vocabulary size.
    """

    model: NaiveBayesModel

    @classmethod
    def fit(cls, labelled_df: DataFrame, buckets: int = 1 << 17) -> Self:
        """Train on rows with a non-null `headline` and a valid `sentiment` label."""
        # Add one empty example per class so the model has all three even if the data lacks one.
        schema = "headline string, sentiment string"
        priors = create_small_df(
            labelled_df.sparkSession, [("", name) for name in CLASSES], schema
        )
        examples_df = (
            filter_valid_labels(labelled_df).select(*priors.columns).union(priors)
        )
        class_index = F.array_position(F.lit(CLASSES), F.col("sentiment")) - 1.0
        indexed_df = examples_df.withColumn("label", class_index)
        return cls(NaiveBayes().fit(_with_features(indexed_df, buckets)))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a classifier written by `save`."""
        return cls(NaiveBayesModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to `path`, which must not already exist."""
        self.model.save(path)

    def __call__(self, rows: DataFrame) -> DataFrame:
        # Pack the input columns into a struct to avoid name collisions with MLlib's output columns.
        packed_df = rows.select(F.struct("*").alias("row"), "headline")
        scored_df = self.model.transform(
            _with_features(packed_df, self.model.numFeatures)
        )
        probs_df = scored_df.select(
            "row", vector_to_array(F.col("probability")).alias("chances")
        )
        score = F.array_max("chances")
        label = F.get(
            F.lit(CLASSES), F.array_position("chances", score).cast("int") - 1
        )
        sentiment = F.struct(label.alias("label"), score.alias("score"))
        has_headline = F.col("row.headline").isNotNull()
        return probs_df.select(
            "row.*", F.when(has_headline, sentiment).alias("sentiment")
        )


def filter_valid_labels(labelled_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null headline and a `sentiment` that exactly matches a class name."""
    return labelled_df.filter(
        F.col("headline").isNotNull() & F.col("sentiment").isin(CLASSES)
    )


def split_by_text(
    df: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Drop null headlines and add `split`: `train`, `test`, or `unlabeled` if no valid label.

    The split hashes the headline text, so duplicates cannot leak between train and test.
    """
    is_test = hash_bernoulli(test_fraction, "text split", seed, "headline")
    split = F.when(
        F.col("sentiment").isin(CLASSES), F.when(is_test, "test").otherwise("train")
    )
    return df.dropna(subset="headline").withColumn(
        "split", split.otherwise("unlabeled")
    )


def _with_features(rows: DataFrame, buckets: int) -> DataFrame:
    text = F.lower(F.coalesce("headline", F.lit("")))
    words_df = rows.withColumn("words", F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(words_df)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=buckets, binary=True
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )
