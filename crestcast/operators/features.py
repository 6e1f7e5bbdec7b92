"""Feature vector assembly and per-feature statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestcast.functions.arrays import pad_or_truncate, standardize
from crestcast.functions.metrics import is_non_constant
from crestcast.operators.ranking import estimate_percentiles
from crestcast.operators.samples import SAMPLE_KEY
from crestcast.settings import DEFAULT_SPEC, SampleSpec


def assemble_feature_vectors(
    samples: DataFrame, spec: SampleSpec = DEFAULT_SPEC, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each sample's key, `features` and `label`, plus the columns in `keep`.

    The vector concatenates the highs, news labels, news confidences and variance, with both news
    arrays padded to full length. The job fails if a sample has the wrong number of highs or a null
    variance.
    """
    highs = F.col("stock_highs_30d").cast("array<double>")
    vector = F.concat(
        highs,
        pad_or_truncate(F.col("news_sentiment_5d"), spec.news_items),
        pad_or_truncate(F.col("news_confidence_5d"), spec.news_items),
        F.array(F.col("stock_var").cast("double")),
    )
    error_message = F.format_string(
        f"the sample of %s ending %s would not have {spec.width} features: "
        f"it needs {spec.length} highs and a variance",
        "ticker",
        F.col("end_date").cast("string"),
    )
    is_complete = (F.array_size(highs) == spec.length) & F.col("stock_var").isNotNull()
    return samples.select(
        *SAMPLE_KEY,
        F.when(is_complete, vector)
        .otherwise(F.raise_error(error_message))
        .alias("features"),
        F.col("target_price_7d").alias("label"),
        *keep,
    )


def explode_features(features: DataFrame) -> DataFrame:
    """Explode each vector into one row per `value`, with a 1-based `feature_no`."""
    exploded = features.select(F.posexplode("features").alias("position", "value"))
    return exploded.select((F.col("position") + 1).alias("feature_no"), "value")


def compute_feature_stats(features: DataFrame) -> DataFrame:
    """Compute each feature's `mean` and population standard `deviation` (exactly 0 if constant)."""
    stddev = F.when(is_non_constant("value"), F.stddev_pop("value")).otherwise(0.0)
    by_feature = explode_features(features).groupBy("feature_no")
    return by_feature.agg(F.avg("value").alias("mean"), stddev.alias("deviation"))


def estimate_feature_percentiles(
    features: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Return an `estimate` of each percentile `pct` for every feature."""
    values = explode_features(features).withColumnRenamed("value", "estimate")
    return estimate_percentiles(values, ["feature_no"], "estimate", percentiles)


def standardise(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Add `scaled`, the z-score of each feature based on `stats`.

    Features with zero standard deviation scale to 0. If `stats` is empty, all features scale to 0.
    """
    stats_rows = sorted(stats.select("feature_no", "mean", "deviation").collect())
    if not stats_rows:
        return features.withColumn(
            "scaled", F.array_repeat(F.lit(0.0), F.array_size("features"))
        )
    _, means, stddevs = zip(*stats_rows, strict=True)
    return features.withColumn("scaled", standardize(F.col("features"), means, stddevs))


def compute_drift(scaled_features: DataFrame, num_buckets: int = 8) -> DataFrame:
    """Measure the drift of each feature's `scaled` values between the `train` and `test` splits.

    `shift` is the difference in means, in standard deviations. `instability` is the population
    stability index (PSI) over `num_buckets` buckets, each half a standard deviation wide; a value
    above 0.25 usually warrants retraining. A bucket that is empty in one split gets a pseudocount
    of 0.5 in that split.
    """
    train_and_test = scaled_features.filter(F.col("split").isin("train", "test"))
    exploded = train_and_test.select(
        "split", F.posexplode("scaled").alias("position", "value")
    )
    value = F.col("value")
    is_test = F.col("split") == "test"
    bucket = F.width_bucket(
        value, F.lit(-num_buckets / 4), F.lit(num_buckets / 4), num_buckets
    )
    bucket_counts = exploded.groupBy(
        (F.col("position") + 1).alias("feature_no"), bucket
    ).agg(
        F.count_if(~is_test).alias("train"),
        F.count_if(is_test).alias("test"),
        F.sum(F.when(is_test, value)).alias("test_sum"),
    )
    feature_window = Window.partitionBy("feature_no")
    train_fraction, test_fraction = (
        F.try_divide(F.greatest(name, F.lit(0.5)), F.sum(name).over(feature_window))
        for name in ("train", "test")
    )
    return (
        bucket_counts.withColumn(
            "term",
            (test_fraction - train_fraction) * F.log(test_fraction / train_fraction),
        )
        .groupBy("feature_no")
        .agg(
            F.try_divide(F.sum("test_sum"), F.sum("test")).alias("shift"),
            F.sum("term").alias("instability"),
        )
    )
