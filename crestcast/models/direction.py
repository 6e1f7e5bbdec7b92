"""Logistic regression for the probability that a ticker's next high exceeds its last one."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestcast.functions.arrays import evaluate_once, filter_positive, total

# Lags, in trading days, over which returns of the daily high are computed.
_RETURN_LAG_DAYS = (1, 2, 3, 5, 10)

# Returns saturate beyond about this size, so stock splits and bad prices do not dominate the fit.
_TYPICAL_RETURN = 0.03

# Number of most recent headlines that are used as individual features.
_RECENT_NEWS_ITEMS = 3


def with_direction_inputs(windows: DataFrame) -> DataFrame:
    """Add the label `rose` and the feature array `inputs`, dropping windows with no positive high.

    Requires the columns added by `with_recent_news`. The features are independent of price level,
    so one model fits all tickers, and they never use the target.
    """
    with_quotes = windows.select(
        "*", evaluate_once(filter_positive(F.col("highs"))).alias("quotes")
    )
    last_high = F.try_element_at("quotes", F.lit(-1))
    sentiments = F.zip_with("labels", "scores", lambda label, score: label * score)

    def scaled_return(base_price: Column) -> Column:
        return F.tanh(F.log(F.try_divide(last_high, base_price)) / _TYPICAL_RETURN)

    inputs = [
        *(
            scaled_return(F.try_element_at("quotes", F.lit(-1 - lag)))
            for lag in _RETURN_LAG_DAYS
        ),
        scaled_return(F.try_divide(total(F.col("quotes")), F.array_size("quotes"))),
        F.try_divide(F.array_size(F.array_distinct("quotes")), F.array_size("quotes")),
        (F.element_at("highs", -1) > 0).cast("double"),
        *(F.get(sentiments, i) for i in range(_RECENT_NEWS_ITEMS)),
        F.try_divide(total(sentiments), F.array_size(sentiments)),
        F.log1p("headlines"),
    ]
    imputed = F.array(*(F.coalesce(value, F.lit(0.0)) for value in inputs))
    return with_quotes.filter(last_high.isNotNull()).select(
        *windows.columns,
        (F.col("target") > last_high).alias("rose"),
        imputed.alias("inputs"),
    )


def fit_direction(df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression of `rose` on `inputs`, or return None if `df` is empty."""
    if df.isEmpty():
        return None
    train_df = _with_features(df).select(
        "features", F.col("rose").cast("double").alias("label")
    )
    return LogisticRegression(
        family="binomial", regParam=0.01, maxIter=25, tol=1e-5
    ).fit(train_df)


def predict_direction(
    df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add the `probability` of a rise, defaulting to 0.5 if `model` is None."""
    if model is None:
        return df.withColumn("probability", F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(_with_features(df)).select(*df.columns, probability)


def area_under_roc(predictions: DataFrame, num_bins: int = 100_000) -> DataFrame:
    """Return one row with the `samples` count and `auc`, which is null unless both classes occur.

    Probabilities are first bucketed into `num_bins` bins to bound the size of the global sort.
    """
    bins = predictions.groupBy(
        F.floor(F.col("probability") * num_bins).alias("step")
    ).agg(
        F.count_if("rose").cast("double").alias("rises"),
        F.count_if(~F.col("rose")).cast("double").alias("others"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("step")) - F.col("others") / 2
    pair_counts = bins.withColumn("in_order", F.col("rises") * negatives_below)
    positives = F.sum("rises")
    negatives = F.sum("others")
    return pair_counts.agg(
        F.coalesce(positives + negatives, F.lit(0)).cast("bigint").alias("samples"),
        F.try_divide(F.sum("in_order"), positives * negatives).alias("auc"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("inputs")))
