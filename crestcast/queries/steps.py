"""Intermediate results of each forecast pipeline step, for debugging and tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.functions import metrics
from crestcast.functions.arrays import pad_or_truncate
from crestcast.functions.sentiment import confidence, polarity
from crestcast.operators import headlines, prices, splits, window_news, windows
from crestcast.operators.headlines import STORY_KEY
from crestcast.operators.joins import salted_join
from crestcast.operators.prices import DAY_KEY
from crestcast.operators.samples import SAMPLE_KEY
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.queries.files import READ_PRICES_CSV_SQL
from crestcast.queries.forecasts import METRICS_SQL, PREDICT_HIGHS_SQL
from crestcast.queries.news import (
    DAILY_NEWS_LISTS_SQL,
    NEWS_ROWS_SQL,
    SCORED_ROWS_SQL,
    TIMED_NEWS_SQL,
    lexicon_scores_sql,
)
from crestcast.queries.prices import (
    DENSE_PRICES_SQL,
    PRICE_ROWS_SQL,
    PRICE_WINDOWS_SQL,
    calendar_windows_sql,
)
from crestcast.queries.samples import TRAINING_SAMPLES_SQL
from crestcast.settings import DEFAULT_SPEC
from crestcast.sources.parquet import write_table
from crestcast.sources.workspace import checkpoint

_NEWS_LIST_COLUMNS = ["news_sentiment_5d", "news_confidence_5d"]


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both news feeds, keeping duplicates."""
    return Dataset(spark, data_dir).news()


def filter_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed rows to tickers on the watchlist."""
    dataset = Dataset(spark, data_dir)
    return headlines.filter_by_watchlist(dataset.news(), dataset.watchlist())


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each feed row."""
    parsed_df = headlines.with_published_at(Dataset(spark, data_dir).news())
    return parsed_df.select("ticker", "published", "published_at")


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist stories with their effective news date."""
    return headlines.with_news_date(Dataset(spark, data_dir).stories())


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the watchlist stories by ticker and timestamp, nulls first."""
    return headlines.in_order(Dataset(spark, data_dir).stories())


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist stories with numeric sentiment, without sorting or writing them."""
    return Dataset(spark, data_dir).headlines()


def unpack_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist stories with the classifier's raw label and score."""
    dataset = Dataset(spark, data_dir)
    return dataset.classifier()(dataset.stories()).select(*STORY_KEY, "sentiment.*")


def label_to_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's sentiment label and its numeric polarity."""
    polarity_col = polarity(F.col("label")).alias("polarity")
    return unpack_sentiment(spark, data_dir).select(*STORY_KEY, "label", polarity_col)


def cast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's score and the confidence feature derived from it."""
    confidence_col = confidence(F.col("score")).alias("confidence")
    return unpack_sentiment(spark, data_dir).select(*STORY_KEY, "score", confidence_col)


UNION_FEEDS_SQL = NEWS_ROWS_SQL
FILTER_TICKERS_SQL = f"""
SELECT ticker, * EXCLUDE (ticker) FROM ({NEWS_ROWS_SQL}) SEMI JOIN watchlist USING (ticker)"""
PARSE_TIMESTAMP_SQL = f"SELECT ticker, published, published_at FROM ({TIMED_NEWS_SQL})"
EVENT_DATE_SQL = (
    f"SELECT ticker, published_at, headline, news_date FROM ({SCORED_ROWS_SQL})"
)
SORT_ROWS_SQL = f"SELECT ticker, published_at, headline FROM ({SCORED_ROWS_SQL})"
SCORE_SENTIMENT_SQL = f"""
SELECT ticker, published_at, headline, sentiment_label, sentiment_score FROM ({SCORED_ROWS_SQL})"""
UNPACK_SENTIMENT_SQL = f"""
SELECT ticker, published_at, headline, label, score
FROM ({SORT_ROWS_SQL}) LEFT JOIN ({lexicon_scores_sql(NEWS_ROWS_SQL)}) USING (headline)"""
LABEL_TO_POLARITY_SQL = f"""
SELECT * EXCLUDE (score),
    CASE label WHEN 'bearish' THEN -1 WHEN 'bullish' THEN 1 ELSE 0 END AS polarity
FROM ({UNPACK_SENTIMENT_SQL})"""
CAST_SCORE_SQL = f"""
SELECT * EXCLUDE (label), coalesce(score, 0) AS confidence FROM ({UNPACK_SENTIMENT_SQL})"""


def read_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily prices table."""
    return Dataset(spark, data_dir).table("daily_prices")


def ticker_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker of each price CSV file that has data rows."""
    return (
        Dataset(spark, data_dir)
        .delivered_prices()
        .select("file_path", "ticker")
        .distinct()
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each price row."""
    return (
        Dataset(spark, data_dir).prices().select("ticker", "trade_date", "price_date")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three price columns needed to build windows."""
    return Dataset(spark, data_dir).prices().select(*DAY_KEY, "high_price")


def union_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the highs from the daily prices table and the price CSV files."""
    stored_df = project_columns(spark, data_dir)
    return stored_df.unionByName(
        Dataset(spark, data_dir).delivered_prices().select(*stored_df.columns)
    )


def write_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one high per ticker and reported date to Parquet."""
    return write_table(
        Dataset(spark, data_dir).daily(), resolve_output_folder(spark, output)
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first and last date."""
    return prices.get_date_bounds(Dataset(spark, data_dir).prices())


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily date spine from each ticker's first date to its last."""
    return prices.build_calendar(Dataset(spark, data_dir).prices())


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high for every calendar day, or null where it is missing."""
    return prices.fill_calendar(Dataset(spark, data_dir).daily())


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled high for every calendar day, with the original in `reported`."""
    daily_df = Dataset(spark, data_dir).daily()
    return prices.zero_fill(daily_df.withColumn("reported", F.col("high")))


READ_PARQUET_SQL = "SELECT * FROM daily_prices"
TICKER_FROM_FILENAME_SQL = (
    f"SELECT DISTINCT file_path, ticker FROM ({READ_PRICES_CSV_SQL})"
)
PARSE_DATE_SQL = f"SELECT ticker, trade_date, price_date FROM ({PRICE_ROWS_SQL})"
PROJECT_COLUMNS_SQL = f"SELECT ticker, price_date, high_price FROM ({PRICE_ROWS_SQL})"
UNION_HISTORIES_SQL = f"""
{PROJECT_COLUMNS_SQL}
UNION ALL SELECT ticker, price_date, high_price FROM ({READ_PRICES_CSV_SQL})"""
WRITE_PARQUET_SQL = f"""
SELECT ticker, price_date, max(high_price) FILTER (isfinite(high_price)) AS high
FROM ({PRICE_ROWS_SQL}) WHERE price_date IS NOT NULL GROUP BY ALL"""
DATE_BOUNDS_SQL = f"""
SELECT ticker, min(price_date) AS first_date, max(price_date) AS last_date
FROM ({DENSE_PRICES_SQL}) GROUP BY ticker"""
CALENDAR_SPINE_SQL = f"SELECT ticker, price_date FROM ({DENSE_PRICES_SQL})"
JOIN_CALENDAR_SQL = f"""
SELECT * FROM ({CALENDAR_SPINE_SQL}) LEFT JOIN ({WRITE_PARQUET_SQL}) USING (ticker, price_date)"""
FILL_MISSING_SQL = f"""
SELECT ticker, price_date, coalesce(day.high, 0) AS high, day.high AS reported
FROM ({JOIN_CALENDAR_SQL}) AS day"""


def window_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window end date for each start date."""
    return _select_window_column(spark, data_dir, "end_date")


def forward_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the highs for each day and up to 30 following days."""
    return _select_window_column(spark, data_dir, "highs")


def rolling_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample variance of highs, zeros included, over each day and up to 30 after it."""
    return _select_window_column(spark, data_dir, "variance")


def lead_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high 31 days after each date, or null past the end of the series."""
    return _select_window_column(spark, data_dir, "target")


def filter_valid_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows whose target is neither 0 nor null."""
    return Dataset(spark, data_dir).windows()


def _select_window_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    windows_df = windows.build_calendar_windows(Dataset(spark, data_dir).daily())
    return windows_df.select("ticker", "start_date", column)


_FRAMES_SQL = calendar_windows_sql(DENSE_PRICES_SQL)
WINDOW_END_DATE_SQL = f"SELECT ticker, start_date, end_date FROM ({_FRAMES_SQL})"
FORWARD_WINDOW_SQL = f"SELECT ticker, start_date, highs FROM ({_FRAMES_SQL})"
ROLLING_VARIANCE_SQL = f"SELECT ticker, start_date, variance FROM ({_FRAMES_SQL})"
LEAD_TARGET_SQL = f"SELECT ticker, start_date, target FROM ({_FRAMES_SQL})"
FILTER_VALID_TARGET_SQL = PRICE_WINDOWS_SQL


def join_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each window to the headlines on its end date, with nulls if there are none."""
    dataset = Dataset(spark, data_dir)
    news_df = checkpoint(
        headlines.filter_dated_headlines(dataset.headlines()).withColumnRenamed(
            "news_date", "end_date"
        )
    )
    keys_df = checkpoint(dataset.window_keys())
    # The skewed side of an outer join cannot be salted when it is the nullable side.
    matched_df = salted_join(news_df, keys_df, SAMPLE_KEY, "inner")
    unmatched_df = keys_df.join(
        news_df.select(*SAMPLE_KEY).distinct(), SAMPLE_KEY, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def collapse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per window, with arrays of all labels and scores on its end date."""
    dataset = Dataset(spark, data_dir)
    return window_news.with_day_lists(dataset.windows(), dataset.headlines())


def trailing_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect a sentiment label array for each of a window's six news days, skipping empty days."""
    dataset = Dataset(spark, data_dir)
    return window_news.collect_trailing_labels(
        dataset.window_keys(), dataset.headlines()
    )


def flatten_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the sentiment labels of each window's six news days into one array, oldest first."""
    return trailing_news(spark, data_dir).withColumn("labels", F.flatten("labels"))


def cap_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's news arrays, truncated to the ten oldest items."""
    return Dataset(spark, data_dir).samples().select(*SAMPLE_KEY, *_NEWS_LIST_COLUMNS)


def pad_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's news arrays, zero-padded to ten items."""
    padded_cols = {
        name: pad_or_truncate(F.col(name), DEFAULT_SPEC.news_items)
        for name in _NEWS_LIST_COLUMNS
    }
    return cap_news(spark, data_dir).withColumns(padded_cols)


JOIN_NEWS_SQL = f"""
SELECT w.ticker, end_date, published_at, headline, sentiment_label, sentiment_score
FROM ({PRICE_WINDOWS_SQL}) w
LEFT JOIN ({SCORED_ROWS_SQL}) n ON n.ticker = w.ticker AND news_date = end_date"""
COLLAPSE_DUPLICATES_SQL = f"""
SELECT w.*, coalesce(labels, []) AS labels, coalesce(scores, []) AS scores
FROM ({PRICE_WINDOWS_SQL}) w
LEFT JOIN ({DAILY_NEWS_LISTS_SQL}) n ON n.ticker = w.ticker AND news_date = end_date"""
TRAILING_NEWS_SQL = f"""
SELECT ticker, end_date, [day FOR day IN days IF len(day) > 0] AS labels
FROM (
    SELECT *, list(labels) OVER (PARTITION BY ticker ORDER BY end_date ROWS 5 PRECEDING) AS days
    FROM ({COLLAPSE_DUPLICATES_SQL})
)"""
FLATTEN_NEWS_SQL = (
    f"SELECT ticker, end_date, flatten(labels) AS labels FROM ({TRAILING_NEWS_SQL})"
)
CAP_NEWS_SQL = f"""
SELECT ticker, end_date, news_sentiment_5d, news_confidence_5d FROM ({TRAINING_SAMPLES_SQL})"""
PAD_NEWS_SQL = f"""
SELECT ticker, end_date, list_resize(news_sentiment_5d::DOUBLE[], 10, 0) AS news_sentiment_5d,
    list_resize(news_confidence_5d, 10, 0) AS news_confidence_5d
FROM ({TRAINING_SAMPLES_SQL})"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples in each set of the random train/test split."""
    split_df = splits.random_split(Dataset(spark, data_dir).window_keys())
    return split_df.groupBy("split").agg(F.count("*").alias("samples"))


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples in seeded random order."""
    keyed_df = splits.with_shuffle_key(Dataset(spark, data_dir).window_keys())
    return keyed_df.orderBy("shuffle_key", *SAMPLE_KEY)


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to a random training shard."""
    return splits.random_shards(Dataset(spark, data_dir).window_keys())


def metric_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's mean squared error."""
    return Dataset(spark, data_dir).predictions().agg(metrics.mse().alias("mse"))


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's mean absolute error."""
    return Dataset(spark, data_dir).predictions().agg(metrics.mae().alias("mae"))


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's root mean squared error."""
    return Dataset(spark, data_dir).predictions().agg(metrics.rmse().alias("rmse"))


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's coefficient of determination (R-squared)."""
    return Dataset(spark, data_dir).predictions().agg(metrics.r2().alias("r2"))


_SERVED_METRICS_SQL = f"SELECT {METRICS_SQL} FROM ({PREDICT_HIGHS_SQL})"
METRIC_MSE_SQL = f"SELECT mse FROM ({_SERVED_METRICS_SQL})"
METRIC_MAE_SQL = f"SELECT mae FROM ({_SERVED_METRICS_SQL})"
METRIC_RMSE_SQL = f"SELECT rmse FROM ({_SERVED_METRICS_SQL})"
METRIC_R2_SQL = f"SELECT r2 FROM ({_SERVED_METRICS_SQL})"
