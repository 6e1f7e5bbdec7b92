"""Queries that analyse price reactions to news."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.operators import reactions
from crestcast.queries.dataset import Dataset
from crestcast.queries.news import DATED_ROWS_SQL, NEWS_DAYS_SQL
from crestcast.queries.prices import TRADING_DAYS_SQL


def news_next_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each headline to the first trading session that closes after its publication."""
    dataset = Dataset(spark, data_dir)
    headlines = dataset.headlines().select("ticker", "published_at", "sentiment_label")
    return reactions.with_next_session(headlines, dataset.daily())


NEWS_NEXT_SESSION_SQL = f"""
WITH sessions AS (
    SELECT *, timezone('UTC', timezone('America/New_York', price_date + INTERVAL 16 HOUR)) AS closes
    FROM ({TRADING_DAYS_SQL})
)
SELECT n.ticker, published_at, sentiment_label, price_date AS session_date, high AS session_high
FROM ({DATED_ROWS_SQL}) n
ASOF LEFT JOIN sessions s ON s.ticker = n.ticker AND n.published_at < s.closes"""


def publisher_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each publisher's bullish or bearish headlines match the next price move."""
    dataset = Dataset(spark, data_dir)
    return reactions.compute_hit_rates(
        dataset.headlines(keep=["publisher"]), dataset.daily()
    )


PUBLISHER_HIT_RATE_SQL = f"""
WITH traded AS ({TRADING_DAYS_SQL})
SELECT coalesce(publisher, '') AS publisher, count(*) AS calls,
    count(*) FILTER (sign(a.high - b.high) = sentiment_label) AS hits, hits / calls AS hit_rate
FROM ({DATED_ROWS_SQL}) n
ASOF JOIN traded b ON b.ticker = n.ticker AND n.news_date >= b.price_date
JOIN traded a ON a.ticker = b.ticker AND a.day_no = b.day_no + 1
WHERE sentiment_label <> 0 GROUP BY 1"""


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's daily sentiment with returns on its high at lags of 0 to 5 days."""
    dataset = Dataset(spark, data_dir)
    return reactions.compute_lagged_correlations(dataset.headlines(), dataset.daily())


SENTIMENT_RETURN_CORRELATION_SQL = f"""
WITH moves AS (
    SELECT *, high / lag(high) OVER (PARTITION BY ticker ORDER BY price_date) - 1 AS move
    FROM ({TRADING_DAYS_SQL})
), paired AS (
    SELECT m.ticker, (price_date - news_date)::INT AS lag_days, move, net_label / headlines AS tone
    FROM moves m JOIN ({NEWS_DAYS_SQL}) n USING (ticker)
    WHERE price_date - news_date BETWEEN 0 AND 5 AND move IS NOT NULL
)
SELECT ticker, lag_days, count(*) AS pairs,
    CASE WHEN min(tone) = max(tone) OR min(move) = max(move) THEN NULL
        WHEN abs(corr(tone, move)) <= 1e-9 THEN 0 ELSE corr(tone, move) END AS correlation
FROM paired GROUP BY ticker, lag_days HAVING count(*) >= 3"""


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median relative highs within five trading days of news, by sentiment."""
    dataset = Dataset(spark, data_dir)
    return reactions.run_event_study(dataset.headlines(), dataset.daily())


NEWS_EVENT_STUDY_SQL = f"""
WITH traded AS ({TRADING_DAYS_SQL})
SELECT CASE sign(net_label) WHEN 1 THEN 'bullish' WHEN -1 THEN 'bearish' ELSE 'neutral' END AS tone,
    (o.day_no - e.day_no)::INT AS day_offset, count(*) AS event_count,
    avg(o.high / e.high) AS mean_ratio, median(o.high / e.high) AS median_ratio
FROM traded e
JOIN ({NEWS_DAYS_SQL}) n ON n.ticker = e.ticker AND news_date = e.price_date
JOIN traded o ON o.ticker = e.ticker AND o.day_no - e.day_no BETWEEN -5 AND 5
GROUP BY ALL"""
