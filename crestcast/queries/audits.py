"""Data quality reports for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.operators import audits
from crestcast.queries.dataset import Dataset
from crestcast.queries.news import DATED_ROWS_SQL, SCORED_ROWS_SQL, TIMED_NEWS_SQL
from crestcast.queries.prices import DENSE_PRICES_SQL, PRICE_ROWS_SQL, PRICE_WINDOWS_SQL


def news_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unusable and duplicate rows per feed and publisher, before classification."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_news_feeds(dataset.news(), dataset.watchlist())


NEWS_FEED_AUDIT_SQL = f"""
SELECT feed, coalesce(publisher, '') AS publisher, count(*) AS row_count,
    count(*) - count(headline) AS no_headline, count(*) - count(published_at) AS bad_time,
    count(*) FILTER (ticker IS NULL OR ticker NOT IN (SELECT ticker FROM watchlist)) AS unwatched,
    count(*) - count(DISTINCT (headline, url, published, ticker)) AS repeats,
    min(published_at) AS first_time, max(published_at) AS last_time
FROM ({TIMED_NEWS_SQL}) GROUP BY 1, 2"""


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each price file's date range and the quality issues that would distort its windows."""
    return audits.audit_price_files(Dataset(spark, data_dir).prices())


PRICE_FILE_AUDIT_SQL = f"""
SELECT file_path, ticker, count(*) AS row_count, count(*) - count(price_date) AS bad_dates,
    min(price_date) AS first_date, max(price_date) AS last_date,
    count(price_date) - count(DISTINCT price_date) AS repeated_dates,
    count(*) - count(*) FILTER (isfinite(high_price)) AS missing_highs,
    count(*) FILTER (isfinite(high_price) AND (high_price <= 0
        OR isfinite(open_price) AND high_price < open_price
        OR isfinite(low_price) AND high_price < low_price
        OR isfinite(close_price) AND high_price < close_price)) AS implausible_highs
FROM ({PRICE_ROWS_SQL}) GROUP BY ALL"""


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the watchlist, prices and feeds to find tickers that lack data or are misspelt."""
    dataset = Dataset(spark, data_dir)
    return audits.compute_ticker_coverage(
        dataset.daily(), dataset.news(), dataset.watchlist()
    )


TICKER_COVERAGE_SQL = f"""
WITH dense AS ({DENSE_PRICES_SQL}), news AS ({TIMED_NEWS_SQL}), named AS (
    SELECT ticker FROM watchlist UNION SELECT ticker FROM dense UNION SELECT ticker FROM news
), priced AS (
    SELECT ticker, count(*) AS days FROM dense WHERE high > 0 GROUP BY ticker
), reported AS (
    SELECT n.ticker, count(*) AS headlines, count(price_date) AS in_range
    FROM news n LEFT JOIN dense d ON d.ticker = n.ticker AND price_date = published_at::DATE
    GROUP BY n.ticker
)
SELECT ticker, ticker IN (SELECT ticker FROM watchlist) AS watched,
    coalesce(days, 0) AS trading_days, coalesce(headlines, 0) AS headlines,
    coalesce(in_range, 0) AS headlines_in_range
FROM named LEFT JOIN priced USING (ticker) LEFT JOIN reported USING (ticker)
WHERE ticker IS NOT NULL"""


def headline_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's headlines used in samples, and the rest by exclusion reason."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_headline_usage(dataset.stories(), dataset.window_keys())


HEADLINE_FATES_SQL = f"""
WITH numbered AS (
    SELECT ticker, end_date AS news_date,
        row_number() OVER (PARTITION BY ticker ORDER BY end_date) AS window_no
    FROM ({PRICE_WINDOWS_SQL})
), news AS MATERIALIZED (
    SELECT ticker, published_at, window_no, row_number() OVER (ORDER BY published_at) AS id
    FROM ({SCORED_ROWS_SQL}) LEFT JOIN numbered USING (ticker, news_date)
), kept AS (
    SELECT id FROM news n
    JOIN numbered w ON w.ticker = n.ticker AND w.window_no - n.window_no BETWEEN 0 AND 5
    QUALIFY row_number() OVER (PARTITION BY w.ticker, w.window_no ORDER BY id) <= 10
)
SELECT ticker, count(*) AS headlines, count(*) - count(published_at) AS no_time,
    count(published_at) - count(window_no) AS no_window, count(*) FILTER (is_kept) AS used,
    count(window_no) FILTER (NOT is_kept) AS capped
FROM (SELECT *, id IN (SELECT id FROM kept) AS is_kept FROM news) GROUP BY ticker"""


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's stories that appear in both feeds and are therefore double-counted."""
    dataset = Dataset(spark, data_dir)
    return audits.overlap(dataset.news(), dataset.watchlist())


FEED_OVERLAP_SQL = f"""
WITH stories AS (
    SELECT ticker, CASE WHEN min(feed) = max(feed) THEN min(feed) ELSE 'both' END AS carried_by
    FROM ({DATED_ROWS_SQL}) WHERE headline IS NOT NULL GROUP BY ticker, headline, news_date
)
SELECT ticker, count(*) FILTER (carried_by = 'analyst') AS analyst_only,
    count(*) FILTER (carried_by = 'partner') AS partner_only,
    count(*) FILTER (carried_by = 'both') AS in_both, in_both / count(*) AS overlap
FROM stories GROUP BY ticker"""
