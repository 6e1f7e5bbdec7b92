"""Queries for daily price series and their sliding windows."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.operators import prices, windows
from crestcast.plans.jobs import run_price_job
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.settings import SampleSpec
from crestcast.sources.price_csv import read_price_files, write_price_files
from crestcast.sources.workspace import new_scratch_path


def date_sql(column: str) -> str:
    """Build SQL that parses a `yyyy-MM-dd` string column as a date, or NULL if invalid."""
    well_formed = (
        rf"regexp_full_match({column}, '\d\d\d\d-\d\d-\d\d') AND {column} >= '0001'"
    )
    return f"CASE WHEN {well_formed} THEN try_cast({column} AS DATE) END"


def dense_sql(prices_query: str) -> str:
    """Build SQL for a zero-filled daily series from `ticker`, `price_date` and `high_price`."""
    return f"""
WITH reported AS (
    SELECT ticker, price_date, max(high_price) FILTER (isfinite(high_price)) AS high
    FROM ({prices_query}) WHERE price_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT ticker,
        unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE price_date
    FROM reported GROUP BY ticker
)
SELECT ticker, price_date, coalesce(high, 0) AS high
FROM calendar LEFT JOIN reported USING (ticker, price_date)"""


def calendar_windows_sql(dense_query: str, length: int = 31, horizon: int = 1) -> str:
    """Build SQL for the sliding window starting on each day of a zero-filled series."""
    return f"""
WITH dense AS ({dense_query})
SELECT s.ticker, s.price_date AS start_date, s.price_date + {length - 1} AS end_date,
    list(d.high ORDER BY d.price_date) AS highs, var_samp(d.high) AS variance, t.high AS target
FROM dense s
JOIN dense d ON d.ticker = s.ticker AND d.price_date - s.price_date BETWEEN 0 AND {length - 1}
LEFT JOIN dense t ON t.ticker = s.ticker AND t.price_date = s.price_date + {length - 1 + horizon}
GROUP BY s.ticker, s.price_date, t.high"""


def windows_sql(dense_query: str, length: int = 31, horizon: int = 1) -> str:
    """Build SQL for the labelled windows of a zero-filled series."""
    return f"SELECT * FROM ({calendar_windows_sql(dense_query, length, horizon)}) WHERE target <> 0"


TICKER_SQL = "split_part(split_part(file_path, '/', -1), '.', 1)"
PRICE_KEY_SQL = f"{TICKER_SQL} AS ticker, {date_sql('trade_date')} AS price_date"
PRICE_ROWS_SQL = f"SELECT *, {PRICE_KEY_SQL} FROM daily_prices"


def dense_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one high per ticker and calendar day, filling missing values with 0."""
    return prices.zero_fill(Dataset(spark, data_dir).daily())


DENSE_PRICES_SQL = dense_sql(PRICE_ROWS_SQL)
TRADING_DAYS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS day_no
FROM ({DENSE_PRICES_SQL}) WHERE high > 0"""


def price_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the price job on per-ticker CSVs, writing 31-day windows with the next day's high."""
    raw_prices = Dataset(spark, data_dir).table("daily_prices")
    price_files = write_price_files(raw_prices, new_scratch_path(spark, "price-files"))
    return run_price_job(
        read_price_files(spark, price_files), resolve_output_folder(spark, output)
    )


PRICE_WINDOWS_SQL = windows_sql(DENSE_PRICES_SQL)


def week_ahead_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 30-day windows with a seven-day forecast horizon."""
    spec = SampleSpec(length=30, horizon=7)
    return windows.build_labelled_windows(Dataset(spark, data_dir).daily(), spec)


WEEK_AHEAD_WINDOWS_SQL = windows_sql(DENSE_PRICES_SQL, length=30, horizon=7)


def adjusted_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build windows of split- and dividend-adjusted highs, so splits don't appear as crashes."""
    adjusted_prices = prices.adjust_for_splits(Dataset(spark, data_dir).prices())
    return windows.build_labelled_windows(prices.aggregate_daily_highs(adjusted_prices))


_ADJUSTED_ROWS_SQL = f"""
SELECT ticker, price_date,
    CASE WHEN isfinite(high_price) AND isfinite(adj_close) AND isfinite(close_price)
        AND least(high_price, adj_close, close_price) > 0
    THEN high_price * adj_close / close_price END AS high_price
FROM ({PRICE_ROWS_SQL})"""
ADJUSTED_PRICE_WINDOWS_SQL = windows_sql(dense_sql(_ADJUSTED_ROWS_SQL))


def share_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the effective dates of stock splits, to identify the windows they distort."""
    return prices.detect_stock_splits(Dataset(spark, data_dir).prices())


SHARE_SPLITS_SQL = f"""
WITH days AS (
    SELECT ticker, price_date, max(close_price / adj_close) AS factor FROM ({PRICE_ROWS_SQL})
    WHERE price_date IS NOT NULL AND isfinite(close_price) AND isfinite(adj_close)
        AND close_price > 0 AND adj_close > 0
    GROUP BY ALL
), steps AS (
    SELECT *, lag(factor) OVER by_date / factor AS ratio,
        lag(factor, 2) OVER by_date / lead(factor) OVER by_date AS held
    FROM days WINDOW by_date AS (PARTITION BY ticker ORDER BY price_date)
)
SELECT ticker, price_date, ratio FROM steps
WHERE ratio >= 1.25 AND held >= 1.25 OR ratio <= 0.8 AND held <= 0.8"""


def trading_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build windows of 31 trading days, avoiding zero-filled values for market closures."""
    return windows.build_trading_windows(Dataset(spark, data_dir).daily())


TRADING_DAY_WINDOWS_SQL = f"""
WITH traded AS ({TRADING_DAYS_SQL})
SELECT t.ticker, min(d.price_date) AS start_date, max(d.price_date) AS end_date,
    list(d.high ORDER BY d.price_date) AS highs, var_samp(d.high) AS variance,
    t.price_date AS target_date, t.high AS target
FROM traded t JOIN traded d ON d.ticker = t.ticker AND t.day_no - d.day_no BETWEEN 1 AND 31
GROUP BY t.ticker, t.price_date, t.high HAVING count(*) = 31"""


def forward_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill highs to every calendar day and report their staleness in days."""
    return prices.forward_fill(Dataset(spark, data_dir).daily())


FORWARD_FILLED_PRICES_SQL = f"""
SELECT d.ticker, d.price_date, q.high, q.price_date AS quoted_on,
    (d.price_date - q.price_date)::INT AS stale_days
FROM ({DENSE_PRICES_SQL}) d
ASOF LEFT JOIN ({TRADING_DAYS_SQL}) q ON q.ticker = d.ticker AND d.price_date >= q.price_date"""


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 7-, 31- and 91-day mean, max and variance of highs per trading day."""
    return prices.compute_rolling_stats(Dataset(spark, data_dir).daily())


ROLLING_PRICE_STATS_SQL = f"""
WITH traded AS ({TRADING_DAYS_SQL})
SELECT t.ticker, t.price_date, span_days, count(*) AS trading_days,
    avg(d.high) AS mean_high, max(d.high) AS max_high, var_samp(d.high) AS variance
FROM (SELECT *, unnest([7, 31, 91]) AS span_days FROM traded) t
JOIN traded d ON d.ticker = t.ticker AND t.price_date - d.price_date BETWEEN 0 AND span_days - 1
GROUP BY ALL"""


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price gaps longer than a three-day weekend, indicating halts or missing data."""
    return prices.gaps(Dataset(spark, data_dir).daily())


PRICE_GAPS_SQL = f"""
WITH dense AS ({DENSE_PRICES_SQL}), zeros AS (
    SELECT ticker, price_date,
        price_date - (row_number() OVER (PARTITION BY ticker ORDER BY price_date))::INT AS run
    FROM dense WHERE high = 0
), gaps AS (
    SELECT ticker, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*)::INT gap_days
    FROM zeros GROUP BY ticker, run HAVING count(*) >= 4
)
SELECT g.*, b.high AS high_before, a.high AS high_after
FROM gaps g
LEFT JOIN dense b ON b.ticker = g.ticker AND b.price_date = gap_start - 1
LEFT JOIN dense a ON a.ticker = g.ticker AND a.price_date = gap_end + 1"""
