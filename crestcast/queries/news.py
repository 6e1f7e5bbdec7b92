"""Headline scoring queries and reports on news volume and sentiment."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.operators import headlines, news_flow, prices
from crestcast.plans.jobs import run_news_job
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.queries.prices import DENSE_PRICES_SQL
from crestcast.sources.news_csv import read_feeds, write_feeds
from crestcast.sources.workspace import new_scratch_path

PUBLISHED_AT_SQL = r"""
CASE WHEN regexp_full_match(published,
    '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?)?')
THEN try_cast(published[:19] AS TIMESTAMP) - to_minutes(coalesce(
    (try_cast(published[21:22] AS INT) * 60 + try_cast(published[24:25] AS INT))
    * CASE published[20] WHEN '-' THEN -1 ELSE 1 END, 0))
END"""
NEWS_ROWS_SQL = """
SELECT 'analyst' AS feed, * FROM analyst_headlines
UNION ALL SELECT 'partner', * FROM partner_headlines"""
TIMED_NEWS_SQL = f"SELECT *, {PUBLISHED_AT_SQL} AS published_at FROM ({NEWS_ROWS_SQL})"


def lexicon_scores_sql(news_query: str) -> str:
    """Build SQL for the lexicon-based `net`, `label` and `score` of each distinct headline."""
    return f"""
SELECT headline, coalesce(sum(weight), 0) AS net, (abs(net) + 1) / (abs(net) + 2) AS score,
    CASE sign(net) WHEN 1 THEN 'bullish' WHEN -1 THEN 'bearish' ELSE 'neutral' END AS label
FROM (
    SELECT headline, unnest(regexp_split_to_array(headline, '[^A-Za-z]+')) AS word
    FROM (SELECT DISTINCT headline FROM ({news_query}))
) LEFT JOIN sentiment_terms ON term = lower(word)
GROUP BY headline"""


def scored_sql(news_query: str) -> str:
    """Build SQL that filters raw news to the watchlist and adds timestamp, date and sentiment."""
    return f"""
WITH watched AS (SELECT * FROM ({news_query}) WHERE ticker IN (SELECT ticker FROM watchlist))
SELECT watched.*, {PUBLISHED_AT_SQL} AS published_at, published_at::DATE AS news_date,
    coalesce(sign(net), 0)::INT AS sentiment_label, score AS sentiment_score
FROM watched LEFT JOIN ({lexicon_scores_sql("FROM watched")}) USING (headline)"""


SCORED_ROWS_SQL = scored_sql(NEWS_ROWS_SQL)
DATED_ROWS_SQL = f"SELECT * FROM ({SCORED_ROWS_SQL}) WHERE published_at IS NOT NULL"
SCORED_COLUMNS = "ticker, published_at, headline, sentiment_label, sentiment_score"


def scored_headlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the news job on both feeds as CSV, writing one table of scored watchlist headlines."""
    dataset = Dataset(spark, data_dir)
    feed_files = write_feeds(dataset.feeds(), new_scratch_path(spark, "news-files"))
    news = read_feeds(spark, feed_files, multiline=True)
    return run_news_job(
        news,
        dataset.watchlist(),
        dataset.classifier(),
        resolve_output_folder(spark, output),
    )


SCORED_HEADLINES_SQL = f"SELECT {SCORED_COLUMNS} FROM ({SCORED_ROWS_SQL})"


def preview_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and return only the first 1,000 headlines, ordered by ticker and timestamp."""
    dataset = Dataset(spark, data_dir)
    return headlines.with_sentiment(
        headlines.get_first_stories(dataset.stories()), dataset.classifier()
    )


PREVIEW_HEADLINES_SQL = f"""
SELECT (row_number() OVER (ORDER BY ticker, published_at NULLS FIRST, headline NULLS FIRST))::INT
    AS row_no, *
FROM ({SCORED_HEADLINES_SQL}) QUALIFY row_no <= 1000"""


def score_distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct headline from both feeds, without filtering to the watchlist."""
    dataset = Dataset(spark, data_dir)
    return headlines.score_distinct(dataset.news(), dataset.classifier())


SCORE_DISTINCT_HEADLINES_SQL = f"""
SELECT headline, count(*) AS occurrences, label, sign(net)::INT AS polarity, score
FROM ({NEWS_ROWS_SQL}) JOIN ({lexicon_scores_sql(NEWS_ROWS_SQL)}) USING (headline) GROUP BY ALL"""


def daily_news_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect sentiment labels and confidence scores into parallel arrays per ticker and day."""
    return headlines.collect_daily_lists(Dataset(spark, data_dir).headlines())


DAILY_NEWS_LISTS_SQL = f"""
SELECT ticker, news_date, count(*) AS headlines,
    list(sentiment_label ORDER BY published_at, sentiment_label, score) AS labels,
    list(score ORDER BY published_at, sentiment_label, score) AS scores
FROM (SELECT *, coalesce(sentiment_score, 0) AS score FROM ({DATED_ROWS_SQL})) GROUP BY ALL"""


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily news sentiment per ticker and across the whole watchlist."""
    return news_flow.aggregate_daily_sentiment(Dataset(spark, data_dir).headlines())


CLASS_COUNTS_SQL = """
count(*) FILTER (sentiment_label = 1) AS bullish, count(*) FILTER (sentiment_label = 0) AS neutral,
count(*) FILTER (sentiment_label = -1) AS bearish"""
DAILY_SENTIMENT_SQL = f"""
SELECT CASE WHEN grouping(ticker) = 0 THEN 'ticker' ELSE 'market' END AS scope,
    coalesce(ticker, '') AS ticker, news_date, {CLASS_COUNTS_SQL},
    avg(sentiment_label) AS tone, avg(sentiment_score) AS mean_score
FROM ({DATED_ROWS_SQL}) GROUP BY GROUPING SETS ((ticker, news_date), (news_date))"""


def news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a ticker's daily headline count that also exceed the per-sample limit."""
    return news_flow.detect_bursts(Dataset(spark, data_dir).headlines())


NEWS_DAYS_SQL = f"""
SELECT ticker, news_date, count(*) AS headlines, sum(sentiment_label)::BIGINT AS net_label
FROM ({DATED_ROWS_SQL}) GROUP BY ALL"""
NEWS_BURSTS_SQL = f"""
WITH days AS ({NEWS_DAYS_SQL})
SELECT d.ticker, d.news_date, d.headlines,
    coalesce(sum(p.headlines), 0)::BIGINT AS prior_headlines, d.net_label
FROM days d LEFT JOIN days p ON p.ticker = d.ticker AND d.news_date - p.news_date BETWEEN 1 AND 30
WHERE d.headlines > 10 GROUP BY ALL HAVING 10 * d.headlines >= prior_headlines"""


def decayed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decayed bullish and bearish weights per ticker and day, with a five-day half-life."""
    dataset = Dataset(spark, data_dir)
    return news_flow.compute_decayed_weights(
        prices.build_calendar(dataset.prices()), dataset.headlines()
    )


DECAYED_SENTIMENT_SQL = f"""
WITH weights AS (
    SELECT d.ticker, price_date, sentiment_label,
        sentiment_score * 0.5 ^ ((price_date - news_date) / 5) AS weight
    FROM ({DENSE_PRICES_SQL}) d
    LEFT JOIN ({DATED_ROWS_SQL}) n ON n.ticker = d.ticker AND news_date <= price_date
), sums AS (
    SELECT ticker, price_date, sum(weight) FILTER (sentiment_label = 1) AS good,
        sum(weight) FILTER (sentiment_label = -1) AS bad
    FROM weights GROUP BY ALL
)
SELECT ticker, price_date, CASE WHEN good >= 1e-12 THEN good ELSE 0 END AS bullish_weight,
    CASE WHEN bad >= 1e-12 THEN bad ELSE 0 END AS bearish_weight
FROM sums"""


def approx_news_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct headline and ticker counts per feed and month, with overall totals."""
    return news_flow.reach(Dataset(spark, data_dir).news())


def approx_top_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with at least 1% of a year's headlines, as candidates for the watchlist."""
    dataset = Dataset(spark, data_dir)
    return news_flow.find_dominant_tickers(dataset.news(), dataset.watchlist())


APPROX_TOP_TICKERS_SQL = f"""
SELECT year(published_at)::INT AS news_year, ticker, count(*) AS headlines,
    ticker IN (SELECT ticker FROM watchlist) AS watched
FROM ({TIMED_NEWS_SQL}) WHERE ticker IS NOT NULL AND published_at IS NOT NULL
GROUP BY news_year, ticker QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY news_year)"""
