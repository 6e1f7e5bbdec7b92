"""Queries for training samples, feature vectors and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.operators import splits
from crestcast.operators.features import compute_drift, estimate_feature_percentiles
from crestcast.operators.samples import SAMPLE_KEY, with_recent_news
from crestcast.operators.window_news import number_window_headlines
from crestcast.plans.forecast import SAMPLES_DIR, build_sample_stages
from crestcast.plans.jobs import run_scaling_job
from crestcast.plans.stages import run_stages
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.queries.news import DATED_ROWS_SQL, SCORED_ROWS_SQL
from crestcast.queries.prices import PRICE_WINDOWS_SQL
from crestcast.sources.parquet import read_table
from crestcast.sources.workspace import checkpoint


def samples_sql(windows_query: str, scored_query: str = SCORED_ROWS_SQL) -> str:
    """Build SQL that joins labelled windows with scored news to produce samples."""
    return f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY end_date) AS window_no
    FROM ({windows_query})
), lent AS (
    SELECT n.ticker, window_no + unnest(range(6)) AS window_no,
        published_at, sentiment_label AS label, coalesce(sentiment_score, 0) AS score
    FROM ({scored_query}) n JOIN numbered w ON w.ticker = n.ticker AND end_date = news_date
), lists AS (
    SELECT ticker, window_no, list(label ORDER BY published_at, label, score)[:10] AS labels,
        list(score ORDER BY published_at, label, score)[:10] AS scores
    FROM lent GROUP BY ticker, window_no
)
SELECT ticker, start_date, end_date, highs AS stock_highs_30d, target AS target_price_7d,
    variance AS stock_var, coalesce(labels, []) AS news_sentiment_5d,
    coalesce(scores, []) AS news_confidence_5d
FROM numbered LEFT JOIN lists USING (ticker, window_no)"""


def features_sql(samples_query: str) -> str:
    """Build SQL that adds `features` and `label` columns to samples."""
    return f"""
SELECT *, target_price_7d AS label,
    stock_highs_30d || list_resize(news_sentiment_5d::DOUBLE[], 10, 0)
    || list_resize(news_confidence_5d, 10, 0) || [stock_var] AS features
FROM ({samples_query})"""


def training_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the news, price and sample jobs to enrich each price window with recent sentiment."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    stages = build_sample_stages(
        dataset.news(),
        dataset.prices(),
        dataset.watchlist(),
        dataset.classifier(),
        output,
    )
    run_stages(spark, stages, output)
    return read_table(spark, f"{output}/{SAMPLES_DIR}")


TRAINING_SAMPLES_SQL = samples_sql(PRICE_WINDOWS_SQL)


def window_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each sample's headlines chronologically and flag the ten used as model input."""
    dataset = Dataset(spark, data_dir)
    return number_window_headlines(dataset.window_keys(), dataset.headlines())


WINDOW_HEADLINES_SQL = f"""
WITH lent AS (
    SELECT ticker, end_date,
        unnest(list(end_date) OVER (PARTITION BY ticker ORDER BY end_date ROWS 5 PRECEDING))
        AS news_date
    FROM ({PRICE_WINDOWS_SQL})
)
SELECT ticker, end_date, row_number() OVER (
        PARTITION BY ticker, end_date
        ORDER BY published_at, sentiment_label, confidence, headline NULLS FIRST
    ) AS item_no,
    published_at, headline, sentiment_label, confidence, item_no <= 10 AS kept
FROM lent JOIN (SELECT *, coalesce(sentiment_score, 0) AS confidence FROM ({SCORED_ROWS_SQL}))
USING (ticker, news_date)"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 52-element feature vector and label for each sample."""
    return Dataset(spark, data_dir).features()


ASSEMBLE_FEATURES_SQL = f"""
SELECT ticker, end_date, features, label FROM ({features_sql(TRAINING_SAMPLES_SQL)})"""


def recent_news_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the latest ten headlines in each window's last five calendar days."""
    dataset = Dataset(spark, data_dir)
    return with_recent_news(dataset.window_keys(), dataset.headlines())


RECENT_NEWS_FEATURES_SQL = f"""
WITH spans AS (
    SELECT ticker, news_date + unnest([0, 1, 2, 3, 4]) AS end_date,
        published_at, sentiment_label AS label, coalesce(sentiment_score, 0) AS score
    FROM ({DATED_ROWS_SQL})
), lists AS (
    SELECT ticker, end_date, count(*) AS headlines,
        list(label ORDER BY published_at DESC, label DESC, score DESC)[:10] AS labels,
        list(score ORDER BY published_at DESC, label DESC, score DESC)[:10] AS scores
    FROM spans GROUP BY ticker, end_date
)
SELECT ticker, end_date, coalesce(headlines, 0) AS headlines,
    coalesce(labels, []) AS labels, coalesce(scores, []) AS scores
FROM ({PRICE_WINDOWS_SQL}) LEFT JOIN lists USING (ticker, end_date)"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples to a reproducible random train/test split of about 80/20."""
    return splits.random_split(Dataset(spark, data_dir).window_keys())


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage in the random split from training windows that contain each target."""
    return splits.measure_leakage(train_test_split(spark, data_dir))


def shuffle_into_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle samples deterministically into 15 shards whose sizes differ by at most one row."""
    return splits.even_shards(Dataset(spark, data_dir).window_keys())


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split samples chronologically, with a gap so that train and test share no daily prices."""
    return splits.time_split(checkpoint(Dataset(spark, data_dir).window_keys()))


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH counted AS (
    SELECT ticker, end_date, 5 * count(*) OVER (ORDER BY end_date) >= 4 * count(*) OVER () AS late
    FROM ({PRICE_WINDOWS_SQL})
)
SELECT ticker, end_date,
    CASE WHEN end_date > cutoff THEN 'test' WHEN end_date <= cutoff - 31 THEN 'train' ELSE 'gap' END
    AS split, cutoff
FROM (SELECT *, min(end_date) FILTER (late) OVER () AS cutoff FROM counted)"""


def scaled_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise features using stored statistics from the chronological training split."""
    split_features = splits.time_split(checkpoint(Dataset(spark, data_dir).features()))
    scaled = run_scaling_job(split_features, resolve_output_folder(spark, output))
    return scaled.select(*SAMPLE_KEY, "split", "scaled", "label")


SCALED_FEATURES_SQL = f"""
WITH cells AS (
    SELECT ticker, end_date, split, label, unnest(features) AS x, unnest(range(52)) AS feature
    FROM ({ASSEMBLE_FEATURES_SQL}) JOIN ({CHRONOLOGICAL_SPLIT_SQL}) USING (ticker, end_date)
), stats AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation
    FROM cells WHERE split = 'train' GROUP BY feature HAVING min(x) < max(x)
)
SELECT ticker, end_date, split,
    list(coalesce((x - mean) / deviation, 0) ORDER BY feature) AS scaled, label
FROM cells LEFT JOIN stats USING (feature) GROUP BY ALL"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and test periods."""
    return compute_drift(scaled_features(spark, data_dir))


FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT split, unnest(scaled) AS z, unnest(range(1, 53))::INT AS feature_no
    FROM ({SCALED_FEATURES_SQL}) WHERE split <> 'gap'
), bands AS (
    SELECT feature_no, count(*) FILTER (split = 'train') AS train,
        count(*) FILTER (split = 'test') AS test, sum(z) FILTER (split = 'test') AS test_sum
    FROM cells GROUP BY feature_no, least(greatest(floor(2 * z), -5), 4)
), shares AS (
    SELECT *, greatest(train, 0.5) / nullif(sum(train) OVER feature, 0) AS p,
        greatest(test, 0.5) / nullif(sum(test) OVER feature, 0) AS q
    FROM bands WINDOW feature AS (PARTITION BY feature_no)
)
SELECT feature_no, sum(test_sum) / sum(test) AS shift, sum((q - p) * ln(q / p)) AS instability
FROM shares GROUP BY feature_no"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's 1st, 25th, 50th, 75th and 99th percentiles to detect outliers."""
    return estimate_feature_percentiles(Dataset(spark, data_dir).features())
