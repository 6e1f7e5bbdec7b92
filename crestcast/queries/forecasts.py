"""Forecast queries and error reports for the stored models."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.models import evaluation, inference
from crestcast.operators.features import assemble_feature_vectors
from crestcast.operators.headlines import filter_by_watchlist
from crestcast.operators.prices import aggregate_daily_highs
from crestcast.operators.samples import build_samples
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.queries.news import SCORED_ROWS_SQL
from crestcast.queries.prices import DENSE_PRICES_SQL, calendar_windows_sql
from crestcast.queries.samples import (
    ASSEMBLE_FEATURES_SQL,
    TRAINING_SAMPLES_SQL,
    features_sql,
    samples_sql,
)
from crestcast.sources.parquet import write_table
from crestcast.sources.workspace import checkpoint


def predictions_sql(features_query: str, models: str = "model_name = 'served'") -> str:
    """Build SQL that adds `model_name` and `predicted` to feature rows for each selected model."""
    return f"""
WITH inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({features_query})),
units AS MATERIALIZED (
    SELECT model_name, weights[52 * u + 1:52 * u + 52] AS w1, weights[2601 + u] AS b1,
        list_sum([weights[5201 + v] * weights[2651 + 50 * v + u] FOR v IN range(50)]) AS slope,
        list_dot_product(weights[5201:5250], weights[5151:5200]) + weights[5251] AS shift
    FROM model_weights, range(50) AS hidden(u) WHERE {models}
), outputs AS (
    SELECT id, model_name,
        sum(slope * greatest(0, list_dot_product(features, w1) + b1)) + min(shift) AS predicted
    FROM inputs, units GROUP BY id, model_name
)
SELECT *, label AS actual FROM inputs JOIN outputs USING (id)"""


def next_forecast_sql(dense_query: str, scored_query: str = SCORED_ROWS_SQL) -> str:
    """Build SQL that forecasts from the latest window of each zero-filled series."""
    complete_windows = f"FROM ({calendar_windows_sql(dense_query)}) WHERE len(highs) = 31 AND target IS DISTINCT FROM 0"
    latest_samples = f"FROM ({samples_sql(complete_windows, scored_query)}) WHERE target_price_7d IS NULL"
    return f"""
SELECT ticker, end_date, end_date + 1 AS forecast_date,
    len(news_sentiment_5d)::INT AS news_items, predicted
FROM ({predictions_sql(features_sql(latest_samples))})"""


METRICS_SQL = """
avg((predicted - actual) ^ 2) AS mse, avg(abs(predicted - actual)) AS mae, sqrt(mse) AS rmse,
CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual) END AS r2"""
PREDICTED_SAMPLES_SQL = f"""
SELECT *, [high FOR high IN stock_highs_30d IF high > 0][-1] AS last_high
FROM ({predictions_sql(features_sql(TRAINING_SAMPLES_SQL))})"""


def predict_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's prediction and the actual high for each sample."""
    return Dataset(spark, data_dir).predictions()


PREDICT_HIGHS_SQL = (
    f"SELECT ticker, end_date, actual, predicted FROM ({PREDICTED_SAMPLES_SQL})"
)


def prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual highs with a sequential sample index for plotting."""
    return inference.to_chart_series(checkpoint(Dataset(spark, data_dir).predictions()))


PREDICTION_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY ticker, end_date) - 1 AS sample_index, *
FROM ({PREDICT_HIGHS_SQL})"""


def latest_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each ticker's next high from its latest window and write the results."""
    dataset = Dataset(spark, data_dir)
    forecasts = inference.forecast_next(
        dataset.daily(), dataset.headlines(), dataset.network("served")
    )
    return write_table(forecasts, resolve_output_folder(spark, output))


LATEST_FORECAST_SQL = next_forecast_sql(DENSE_PRICES_SQL)


def seven_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each weekday's high autoregressively, up to seven days ahead."""
    dataset = Dataset(spark, data_dir)
    daily_highs = checkpoint(dataset.daily())
    headlines = checkpoint(dataset.headlines().drop("headline"))
    return inference.forecast_horizon(daily_highs, headlines, dataset.network("served"))


def daily_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each day's top five watchlist tickers by predicted return, with actual outcomes."""
    return evaluation.top_picks(_compute_watchlist_ratios(Dataset(spark, data_dir)))


def _compute_watchlist_ratios(dataset: Dataset) -> DataFrame:
    daily_highs = aggregate_daily_highs(
        filter_by_watchlist(dataset.prices(), dataset.watchlist())
    )
    features = assemble_feature_vectors(
        build_samples(daily_highs, dataset.headlines()), keep=["stock_highs_30d"]
    )
    return evaluation.rise_ratios(
        inference.predict(features, dataset.network("served"))
    )


DAILY_TOP_PICKS_SQL = f"""
SELECT end_date, (row_number() OVER (
        PARTITION BY end_date ORDER BY round(predicted / last_high, 9) DESC, ticker
    ))::INT AS pick_no,
    ticker, last_high, predicted / last_high AS predicted_ratio, actual / last_high AS actual_ratio
FROM ({PREDICTED_SAMPLES_SQL})
WHERE last_high IS NOT NULL AND ticker IN (SELECT ticker FROM watchlist) QUALIFY pick_no <= 5"""


def pick_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily top picks against the watchlist average, by month."""
    return evaluation.backtest(
        checkpoint(_compute_watchlist_ratios(Dataset(spark, data_dir)))
    )


PICK_BACKTEST_SQL = f"""
WITH picked AS (
    SELECT end_date, avg(actual_ratio) AS picks FROM ({DAILY_TOP_PICKS_SQL}) GROUP BY end_date
), watched AS (
    SELECT end_date, avg(actual / last_high) AS field FROM ({PREDICTED_SAMPLES_SQL})
    WHERE ticker IN (SELECT ticker FROM watchlist) GROUP BY end_date HAVING count(last_high) > 5
)
SELECT strftime(end_date, '%Y-%m') AS pick_month, count(*) AS days,
    count(*) FILTER (picks > field) AS days_ahead,
    avg(picks) AS pick_ratio, avg(field) AS field_ratio
FROM picked JOIN watched USING (end_date) GROUP BY pick_month"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each stored model over all samples."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compare_models(dataset.features(), dataset.table("model_weights"))


REGRESSION_METRICS_SQL = f"""
SELECT model_name, count(actual) AS samples, {METRICS_SQL}
FROM (SELECT model_name FROM model_weights)
LEFT JOIN ({predictions_sql(ASSEMBLE_FEATURES_SQL, models="true")}) USING (model_name)
GROUP BY model_name"""


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model to a naive last-known-high baseline for each ticker."""
    return evaluation.compare_to_naive_baseline(
        Dataset(spark, data_dir).predictions("stock_highs_30d")
    )


BASELINE_COMPARISON_SQL = f"""
SELECT ticker, count(*) AS samples,
    avg(abs(predicted - actual)) AS model_mae, sqrt(avg((predicted - actual) ^ 2)) AS model_rmse,
    avg(abs(last_high - actual)) AS naive_mae, sqrt(avg((last_high - actual) ^ 2)) AS naive_rmse,
    count(*) FILTER (abs(predicted - actual) < abs(last_high - actual)) AS model_wins
FROM ({PREDICTED_SAMPLES_SQL}) WHERE last_high IS NOT NULL GROUP BY ticker"""


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's error metrics by ticker, month, weekday and headline count."""
    return evaluation.metrics_by_segment(
        Dataset(spark, data_dir).predictions("news_sentiment_5d")
    )


ERROR_BREAKDOWN_SQL = f"""
SELECT dimension, segment, count(*) AS samples, {METRICS_SQL}
FROM (
    SELECT actual, predicted, unnest(['ticker', 'month', 'weekday', 'news', 'all']) AS dimension,
        unnest([ticker, strftime(end_date, '%Y-%m'), isodow(end_date)::TEXT,
            len(news_sentiment_5d)::TEXT, 'all']) AS segment
    FROM ({PREDICTED_SAMPLES_SQL})
) GROUP BY dimension, segment"""


def worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's five largest errors, to help find stock splits, halts and bad prices."""
    return evaluation.largest_errors(
        Dataset(spark, data_dir).predictions("stock_highs_30d")
    )


WORST_FORECASTS_SQL = f"""
SELECT ticker,
    (row_number() OVER (PARTITION BY ticker ORDER BY round(abs_error, 6) DESC, end_date))::INT
    AS error_no,
    end_date, actual, predicted, abs_error,
    len([high FOR high IN stock_highs_30d IF high = 0])::INT AS zero_days
FROM (SELECT *, abs(predicted - actual) AS abs_error FROM ({PREDICTED_SAMPLES_SQL}))
QUALIFY error_no <= 5"""


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's typical and worst-case relative errors for forecast error bands."""
    return evaluation.error_bands(Dataset(spark, data_dir).predictions())


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served model with each input masked in turn to measure feature importance."""
    dataset = Dataset(spark, data_dir)
    return evaluation.run_feature_ablation(
        checkpoint(dataset.features()), dataset.network("served")
    )
