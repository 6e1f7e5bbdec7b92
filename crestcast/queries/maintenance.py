"""Incremental updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.operators.samples import SAMPLE_KEY, build_samples
from crestcast.plans import maintenance, serving
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.queries.files import READ_NEWS_CSV_SQL, READ_PRICES_CSV_SQL
from crestcast.queries.forecasts import (
    LATEST_FORECAST_SQL,
    latest_forecast,
    next_forecast_sql,
)
from crestcast.queries.news import SCORED_COLUMNS, SCORED_HEADLINES_SQL, scored_sql
from crestcast.queries.prices import (
    PRICE_KEY_SQL,
    PRICE_ROWS_SQL,
    dense_sql,
    windows_sql,
)
from crestcast.queries.samples import TRAINING_SAMPLES_SQL, samples_sql
from crestcast.sources.parquet import write_table
from crestcast.sources.versioned import VersionedTable


def upsert_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily highs, upsert new, late-arriving and corrected prices, and return the table."""
    dataset = Dataset(spark, data_dir)
    price_store = maintenance.create_price_store(
        dataset.daily(), resolve_output_folder(spark, output)
    )
    maintenance.merge_prices(price_store, dataset.table("price_updates"))
    return price_store.read().drop("received_at")


WINNING_UPDATES_SQL = f"""
SELECT ticker, price_date, CASE WHEN isfinite(high_price) THEN high_price END AS high, update_id,
    make_timestamp(epoch_us(received_at)) AS received_at,
    count(DISTINCT update_id) OVER (PARTITION BY ticker, price_date) AS versions
FROM (SELECT *, {PRICE_KEY_SQL} FROM price_updates) WHERE price_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, price_date ORDER BY received_at DESC, update_id DESC) = 1"""
UPSERT_PRICES_SQL = f"""
WITH winners AS ({WINNING_UPDATES_SQL})
SELECT ticker, price_date, high, update_id FROM winners
UNION ALL
SELECT ticker, price_date, max(high_price) FILTER (isfinite(high_price)), NULL
FROM ({PRICE_ROWS_SQL}) ANTI JOIN winners USING (ticker, price_date)
WHERE price_date IS NOT NULL GROUP BY ticker, price_date"""
MERGED_SERIES_SQL = dense_sql(
    f"SELECT *, high AS high_price FROM ({UPSERT_PRICES_SQL})"
)


def refresh_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the samples, refresh them with the price updates, and return the changed rows."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    headline_store = maintenance.create_headline_store(
        dataset.headlines().drop("headline"), f"{output}/news"
    )
    price_store = maintenance.create_price_store(dataset.daily(), f"{output}/prices")
    sample_store = VersionedTable(spark, f"{output}/samples", SAMPLE_KEY)
    sample_store.replace(
        build_samples(maintenance.read_stored_highs(price_store), headline_store.read())
    )
    return maintenance.refresh_samples(
        sample_store, price_store, headline_store, dataset.table("price_updates")
    )


REFRESH_SAMPLES_SQL = f"""
WITH earlier AS ({TRAINING_SAMPLES_SQL}), later AS ({samples_sql(windows_sql(MERGED_SERIES_SQL))})
SELECT *, 'insert' AS change_kind FROM later ANTI JOIN earlier USING (ticker, end_date)
UNION ALL
SELECT *, 'delete' FROM earlier ANTI JOIN later USING (ticker, end_date)
UNION ALL
SELECT n.*, 'update' FROM later n JOIN earlier o USING (ticker, end_date)
WHERE n.stock_highs_30d <> o.stock_highs_30d OR n.target_price_7d <> o.target_price_7d
    OR n.news_sentiment_5d <> o.news_sentiment_5d OR n.news_confidence_5d <> o.news_confidence_5d"""


def merge_news_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scored headlines, insert incoming ones not already stored, and return the table."""
    dataset = Dataset(spark, data_dir)
    headline_store = maintenance.create_headline_store(
        dataset.headlines(), resolve_output_folder(spark, output)
    )
    maintenance.merge_deliveries(
        headline_store,
        dataset.delivered_news(),
        dataset.watchlist(),
        dataset.classifier(),
    )
    return headline_store.read()


MERGE_NEWS_DELIVERIES_SQL = f"""
WITH held AS ({SCORED_HEADLINES_SQL})
SELECT *, 'stored' AS origin FROM held
UNION ALL
SELECT *, 'delivered'
FROM (SELECT {SCORED_COLUMNS} FROM ({scored_sql(READ_NEWS_CSV_SQL)}) EXCEPT FROM held)"""


def forecast_from_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each ticker's next high with the newly delivered price and headline files."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return serving.run_forecast_job(
        dataset.network("served"),
        write_table(dataset.headlines(), f"{output}/scored_headlines"),
        dataset.price_inbox(),
        f"{output}/forecasts",
        news_files=dataset.news_inbox(),
        watchlist=dataset.watchlist(),
        classifier=dataset.classifier(),
        earlier_prices=dataset.prices(),
    )


_DELIVERED_SERIES_SQL = dense_sql(f"""
SELECT ticker, price_date, high_price FROM ({PRICE_ROWS_SQL})
UNION ALL SELECT ticker, price_date, high_price FROM ({READ_PRICES_CSV_SQL})""")
FORECAST_FROM_DELIVERIES_SQL = f"""
WITH combined AS MATERIALIZED ({_DELIVERED_SERIES_SQL}), stories AS MATERIALIZED (
    SELECT *, published_at::DATE AS news_date FROM ({MERGE_NEWS_DELIVERIES_SQL})
), forecasts AS MATERIALIZED ({next_forecast_sql("FROM combined", "FROM stories")}), lenders AS (
    SELECT ticker, end_date AS news_date FROM ({windows_sql("FROM combined")})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY end_date DESC) <= 5
    UNION ALL SELECT ticker, end_date FROM forecasts
), counts AS (
    SELECT ticker, count(*) AS delivered FROM stories JOIN lenders USING (ticker, news_date)
    WHERE origin = 'delivered' GROUP BY ticker
)
SELECT ticker, end_date, forecast_date, news_items, coalesce(delivered, 0) AS delivered_headlines,
    predicted
FROM forecasts LEFT JOIN counts USING (ticker)"""


def settle_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the issued forecasts, then reconcile them with the actual prices that arrive later.

    Writes `issued` and `settled` forecasts, `prices` and a `report` to the output directory.
    """
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    issued_forecasts = latest_forecast(spark, data_dir, f"{output}/issued")
    price_store = maintenance.create_price_store(dataset.daily(), f"{output}/prices")
    maintenance.merge_prices(price_store, dataset.table("price_updates"))
    return serving.run_settlement_job(
        issued_forecasts, maintenance.read_stored_highs(price_store), output
    )


SETTLE_FORECASTS_SQL = f"""
SELECT f.ticker, end_date, predicted, price_date AS settled_on, high AS actual,
    abs(predicted - high) AS abs_error
FROM ({LATEST_FORECAST_SQL}) f
ASOF LEFT JOIN (FROM ({UPSERT_PRICES_SQL}) WHERE high > 0) p
ON f.ticker = p.ticker AND end_date < price_date"""
