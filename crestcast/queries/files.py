"""Ingest delivered CSV files, tolerating malformed records."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.operators.headlines import score_headlines
from crestcast.operators.prices import aggregate_daily_highs
from crestcast.operators.samples import build_samples
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.queries.news import scored_sql
from crestcast.queries.prices import TICKER_SQL, date_sql, dense_sql, windows_sql
from crestcast.queries.samples import samples_sql
from crestcast.sources.csv_lines import quarantine_malformed
from crestcast.sources.parquet import write_table


def fields_sql(files_table: str) -> str:
    """Build SQL that parses each non-header line in a table of CSV files into a `fields` list."""
    return rf"""
SELECT * EXCLUDE (line), [
    nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
] AS fields
FROM (SELECT * EXCLUDE (csv_text), unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line
      FROM {files_table})
WHERE line <> ''"""


def read_news_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all rows of the delivered headline files, copying malformed rows to `output`."""
    return quarantine_malformed(
        Dataset(spark, data_dir).delivered_news(), resolve_output_folder(spark, output)
    )


READ_NEWS_CSV_SQL = f"""
SELECT file_path, feed, fields[1] AS row_index, fields[2] AS headline, fields[3] AS url,
    fields[4] AS publisher, fields[5] AS published, fields[6] AS ticker,
    len(fields) <> 6 AS malformed
FROM ({fields_sql("news_files")})"""


def read_prices_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all delivered price rows with typed columns, copying malformed rows to `output`."""
    return quarantine_malformed(
        Dataset(spark, data_dir).delivered_prices(),
        resolve_output_folder(spark, output),
    )


READ_PRICES_CSV_SQL = rf"""
WITH typed AS (
    SELECT file_path, fields, {date_sql("fields[1]")} AS price_date,
        [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
         FOR field IN fields[2:6]] AS prices,
        CASE WHEN regexp_full_match(fields[7], '[+-]?\d+') THEN try_cast(fields[7] AS BIGINT) END
        AS volume
    FROM ({fields_sql("price_files")})
)
SELECT file_path, {TICKER_SQL} AS ticker, price_date, prices[1] AS open_price,
    prices[2] AS high_price, prices[3] AS low_price, prices[4] AS close_price,
    prices[5] AS adj_close, volume,
    len(fields) <> 7 OR price_date IS NULL OR list_count(prices) < 5 OR volume IS NULL AS malformed
FROM typed"""


def samples_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Onboard new tickers by building and writing samples from their price and headline files."""
    dataset = Dataset(spark, data_dir)
    headlines = score_headlines(
        dataset.delivered_news(), dataset.watchlist(), dataset.classifier()
    )
    samples = build_samples(
        aggregate_daily_highs(dataset.delivered_prices()), headlines
    )
    return write_table(samples, resolve_output_folder(spark, output))


SAMPLES_FROM_CSV_SQL = samples_sql(
    windows_sql(dense_sql(READ_PRICES_CSV_SQL)), scored_sql(READ_NEWS_CSV_SQL)
)
