"""Streaming jobs for raw prices and price updates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crestcast.models.inference import forecast_next
from crestcast.models.network import Network
from crestcast.operators.prices import (
    DAY_KEY,
    by_date,
    aggregate_daily_highs,
    build_date_range_filter,
    parse_prices,
)
from crestcast.operators.windows import build_labelled_windows
from crestcast.plans import maintenance
from crestcast.settings import DEFAULT_SPEC, SampleSpec
from crestcast.sources.versioned import VersionedTable
from crestcast.sources.workspace import checkpoint
from crestcast.streaming import runner


def maintain_prices(
    updates_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each day into `price_table`, regardless of arrival order."""
    latest_df = maintenance.get_latest_updates(updates_df.dropDuplicates(["update_id"]))
    table = price_table(updates_df.sparkSession, output_dir)
    return runner.upsert_each_batch(latest_df, table, output_dir, every)


def price_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of daily highs that each job in this module maintains in `output_dir`."""
    return VersionedTable(spark, f"{output_dir}/prices", DAY_KEY)


def maintain_windows(
    prices_df: DataFrame,
    output_dir: str,
    spec: SampleSpec = DEFAULT_SPEC,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain labelled windows in `window_table` for all raw prices received.

    Each micro-batch reads only the stored days near its own dates, plus the first date of each of
    its tickers. Highs are stored only in the price table, so there is no streaming state to grow.
    """
    spark = prices_df.sparkSession
    highs_table = price_table(spark, output_dir)
    output_table = window_table(spark, output_dir)
    first_dates_table = VersionedTable(spark, f"{output_dir}/first_dates", ["ticker"])

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        updates_df = checkpoint(aggregate_daily_highs(parse_prices(batch_df)))
        if highs_table.exists():
            existing_df = highs_table.read_for(updates_df).filter(
                build_date_range_filter(updates_df)
            )
            joined_df = updates_df.join(
                existing_df.withColumnRenamed("high", "held"), DAY_KEY, "left"
            )
            updates_df = checkpoint(
                joined_df.select(*DAY_KEY, F.greatest("high", "held").alias("high"))
            )
        highs_table.commit(updates_df, tag=tag)
        first_dates_df = checkpoint(_get_first_dates(updates_df, first_dates_table))
        # When a ticker's first date moves earlier, windows starting before the old one become valid.
        boundary_df = first_dates_df.filter("price_date < former").select(
            "ticker", F.date_sub("former", 1)
        )
        changed_df = updates_df.select(*DAY_KEY).union(boundary_df)
        nearby_df = highs_table.read_for(updates_df).filter(
            build_date_range_filter(changed_df, spec.span)
        )
        upserts_df = recompute_affected_windows(
            nearby_df, first_dates_df.drop("former"), changed_df, spec
        )
        # A negative high that is updated to 0 is no longer a valid target.
        zero_highs_df = updates_df.filter(F.col("high") == 0)
        deletes_df = zero_highs_df.select(
            "ticker", F.date_sub("price_date", spec.span).alias("start_date")
        )
        output_table.commit(upserts_df, deleted=deletes_df, tag=tag)
        # Commit last, so that a replay after an interruption still sees the previous first dates.
        first_dates_table.commit(
            first_dates_df.filter("NOT price_date <=> former").drop("former"), tag=tag
        )

    quotes_df = prices_df.select("file_path", "trade_date", "high_price")
    return runner.for_each_batch(quotes_df, process_batch, output_dir, every)


def recompute_affected_windows(
    daily_df: DataFrame,
    first_dates_df: DataFrame,
    changed_df: DataFrame,
    spec: SampleSpec,
) -> DataFrame:
    """Recompute only the labelled windows that contain a changed day or have it as their target.

    `daily_df` only needs to include the daily highs within `spec.span` days of a changed day.
    """
    markers_df = changed_df.withColumn("changed", F.col("price_date"))
    combined_df = daily_df.unionByName(markers_df, True).unionByName(
        first_dates_df, True
    )
    days_df = combined_df.groupBy(*DAY_KEY).agg(
        *(F.max(name).alias(name) for name in ("high", "changed"))
    )
    by_date_desc = Window.partitionBy("ticker").orderBy(F.desc("price_date"))
    is_affected = (
        F.datediff("price_date", F.max("changed").over(by_date())) <= spec.span
    )
    precedes_change = (
        F.datediff(F.min("changed").over(by_date_desc), "price_date") <= spec.span
    )
    is_needed = is_affected | precedes_change | (F.row_number().over(by_date()) == 1)
    targets_df = days_df.select(
        *DAY_KEY, "high", is_affected.alias("revised"), is_needed.alias("needed")
    )
    windows_df = build_labelled_windows(
        targets_df.filter("needed").drop("needed"), spec
    )
    return windows_df.filter("revised").drop("revised")


def window_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table written by `maintain_windows`."""
    return VersionedTable(spark, f"{output_dir}/windows", ["ticker", "start_date"])


def maintain_forecasts(
    updates_df: DataFrame,
    daily_df: DataFrame,
    headlines_table: VersionedTable,
    network: Network,
    output_dir: str,
    spec: SampleSpec = DEFAULT_SPEC,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each ticker's next forecast in `forecast_table`, recomputing updated tickers.

    The first run stores the initial highs from `daily_df` and their forecasts. Each micro-batch
    reads only its own tickers from the price table and from `headlines_table`, which is created by
    `create_headline_store`.
    """
    spark = updates_df.sparkSession
    highs_table = price_table(spark, output_dir)
    output_table = forecast_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        updated_df = maintenance.merge_prices(highs_table, batch_df, tag)
        highs_df = maintenance.read_stored_highs(highs_table, updated_df)
        news_df = headlines_table.read_for(updated_df)
        output_table.commit(forecast_next(highs_df, news_df, network, spec), tag=tag)

    if not output_table.exists():
        initial_df = maintenance.read_stored_highs(
            maintenance.create_price_store(daily_df, highs_table.folder)
        )
        output_table.replace(
            forecast_next(initial_df, headlines_table.read(), network, spec)
        )
    return runner.for_each_batch(updates_df, process_batch, output_dir, every)


def forecast_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table written by `maintain_forecasts`."""
    return VersionedTable(spark, f"{output_dir}/forecasts", ["ticker"])


def _get_first_dates(updates_df: DataFrame, table: VersionedTable) -> DataFrame:
    """Return each updated ticker's first `price_date`, with any previous value as `former`."""
    existing_df = (
        table.read_for(updates_df)
        if table.exists()
        else updates_df.select(*DAY_KEY).limit(0)
    )
    combined_df = updates_df.unionByName(
        existing_df.withColumn("former", F.col("price_date")), True
    )
    return combined_df.groupBy("ticker").agg(
        *(F.min(name).alias(name) for name in ("price_date", "former"))
    )
