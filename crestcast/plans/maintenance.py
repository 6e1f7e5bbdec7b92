"""Incremental updates for the price, sample and headline tables.

Each job is idempotent, reads only the affected tickers, and writes only the changed rows in a
single commit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.classifiers.base import Classifier
from crestcast.functions.parsing import finite_or_null
from crestcast.operators.headlines import (
    STORY_KEY,
    select_watched_stories,
    with_sentiment,
)
from crestcast.operators.prices import DAY_KEY, parse_prices
from crestcast.operators.samples import SAMPLE_KEY, build_samples
from crestcast.settings import DEFAULT_SPEC, SampleSpec
from crestcast.sources.versioned import VersionedTable
from crestcast.sources.workspace import checkpoint

# Sort order for updates to the same ticker and day; the greatest takes precedence.
_UPDATE_ORDER_COLUMNS = ["received_at", "update_id"]

# All other sample columns are derived from these and the sample key.
_SAMPLE_VALUE_COLUMNS = [
    "stock_highs_30d",
    "target_price_7d",
    "news_sentiment_5d",
    "news_confidence_5d",
]


def create_price_store(daily_highs: DataFrame, folder: str) -> VersionedTable:
    """Initialise a price store from daily highs, with null `update_id` and `received_at`."""
    store = VersionedTable(daily_highs.sparkSession, folder, DAY_KEY)
    null = F.lit(None)
    update_metadata = {
        "update_id": null.cast("bigint"),
        "received_at": null.cast("timestamp_ltz"),
    }
    store.replace(daily_highs.withColumns(update_metadata))
    return store


def read_stored_highs(
    store: VersionedTable, tickers: DataFrame | None = None
) -> DataFrame:
    """Read daily highs from a price store, optionally filtered to the given tickers."""
    return (store.read() if tickers is None else store.read_for(tickers)).select(
        *DAY_KEY, "high"
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest raw update and a `versions` count for each ticker and valid date.

    Every row counts as a version, so deduplicate redelivered rows first if the count matters. This
    is a single aggregation, so it supports both streaming and batch DataFrames.
    """
    version = F.struct(
        *_UPDATE_ORDER_COLUMNS, finite_or_null(F.col("high_price")).alias("high")
    )
    by_day = parse_prices(updates).dropna(subset="price_date").groupBy(*DAY_KEY)
    return by_day.agg(
        F.max(version).alias("winner"), F.count("*").alias("versions")
    ).select(
        *DAY_KEY, "winner.high", "winner.update_id", "winner.received_at", "versions"
    )


def merge_prices(store: VersionedTable, updates: DataFrame, tag: str = "") -> DataFrame:
    """Upsert raw updates into a price store and return their ticker and date keys.

    An update never overwrites one that was received later.
    """
    latest = checkpoint(get_latest_updates(updates))
    existing = store.read_for(latest).filter(F.col("update_id").isNotNull())
    existing_versions = existing.select(
        *DAY_KEY, F.struct(*_UPDATE_ORDER_COLUMNS).alias("rival")
    )
    joined = latest.join(existing_versions, DAY_KEY, "left")
    is_newer = F.col("rival").isNull() | (
        F.struct(*_UPDATE_ORDER_COLUMNS) > F.col("rival")
    )
    store.commit(joined.filter(is_newer).select(*existing.columns), tag=tag)
    return latest.select(*DAY_KEY)


def refresh_samples(
    samples: VersionedTable,
    prices: VersionedTable,
    headlines: VersionedTable,
    updates: DataFrame,
    spec: SampleSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Upsert price updates, refresh the affected samples and return the sample changes.

    Only updated tickers are recomputed. They are diffed against the stored samples rather than the
    previous prices, so if a refresh fails between its two commits, the next one completes it.
    """
    updated_keys = merge_prices(prices, updates)
    rebuilt = build_samples(
        read_stored_highs(prices, updated_keys), headlines.read_for(updated_keys), spec
    )
    changes = checkpoint(diff_samples(samples.read_for(updated_keys), rebuilt))
    is_delete = F.col("change_kind") == "delete"
    samples.commit(
        changes.filter(~is_delete).drop("change_kind"),
        deleted=changes.filter(is_delete),
    )
    return changes


def diff_samples(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changed samples with their `change_kind`. `delete` rows keep the old values."""
    value_columns = [name for name in new.columns if name not in SAMPLE_KEY]
    before = old.select(*SAMPLE_KEY, F.struct(*value_columns).alias("old"))
    after = new.select(*SAMPLE_KEY, F.struct(*value_columns).alias("new"))
    differences = [
        F.col("old")[name] != F.col("new")[name] for name in _SAMPLE_VALUE_COLUMNS
    ]
    change_kind = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(F.greatest(*differences), "update")
    )
    joined = before.join(after, SAMPLE_KEY, "full").withColumn(
        "change_kind", change_kind
    )
    changed = joined.dropna(subset="change_kind")
    latest_values = {name: F.coalesce("new", "old")[name] for name in value_columns}
    return changed.withColumns(latest_values).select(*new.columns, "change_kind")


def create_headline_store(scored: DataFrame, folder: str) -> VersionedTable:
    """Initialise a headline store from scored headlines, with `origin` set to `stored`."""
    store = VersionedTable(
        scored.sparkSession, folder, order=["ticker", "published_at"]
    )
    store.replace(scored.withColumn("origin", F.lit("stored")))
    return store


def merge_deliveries(
    store: VersionedTable,
    deliveries: DataFrame,
    watchlist: DataFrame,
    classifier: Classifier,
) -> None:
    """Deduplicate, score and insert new watchlist stories, with `origin` set to `delivered`."""
    stories = checkpoint(select_watched_stories(deliveries, watchlist))
    new_stories = score_new_stories(stories, store.read_for(stories), classifier)
    store.commit(new_stories.withColumn("origin", F.lit("delivered")))


def score_new_stories(
    stories: DataFrame, existing: DataFrame, classifier: Classifier
) -> DataFrame:
    """Score sentiment for the distinct stories that are not in `existing`.

    Stories are matched on ticker, time and headline using null-safe equality. Only the new stories
    are passed to the classifier.
    """
    new_stories = stories.distinct().subtract(existing.select(*STORY_KEY).distinct())
    return with_sentiment(new_stories, classifier)
