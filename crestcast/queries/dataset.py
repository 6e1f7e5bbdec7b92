"""Access to a data folder's tables and the derived DataFrames shared by most queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crestcast.classifiers.base import Classifier
from crestcast.classifiers.word_list import word_list_classifier
from crestcast.models.inference import predict
from crestcast.models.network import Network
from crestcast.models.store import find_network
from crestcast.operators import headlines, prices, windows
from crestcast.operators.features import assemble_feature_vectors
from crestcast.operators.samples import build_samples
from crestcast.sources.csv_lines import relativize_file_paths, unpack
from crestcast.sources.news_csv import read_news_files, unpack_news_files
from crestcast.sources.price_csv import read_price_files
from crestcast.sources.tables import load_table
from crestcast.sources.workspace import new_scratch_path

FEEDS = ("analyst", "partner")


@dataclass(frozen=True)
class Dataset:
    """A folder containing the tables defined in `crestcast.sources.tables.SCHEMAS`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Load a raw table by name."""
        return load_table(self.spark, self.folder, name)

    def feeds(self) -> dict[str, DataFrame]:
        """Return the raw rows of each news feed, keyed by feed name."""
        return {feed: self.table(f"{feed}_headlines") for feed in FEEDS}

    def news(self) -> DataFrame:
        """Return the union of all raw news feeds."""
        return headlines.combine_feeds(self.feeds())

    def news_inbox(self) -> str:
        """Unpack the archived headline files into a new scratch folder and return its path."""
        return unpack_news_files(
            self.table("news_files"), new_scratch_path(self.spark, "news-files")
        )

    def price_inbox(self) -> str:
        """Unpack the archived price files into a new scratch folder and return its path."""
        return unpack(
            self.table("price_files"), new_scratch_path(self.spark, "price-files")
        )

    def delivered_news(self) -> DataFrame:
        """Read the archived headline files, one row per line."""
        return read_news_files(self.spark, self.news_inbox())

    def delivered_prices(self) -> DataFrame:
        """Read the archived price files, one row per line."""
        inbox = self.price_inbox()
        return relativize_file_paths(read_price_files(self.spark, inbox), inbox)

    def watchlist(self) -> DataFrame:
        """Return the tickers to process news for."""
        return self.table("watchlist")

    def classifier(self) -> Classifier:
        """Return the lexicon classifier used in place of a pretrained model."""
        return word_list_classifier(self.table("sentiment_terms"))

    def stories(self) -> DataFrame:
        """Return the ticker, time and headline of feed rows for watchlist tickers."""
        return headlines.select_watched_stories(self.news(), self.watchlist())

    def headlines(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return watchlist headlines with their sentiment and the feed columns in `keep`."""
        return headlines.score_headlines(
            self.news(), self.watchlist(), self.classifier(), keep
        )

    def prices(self) -> DataFrame:
        """Return the price rows with ticker and date parsed."""
        return prices.parse_prices(self.table("daily_prices"))

    def daily(self) -> DataFrame:
        """Return one high per ticker and reported day."""
        return prices.aggregate_daily_highs(self.prices())

    def windows(self) -> DataFrame:
        """Return the labelled price windows."""
        return windows.build_labelled_windows(self.daily())

    def window_keys(self) -> DataFrame:
        """Return each labelled window's ticker and end date, which also form the sample key."""
        return windows.window_keys(self.daily())

    def samples(self) -> DataFrame:
        """Return the price windows joined with their news."""
        return build_samples(self.daily(), self.headlines())

    def features(self) -> DataFrame:
        """Return the samples as feature vectors."""
        return assemble_feature_vectors(self.samples())

    def network(self, name: str) -> Network:
        """Load a stored network by name, such as `initial` or `served`."""
        return find_network(self.table("model_weights"), name)

    def predictions(self, *keep: str) -> DataFrame:
        """Return the `served` network's prediction for each sample, plus the columns in `keep`."""
        return predict(
            assemble_feature_vectors(self.samples(), keep=keep), self.network("served")
        )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a new scratch path in the shared workspace."""
    return output or new_scratch_path(spark, "output")
