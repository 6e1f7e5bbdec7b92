"""Queries for training the network and analysing previous training runs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from crestcast.models import averaging, training
from crestcast.models.shards import packed
from crestcast.models.store import save_network, explode_weights
from crestcast.operators.splits import assign_shards_by_date, time_split
from crestcast.plans.forecast import MODEL_DIR, SAMPLES_DIR, run_forecast
from crestcast.plans.jobs import run_model_job
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.settings import DEFAULT_SCHEDULE, TrainingSchedule
from crestcast.sources.news_csv import write_feeds
from crestcast.sources.parquet import write_table
from crestcast.sources.price_csv import write_price_files
from crestcast.sources.workspace import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

MONITORED_SCHEDULE = TrainingSchedule(steps=10)


def forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Run the full pipeline, from news and price CSV files to the trained model's error metrics."""
    dataset = Dataset(spark, data_dir)
    return run_forecast(
        spark,
        tickers=dataset.watchlist(),
        news_files=write_feeds(dataset.feeds(), new_scratch_path(spark, "news-files")),
        price_files=write_price_files(
            dataset.table("daily_prices"), new_scratch_path(spark, "price-files")
        ),
        output=resolve_output_folder(spark, output),
        classifier=dataset.classifier(),
        start=dataset.network("initial"),
        schedule=schedule,
        multiline_news=True,
    )


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Run the model job: train on 80% of the stored samples and predict on the holdout set."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    samples_path = f"{output}/{SAMPLES_DIR}"
    model_dir = f"{output}/{MODEL_DIR}"
    write_table(dataset.samples(), samples_path)
    return run_model_job(
        spark, samples_path, model_dir, dataset.network("initial"), schedule
    ).outcomes


def monitored_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: TrainingSchedule = MONITORED_SCHEDULE,
) -> DataFrame:
    """Run the model job on a time-based split and return shard losses and per-round test error."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    samples_path = f"{output}/{SAMPLES_DIR}"
    model_dir = f"{output}/{MODEL_DIR}"
    write_table(dataset.samples(), samples_path)

    def split_and_shard_by_date(features_df: DataFrame) -> DataFrame:
        return assign_shards_by_date(time_split(features_df), schedule.shards)

    initial_network = dataset.network("initial")
    return run_model_job(
        spark,
        samples_path,
        model_dir,
        initial_network,
        schedule,
        arrange=split_and_shard_by_date,
    ).losses


def train_regressor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Train the network on all samples, save it, and return its weights."""
    dataset = Dataset(spark, data_dir)
    network = training.train(
        checkpoint(dataset.features()), dataset.network("initial"), schedule
    )
    return explode_weights(
        save_network(spark, network, resolve_output_folder(spark, output))
    )


def fit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one training round and return each shard's loss and updated weights before averaging."""
    dataset = Dataset(spark, data_dir)
    trials = [training.Trial(dataset.network("initial"))]
    with packed(assign_shards_by_date(checkpoint(dataset.features()))) as shards:
        _, fits = training.train_round_with_fits(shards, trials, DEFAULT_SCHEDULE.steps)
    return training.fits_to_df(spark, fits)


def training_loss(
    spark: SparkSession, data_dir: str, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return each shard's loss history over a full training run, to check convergence."""
    dataset = Dataset(spark, data_dir)
    with packed(
        assign_shards_by_date(checkpoint(dataset.features()), schedule.shards)
    ) as shards:
        return training.train_with_loss_history(
            shards, dataset.network("initial"), schedule
        )


def average_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Average the shard weights for each training round of previous runs.

    Writes two tables under `output`: `averages`, and `errors` for rounds with no valid shard state.
    """
    output = resolve_output_folder(spark, output)
    states_df = Dataset(spark, data_dir).table("shard_states")
    averages_df = write_table(averaging.average_states(states_df), f"{output}/averages")
    errors_df = write_table(averaging.failed_rounds(averages_df), f"{output}/errors")
    if failed_count := errors_df.count():
        log.error(
            "%d training rounds have no usable shard state; see %s/errors",
            failed_count,
            output,
        )
    return averages_df


_STATES_SQL = """
SELECT DISTINCT ON (run_id, round_no, shard_no) *,
    coalesce(len(weights) = 5251 AND len([w FOR w IN weights IF isfinite(w)]) = 5251, false) usable
FROM shard_states"""
_USABLE_WEIGHTS_SQL = f"""
SELECT run_id, round_no, shard_no, unnest(weights)::DOUBLE AS weight, unnest(range(5251)) AS place
FROM ({_STATES_SQL}) WHERE usable"""
AVERAGE_WEIGHTS_SQL = f"""
WITH means AS (
    SELECT run_id, round_no, place, avg(weight) AS mean FROM ({_USABLE_WEIGHTS_SQL}) GROUP BY ALL
), counts AS (
    SELECT run_id, round_no, count(*) FILTER (usable) AS shards,
        count(*) FILTER (NOT usable) AS rejected
    FROM ({_STATES_SQL}) GROUP BY ALL
)
SELECT * FROM counts
LEFT JOIN (SELECT run_id, round_no, list(mean ORDER BY place) AS weights FROM means GROUP BY ALL)
USING (run_id, round_no)"""


def shard_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance of each shard's weights from the round average, to detect outliers."""
    return averaging.compute_divergence(Dataset(spark, data_dir).table("shard_states"))


SHARD_DIVERGENCE_SQL = f"""
SELECT run_id, round_no, shard_no, sqrt(sum(gap * gap)) AS distance, max(gap) AS max_gap
FROM (
    SELECT *, abs(weight - avg(weight) OVER (PARTITION BY run_id, round_no, place)) AS gap
    FROM ({_USABLE_WEIGHTS_SQL})
) GROUP BY ALL"""
