"""Command-line interface. Run `python -m crestcast` or pass this file to `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crestcast.classifiers.base import Classifier
from crestcast.classifiers.pretrained import onnx_classifier
from crestcast.classifiers.trained import TrainedClassifier
from crestcast.classifiers.word_list import word_list_classifier
from crestcast.plans.forecast import forecast_from_run, run_forecast
from crestcast.queries.catalog import discover_queries
from crestcast.session import build_session
from crestcast.settings import (
    DEFAULT_SCHEDULE,
    DEFAULT_SPEC,
    SampleSpec,
    TrainingSchedule,
)
from crestcast.sources.parquet import read_table, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command, optionally save its result, and show it."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "query":
        _validate_query_options(parser, options)
    if options.command == "forecast":
        _validate_forecast_options(parser, options)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crestcast").setLevel(
        logging.DEBUG if options.verbose else logging.INFO
    )
    spark = SparkSession.getActiveSession() or build_session(
        options.local, dict(options.conf)
    )
    result = options.action(spark, options)
    if options.save:
        result = write_table(result, options.save)
    result.show(options.show)


def _run_train_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_forecast(
        spark,
        tickers=_load_tickers(spark, options),
        news_files=options.news,
        price_files=options.prices,
        output=options.output,
        classifier=_load_classifier(spark, options),
        schedule=TrainingSchedule(
            options.shards, options.rounds, options.steps, options.learning_rate
        ),
        spec=SampleSpec(options.length, options.horizon),
        multiline_news=options.multiline_news,
        store_rounds=options.store_rounds,
        resume=options.resume,
    )


def _run_forecast_command(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    if not options.news:
        return forecast_from_run(spark, options.run, options.prices)
    scoring_args = _load_tickers(spark, options), _load_classifier(spark, options)
    return forecast_from_run(
        spark, options.run, options.prices, options.news, *scoring_args
    )


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query_kwargs = {"output": options.output} if options.output else {}
    return discover_queries()[options.name](spark, options.data, **query_kwargs)


def _validate_query_options(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> None:
    query = discover_queries().get(options.name)
    if query is None:
        parser.error(
            f"there is no query {options.name!r}; the command 'list' names them"
        )
    if options.output and "output" not in inspect.signature(query).parameters:
        parser.error(
            f"{options.name} stores nothing itself; use --save to keep its result"
        )


def _validate_forecast_options(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> None:
    classifier_path = (
        options.word_list or options.onnx_model or options.trained_classifier
    )
    if options.news and not (
        classifier_path and (options.tickers or options.watchlist)
    ):
        parser.error(
            "--news needs the tickers and the classifier that 'train' was given"
        )


def _load_tickers(
    spark: SparkSession, options: argparse.Namespace
) -> Sequence[str] | DataFrame:
    return options.tickers or read_table(spark, options.watchlist)


def _load_classifier(spark: SparkSession, options: argparse.Namespace) -> Classifier:
    if options.onnx_model:
        return onnx_classifier(spark, options.onnx_model)
    if options.trained_classifier:
        return TrainedClassifier.load(options.trained_classifier)
    return word_list_classifier(read_table(spark, options.word_list))


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a Spark setting like NAME=VALUE"
        )
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    common.add_argument("--save", metavar="FOLDER", help="store the result as Parquet")
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    common.add_argument(
        "--verbose", action="store_true", help="log the losses of every shard"
    )

    parser = argparse.ArgumentParser(
        prog="crestcast", description="Forecast daily price highs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name the ready-made queries")

    train = commands.add_parser(
        "train", parents=[common], help="go from CSV files to a model"
    )
    train.set_defaults(action=_run_train_command)
    _add_train_options(train)

    forecast = commands.add_parser(
        "forecast", parents=[common], help="forecast the next highs"
    )
    forecast.set_defaults(action=_run_forecast_command)
    forecast.add_argument(
        "--run", required=True, metavar="FOLDER", help="the output of 'train'"
    )
    forecast.add_argument(
        "--prices", required=True, nargs="+", metavar="PATH", help="price files"
    )
    forecast.add_argument(
        "--news", nargs="+", metavar="PATH", help="headline files since the run"
    )
    _add_scoring_options(forecast, required=False)

    query = commands.add_parser(
        "query", parents=[common], help="run a ready-made query"
    )
    query.set_defaults(action=_run_query_command)
    query.add_argument("name")
    query.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the input tables"
    )
    query.add_argument(
        "--output", metavar="FOLDER", help="receives what the query stores"
    )
    return parser


def _add_train_options(train: argparse.ArgumentParser) -> None:
    train.add_argument(
        "--news", required=True, nargs="+", metavar="PATH", help="headline files"
    )
    train.add_argument(
        "--prices", required=True, nargs="+", metavar="PATH", help="price files"
    )
    train.add_argument(
        "--output", required=True, metavar="FOLDER", help="receives the results"
    )
    train.add_argument(
        "--resume", action="store_true", help="finish a run that stopped midway"
    )
    train.add_argument(
        "--store-rounds", action="store_true", help="let --resume continue training"
    )
    train.add_argument(
        "--multiline-news", action="store_true", help="fields may hold line breaks"
    )
    _add_scoring_options(train, required=True)
    for defaults, names in [
        (DEFAULT_SPEC, ["length", "horizon"]),
        (DEFAULT_SCHEDULE, ["shards", "rounds", "steps", "learning_rate"]),
    ]:
        for name in names:
            flag = "--" + name.replace("_", "-")
            default = getattr(defaults, name)
            train.add_argument(
                flag, type=type(default), default=default, help=f"default {default}"
            )


def _add_scoring_options(parser: argparse.ArgumentParser, required: bool) -> None:
    tickers = parser.add_mutually_exclusive_group(required=required)
    tickers.add_argument(
        "--tickers", nargs="+", metavar="TICKER", help="whose news is wanted"
    )
    tickers.add_argument(
        "--watchlist", metavar="PATH", help="a Parquet table of those tickers"
    )

    classifier = parser.add_mutually_exclusive_group(required=required)
    classifier.add_argument(
        "--word-list", metavar="PATH", help="a Parquet table of term, weight"
    )
    classifier.add_argument(
        "--onnx-model", metavar="FOLDER", help="an exported language model"
    )
    classifier.add_argument(
        "--trained-classifier", metavar="FOLDER", help="one learned here"
    )


if __name__ == "__main__":
    main()
