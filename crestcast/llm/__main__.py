"""Entry point for `python -m crestcast.llm QUERY --data FOLDER` or `spark-submit`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crestcast.llm import queries
from crestcast.session import build_session
from crestcast.sources.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a built-in query, optionally save its result, and show it."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="crestcast.llm", description=queries.__doc__)
    parser.add_argument("query", choices=registry)
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the input tables"
    )
    parser.add_argument("--save", metavar="FOLDER", help="store the result as Parquet")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(options.local)
    result = registry[options.query](spark, options.data)
    (write_table(result, options.save) if options.save else result).show()


if __name__ == "__main__":
    main()
