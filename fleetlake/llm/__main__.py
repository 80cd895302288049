"""Run a predefined corpus query: ``python -m fleetlake.llm QUERY TABLES TARGET``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetlake.llm import queries
from fleetlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        "python -m fleetlake.llm", description="Run a corpus query."
    )
    parser.add_argument("query", choices=sorted(queries_by_name))
    parser.add_argument("tables", help="folder of corpus tables")
    parser.add_argument("target", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.query)
    queries_by_name[args.query](spark, args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
