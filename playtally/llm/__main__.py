"""Run a corpus query on a directory of tables and write its result to a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playtally.catalog import find_queries, parse_arguments
from playtally.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries = find_queries("llm")
    parser = argparse.ArgumentParser(
        prog="python -m playtally.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("output", help="path of the table to write")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    try:
        query_kwargs = parse_arguments(queries[args.query], args.set)
    except ValueError as error:
        parser.error(str(error))
    result_df = queries[args.query](
        spark or build_session(), args.data_dir, **query_kwargs
    )
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
