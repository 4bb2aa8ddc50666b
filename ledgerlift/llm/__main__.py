"""Apply one corpus operator to the tables of a source folder and save its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerlift.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write it to Parquet. Spark is configured by `spark-submit`."""
    parser = argparse.ArgumentParser(prog="ledgerlift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("source_dir", help="folder of Parquet source tables")
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.query.__name__).getOrCreate()
    args.query(spark, args.source_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
