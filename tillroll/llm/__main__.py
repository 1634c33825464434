"""Run a corpus query from the command line."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.llm.queries import QUERIES
from tillroll.session import build_session
from tillroll.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll.llm", description=__doc__)
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument(
        "--source",
        required=True,
        help="folder with documents.parquet and the tables beside it",
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )
    args = parser.parse_args(argv)

    spark = spark or build_session(f"tillroll {args.query}")
    with scratch_scope(spark):
        result = QUERIES[args.query](spark, args.source)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
