"""Write one of the corpus reports as Parquet: python -m tallyhouse.llm REPORT --data FOLDER --save FOLDER"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import session_builder

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(dest="report", metavar="REPORT", required=True)
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(report).splitlines()[0]
        )
        subparser.add_argument(
            "--data",
            required=True,
            metavar="PATH",
            help="the folder that holds documents.parquet",
        )
        subparser.add_argument(
            "--save", required=True, metavar="PATH", help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    REPORTS[args.report](spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
