"""Run a text job over a data folder, and show its result or write it as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cardsieve.llm.jobs import JOBS
from cardsieve.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m cardsieve.llm",
        description=__doc__,
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="data folder")
    parser.add_argument("--result", help="write the result here instead of showing it")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = JOBS[args.job](spark, args.data)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


if __name__ == "__main__":
    main()
