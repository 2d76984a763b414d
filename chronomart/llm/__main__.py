"""Command line: ``python -m chronomart.llm JOB FOLDER OUTPUT``, or the same under spark-submit."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chronomart.llm import queries
from chronomart.session import build_session, local_session
from chronomart.sources.scratch import scratch_scope

JOBS = (
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.token_counts,
    queries.repeated_passages,
    queries.license_labels,
    queries.bpe_round_trip,
    queries.secret_spans,
    queries.pseudonymised_texts,
    queries.near_vectors,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="chronomart.llm", description="Jobs on a text corpus."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.add_argument("folder", help="the source tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)

    spark = spark or (
        local_session(options.cores) if options.cores else build_session()
    )
    with scratch_scope(spark):
        options.job(spark, options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
