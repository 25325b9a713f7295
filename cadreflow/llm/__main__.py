"""Run one operator on its full input table in a corpus folder and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cadreflow.llm import queries

JOBS = (
    queries.page_main_text,
    queries.document_languages,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_leaks,
    queries.piece_round_trip,
    queries.token_record_audit,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="cadreflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        job_parser.add_argument("corpus", help="folder with the tables as NAME.parquet")
        job_parser.add_argument("result", help="new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(args.job.__name__).config(
        "spark.ui.enabled", "false"
    )
    args.job(builder.getOrCreate(), args.corpus).write.parquet(args.result)


if __name__ == "__main__":
    main()
