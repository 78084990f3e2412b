"""Run one text operator over a corpus folder and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.runtime.session import build_session
from tillhouse.sources.published import publish

JOBS = {
    job.__name__: job
    for job in (
        queries.archive_round_trip,
        queries.page_texts,
        queries.document_licenses,
        queries.rule_verdicts,
        queries.document_grades,
        queries.document_fingerprints,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.token_round_trip,
        queries.packed_documents,
        queries.conversation_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    job_help_lines = (f"{name:24}{inspect.getdoc(job)}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm",
        description=__doc__,
        epilog="\n".join(job_help_lines),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=list(JOBS), metavar="JOB", help="one of those below"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--to", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    publish(spark, {args.to: JOBS[args.job](spark, args.data).write.parquet})


if __name__ == "__main__":
    main()
