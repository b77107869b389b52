"""Run a named corpus job: ``python -m textpulse.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from textpulse.llm import queries
from textpulse.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.toxicity_scores,
        queries.language_predictions,
        queries.language_model_scores,
        queries.exact_dedup,
        queries.minhash_near_dedup,
        queries.mix_sources,
        queries.sentencepiece_encoding,
        queries.formatted_conversations,
        queries.top_k_search,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and write its result as Parquet."""
    jobs_help = "\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        prog="textpulse.llm",
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
