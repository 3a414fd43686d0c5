"""Run one of the built-in training-data jobs and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from longfolio.llm import queries
from longfolio.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.exact_dedup,
        queries.line_dedup,
        queries.jaccard_groups,
        queries.toxicity_scores,
        queries.language_predictions,
        queries.lm_scores,
        queries.license_scan,
        queries.source_mix,
        queries.packed_pieces,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = ArgumentParser(prog="python -m longfolio.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "tables", help="folder with documents, labels or embeddings as Parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
