"""Run one corpus query: ``python -m storepulse.llm QUERY --input FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from storepulse.llm import queries
from storepulse.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.sequence_layout,
    queries.quality_scores,
    queries.near_duplicate_documents,
    queries.document_languages,
    queries.near_duplicate_embeddings,
    queries.conversation_transcripts,
    queries.capture_decisions,
    queries.secret_spans,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="storepulse.llm", description="Clean and pack a text corpus."
    )
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        name = query.__name__.replace("_", "-")
        summary = query.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=query.__doc__)
        subparser.add_argument(
            "--input", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(args.query.__name__), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
