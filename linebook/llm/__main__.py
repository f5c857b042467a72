"""Run a corpus operator on a data directory: `python -m linebook.llm <command> --help`."""

import argparse
from collections.abc import Sequence

from linebook.llm import queries
from linebook.session import build_session

COMMANDS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.license_findings,
    queries.language_model_scores,
    queries.simhash_components,
    queries.passage_removals,
    queries.embedding_components,
    queries.benchmark_overlaps,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="linebook.llm", description="Score, deduplicate and pack a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        command = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.set_defaults(query=query)
        command.add_argument(
            "data_dir", help="the folder with documents.parquet and the other tables"
        )
        command.add_argument(
            "output", help="write all rows as Parquet to this new folder"
        )
    args = parser.parse_args(argv)
    spark = build_session(f"linebook {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
