"""Run a corpus operator with its production settings, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tapeworks.llm import queries
from tapeworks.session import session_builder

_QUERIES = (
    queries.extract_main_text,
    queries.find_exact_copies,
    queries.join_near_duplicates,
    queries.remove_repeated_passages,
    queries.score_toxicity,
    queries.find_personal_data,
    queries.scan_secrets,
    queries.mix_to_targets,
    queries.encode_and_decode,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tapeworks.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "--data-dir",
            required=True,
            help="a folder with the tables as <name>.parquet",
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = session_builder(f"tapeworks {args.query.__name__}").getOrCreate()
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
