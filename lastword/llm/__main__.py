"""Run a corpus query on the source tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from lastword.llm import queries
from lastword.session import build_session, tidy_scratch

QUERIES = (
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.deduplicated_lines,
    queries.duplicate_classes,
    queries.benchmark_leaks,
    queries.license_labels,
    queries.bpe_round_trip,
    queries.nearest_embeddings,
    queries.document_token_counts,
    queries.token_file_contents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lastword.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("source", help="the folder that holds the tables")
        subparser.add_argument("target", help="a new folder for the result")
        subparser.add_argument(
            "--local-cores", type=int, metavar="N", help="run on this machine"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.local_cores)
    with tidy_scratch(spark):
        args.query(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
