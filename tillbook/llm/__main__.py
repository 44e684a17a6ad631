"""CLI that runs a corpus query on a data directory and writes the result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from tillbook.llm import queries
from tillbook.session import build_session
from tillbook.sources.scratch import scratch_scope

_QUERIES = {
    query.__name__: query
    for query in (
        queries.main_texts,
        queries.quality_scores,
        queries.languages,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.near_duplicates,
        queries.embedding_duplicates,
        queries.contamination,
        queries.token_counts,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query. Fails if the output directory already exists."""
    summaries = "\n".join(
        f"{name:24}{query.__doc__}" for name, query in _QUERIES.items()
    )
    parser = ArgumentParser(
        prog="tillbook.llm",
        epilog=summaries,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=_QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("source", help="the data folder")
    parser.add_argument("out", help="the Parquet folder to create")
    args = parser.parse_args(argv)
    with scratch_scope():
        _QUERIES[args.name](build_session(), args.source).write.parquet(args.out)


if __name__ == "__main__":
    main()
