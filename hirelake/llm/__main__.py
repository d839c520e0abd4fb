"""Run one corpus query over a folder of tables, and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from hirelake.llm import queries
from hirelake.session import get_session

COMMANDS = {
    "url-verdicts": queries.url_verdicts,
    "archived-pages": queries.archived_pages,
    "page-texts": queries.page_texts,
    "toxicity-scores": queries.toxicity_scores,
    "exact-copies": queries.exact_copies,
    "near-copies": queries.near_copies,
    "repeated-passages": queries.repeated_passages,
    "nearest-embeddings": queries.nearest_embeddings,
    "domain-mix": queries.domain_mix,
    "packed-pieces": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m hirelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="query")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.partition("\n")[0])
        subparser.add_argument("tables", help="the folder of input tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    COMMANDS[args.command](get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
