"""CLI for the corpus operators: run a predefined query and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from lendrank.llm import queries
from lendrank.queries.catalog import discover_queries
from lendrank.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = discover_queries(queries, ["spark", "data_dir"])
    parser = argparse.ArgumentParser(
        prog="python -m lendrank.llm",
        description="Apply one corpus operator to a whole table.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="QUERY",
        help="one of the queries below",
    )
    parser.add_argument("input", help="folder of Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
