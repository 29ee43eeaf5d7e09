"""Run a ready-made corpus query over a data folder and write its result as a table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyrec.llm import queries
from tallyrec.session import build_session
from tallyrec.sources.sinks import write_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.repeated_passages,
        queries.repeated_lines,
        queries.near_duplicate_groups,
        queries.token_counts,
        queries.packed_pieces,
        queries.nearest_neighbours,
        queries.source_mixture,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query using ``spark``, or a session with the recommended settings if none is given."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyrec.llm",
        description=__doc__,
        epilog="queries:\n"
        + "\n".join(f"  {name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    write_table(
        QUERIES[args.name](spark or build_session(), args.data_dir),
        args.output,
        args.name,
    )


if __name__ == "__main__":
    main()
