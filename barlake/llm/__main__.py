"""Run a corpus query on a directory of tables: ``python -m barlake.llm QUERY TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barlake.llm import queries
from barlake.session import build_session

_QUERIES = (
    queries.license_scan,
    queries.nearest_embeddings,
    queries.document_shards,
    queries.document_languages,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.source_mix,
    queries.benchmark_leaks,
    queries.document_quality,
    queries.personal_data,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(prog="barlake.llm", description=queries.__doc__)
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument("tables", help="folder of NAME.parquet tables")
    parser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
