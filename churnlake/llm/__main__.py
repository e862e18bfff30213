"""Run a corpus query on a directory of tables and save the result."""

import argparse

from pyspark.sql import SparkSession

from churnlake.llm import queries
from churnlake.session import build_session
from churnlake.sources.files import write_parquet

QUERIES = {
    query.__name__: query
    for query in (
        queries.jaccard_classes,
        queries.shard_manifest,
        queries.deduplicated_passages,
        queries.toxicity_scores,
        queries.secret_spans,
        queries.main_texts,
        queries.top_inner_products,
        queries.chat_examples,
        queries.source_schedule,
        queries.benchmark_contamination,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="churnlake.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder that holds each table as <table>.parquet"
    )
    parser.add_argument("--target", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_parquet(QUERIES[options.name](spark, options.data), options.target)


if __name__ == "__main__":
    main()
