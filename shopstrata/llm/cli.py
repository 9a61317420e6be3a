"""Run a corpus query, or write, hash and audit WARC files. Every output folder must be new."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from shopstrata.llm import fixity, queries, warc
from shopstrata.llm.corpus import Corpus
from shopstrata.session import build_session
from shopstrata.sources import files
from shopstrata.sources.scratch import clear_scratch

QUERIES = {
    query.__name__: query
    for query in (
        queries.benchmark_overlap,
        queries.document_languages,
        queries.document_likelihoods,
        queries.document_shards,
        queries.document_toxicity,
        queries.near_duplicate_groups,
        queries.nearest_vectors,
        queries.token_round_trip,
        queries.url_verdicts,
    )
}


def run_query(spark: SparkSession, call: Namespace) -> int:
    """Apply an operator to a whole corpus and store the result as Parquet."""
    files.write_parquet(QUERIES[call.name](spark, call.corpus), call.output)
    return 0


def archive_pages(spark: SparkSession, call: Namespace) -> int:
    """Write a corpus's pages as WARC files."""
    records = warc.build_resource_records(
        Corpus(spark, call.corpus).pages(), datetime.now(UTC)
    )
    warc.write_records(records, call.output)
    return 0


def hash_archive(spark: SparkSession, call: Namespace) -> int:
    """Store the Merkle trees of all WARC files in a folder."""
    fixity.write_merkle_trees(spark, call.archive, call.output)
    return 0


def audit_replica(spark: SparkSession, call: Namespace) -> int:
    """Compare the stored Merkle trees of two replicas. Exit with 1 unless all files are intact."""
    findings = fixity.audit(
        *(fixity.read_merkle_trees(spark, path) for path in (call.expected, call.found))
    )
    files.write_parquet(findings, call.output)
    saved_findings = files.read_parquet(spark, findings.schema, call.output)
    return 0 if saved_findings.filter("finding != 'intact'").isEmpty() else 1


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="python -m shopstrata.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler, inputs in (
        ("query", run_query, ["name", "corpus"]),
        ("archive", archive_pages, ["corpus"]),
        ("hash", hash_archive, ["archive"]),
        ("audit", audit_replica, ["expected", "found"]),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in (*inputs, "output"):
            subparser.add_argument(
                argument, choices=QUERIES if argument == "name" else None
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = build_session("shopstrata corpus")
    try:
        return args.handler(spark, args)
    finally:
        clear_scratch(spark)
