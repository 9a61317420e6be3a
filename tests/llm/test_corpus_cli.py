"""End-to-end tests for the corpus CLI commands."""

from shopstrata.llm import cli


def run(spark, *argv: object) -> int:
    args = cli.build_parser().parse_args([*map(str, argv)])
    return args.handler(spark, args)


def test_query_writes_one_row_per_document(spark, exports, tmp_path):
    corpus_dir = exports / "sf0.001"
    assert run(spark, "query", "benchmark_overlap", corpus_dir, tmp_path / "out") == 0
    docs = spark.read.parquet(str(corpus_dir / "documents.parquet"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs.count()


def test_audit_exit_code_reports_in_place_archive_corruption(spark, exports, tmp_path):
    archive, before, after = (
        tmp_path / name for name in ("archive", "before", "after")
    )
    run(spark, "archive", exports / "sf0.001", archive)
    run(spark, "hash", archive, before)
    assert run(spark, "audit", before, before, tmp_path / "sound") == 0

    # Simulate corruption by changing one byte.
    (warc_file,) = archive.glob("*.warc")
    warc_file.write_bytes(warc_file.read_bytes().replace(b"<body>", b"<bodx>", 1))
    run(spark, "hash", archive, after)
    assert run(spark, "audit", before, after, tmp_path / "rotten") == 1
    findings = spark.read.parquet(str(tmp_path / "rotten")).collect()
    assert [row.finding for row in findings] == ["altered"]
