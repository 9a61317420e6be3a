"""Tests for WARC round trips and replica audits, using synthetic pages and simulated corruption."""

import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import col, shiftright

from shopstrata.llm.fixity import RECORD, audit, write_merkle_trees
from shopstrata.llm.warc import digest_records, build_resource_records, write_records
from shopstrata.session import temporary_defaults
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIXED_TIMESTAMP = datetime(2026, 1, 2, tzinfo=UTC)


def record(page_id: int) -> bytes:
    block = generate_text(page_id, 400).encode() + b"\xff\x00"
    header = b"WARC/1.0\r\nWARC-Target-URI: page:%d\r\nContent-Length: %d" % (
        page_id,
        len(block),
    )
    return b"%s\r\n\r\n%s\r\n\r\n" % (header, block)


RECORDS = [record(page_id) for page_id in range(60)]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
ARCHIVE_BYTES = b"".join(RECORDS)


def parse(content: bytes) -> list[tuple[dict, bytes]]:
    """Each record's fields and block, read by Content-Length as the standard says."""
    parsed = []
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        parsed.append((fields, rest[:length]))
        content = rest[length + 4 :]
    return parsed


def trees(spark, folder: Path, contents: dict[str, bytes]):
    for name, content in contents.items():
        (folder / "warc" / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / "warc" / name).write_bytes(content)
    return write_merkle_trees(spark, str(folder / "warc"), str(folder / "trees"))


def flipped(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


@pytest.fixture(scope="module")
def replicas(spark, tmp_path_factory):
    corrupted_files = {
        "in tact+%/a.warc": ARCHIVE_BYTES,
        "flipped.warc": flipped(ARCHIVE_BYTES, OFFSETS[40] + 500),
        "boundary.warc": flipped(ARCHIVE_BYTES, OFFSETS[11]),
        "dropped.warc": b"".join(RECORDS[:57] + RECORDS[58:]),
        "cut.warc": ARCHIVE_BYTES[: OFFSETS[58] + 100],
        "grown.warc": ARCHIVE_BYTES + record(60),
        "repacked.warc.gz": gzip.compress(ARCHIVE_BYTES),
        "stray.warc": ARCHIVE_BYTES,
    }
    reference_files = dict.fromkeys(
        corrupted_files.keys() - {"stray.warc"} | {"lost.warc"}, ARCHIVE_BYTES
    )
    reference_files["repacked.warc.gz"] = b"".join(map(gzip.compress, RECORDS))
    return [
        trees(spark, tmp_path_factory.mktemp("a site"), files)
        for files in (reference_files, corrupted_files)
    ]


def test_written_files_are_valid_and_contain_every_page(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", html) for n, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[5],
        (None, None, "x"),
        (20, "http://example.org/\r\nInjected: 1", "y"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "record"
    ).coalesce(2)
    write_records(
        build_resource_records(pages_df, FIXED_TIMESTAMP),
        str(tmp_path / "out"),
        records_per_file=4,
    )
    parsed = [
        entry
        for file in tmp_path.glob("out/*.warc")
        for entry in parse(file.read_bytes())
    ]
    assert Counter(block for _, block in parsed) == Counter(
        (r[2] or "").encode() for r in rows
    )
    for fields, block in parsed:
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        assert "Injected" not in fields
    assert digest_records(spark, str(tmp_path / "out")).count() == len(rows)


def test_offsets_are_exact_when_file_spans_multiple_partitions(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(ARCHIVE_BYTES)
    with temporary_defaults(spark, {"spark.sql.files.maxPartitionBytes": "9001"}):
        actual = (
            digest_records(spark, str(tmp_path))
            .select("offset", "length", "url")
            .collect()
        )
    assert sorted(actual) == [
        (OFFSETS[n], len(RECORDS[n]), f"page:{n}") for n in range(60)
    ]


def test_audit_locates_each_type_of_corruption(replicas):
    findings_df = audit(*replicas).select(
        "file", "finding", "expected_offset", "found_offset"
    )
    assert Counter(map(tuple, findings_df.collect())) == Counter(
        [
            ("in tact+%/a.warc", "intact", 0, 0),
            ("flipped.warc", "altered", OFFSETS[40], OFFSETS[40]),
            ("boundary.warc", "altered", OFFSETS[10], OFFSETS[10]),
            ("boundary.warc", "missing", OFFSETS[11], None),
            ("dropped.warc", "missing", OFFSETS[57], None),
            ("dropped.warc", "moved", OFFSETS[58], OFFSETS[57]),
            ("dropped.warc", "moved", OFFSETS[59], OFFSETS[59] - len(RECORDS[57])),
            ("cut.warc", "altered", OFFSETS[58], OFFSETS[58]),
            ("cut.warc", "missing", OFFSETS[59], None),
            ("grown.warc", "unexpected", None, OFFSETS[60]),
            ("repacked.warc.gz", "resized", 0, 0),
            ("lost.warc", "missing file", 0, None),
            ("stray.warc", "unexpected file", None, 0),
        ]
    )


def test_leaf_digest_covers_entire_record(replicas):
    leaves_df = replicas[0].filter(
        (col("level") == RECORD) & (col("file") == "lost.warc")
    )
    digests = [hashlib.sha256(content).digest() for content in RECORDS]
    assert sorted(leaves_df.select("node", "digest").collect()) == list(
        zip(OFFSETS, digests)
    )


def test_audit_skips_leaves_of_matching_subtrees(replicas):
    reference_df, corrupted_df = (
        nodes_df.filter("file = 'flipped.warc'") for nodes_df in replicas
    )
    is_unaffected_leaf = (col("level") == RECORD) & (
        shiftright("node", 16) != OFFSETS[40] >> 16
    )
    assert [
        row.url
        for row in audit(
            reference_df, corrupted_df.filter(~is_unaffected_leaf)
        ).collect()
    ] == ["page:40"]


def test_empty_collections_have_no_findings(spark, tmp_path):
    write_records(
        build_resource_records(make_df(spark, [], PAGES_SCHEMA), FIXED_TIMESTAMP),
        str(tmp_path / "warc"),
    )
    empty_df = trees(spark, tmp_path, {})
    assert audit(empty_df, empty_df).collect() == []
