"""Write pages as WARC files (ISO 28500), and read records and their offsets from any WARC file.

Both use Spark's text data source, so any Hadoop-compatible file system works, a large file is
split across many tasks, and no task holds more than one record at a time.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring,
    substring_index,
    unhex,
    url_decode,
    when,
)

from shopstrata.sources import files
from shopstrata.sources.scratch import materialize

RECORDS_PER_FILE = 50_000

# A record begins with its version line. Splitting there rather than by Content-Length lets the reader
# resynchronize at the next record after any corruption.
_VERSION_PREFIX = "WARC/1."
_RECORD_DELIMITER = f"\n{_VERSION_PREFIX}"
_HEADER_BYTES = 2**14


def build_resource_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Add a `record` column with each page's full WARC record, built from page_id, url and html.

    A null html becomes an empty block, and a null url becomes `about:blank`; line breaks in a url
    are percent-encoded. The record id is derived from the content, so identical rows produce
    identical records. An existing `record` column is replaced.
    """
    block = coalesce(col("html"), lit(""))
    url = coalesce(col("url"), lit("about:blank"))
    block_digest = sha2(block, 256)
    record_hash = md5(concat_ws(" ", col("page_id").cast("string"), url, block_digest))
    uuid = regexp_replace(record_hash, "(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": concat(lit("<urn:uuid:"), uuid, lit(">")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": regexp_replace(
            regexp_replace(url, "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Block-Digest": concat(lit("sha256:"), block_digest),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(block).cast("string"),
    }
    header = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    blank = lit("")
    record = concat_ws(
        "\r\n", lit(f"{_VERSION_PREFIX}1"), *header, blank, block, blank, blank
    )
    return pages.withColumn("record", record)


def write_records(
    records: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write the `record` column to a new directory, as files named `<task>-<number>.warc`.

    There is no shuffle, so the output is deterministic. Empty input produces one empty file.
    """
    # Strip each record's trailing line feed, because the text writer appends one to every row.
    content = col("record").cast("binary")
    lines = substr(content, lit(1), octet_length(content) - 1).cast("string")
    records.select(lines).write.option("maxRecordsPerFile", records_per_file).text(
        output_dir
    )
    spark = records.sparkSession
    for name in files.children(spark, output_dir):
        if name.startswith("part-"):
            _, task_id, *_, file_counter = name.removesuffix(".txt").split("-")
            files.rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{task_id}-{file_counter[1:]}.warc",
            )


def digest_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the relative `file`, `offset`, `length`, SHA-256 `digest` and `url` of each record.

    `input_dir` is read recursively. Records cover every byte of their file and include its
    `file_size`. Bytes before the first version line count as a record, as does a WARC record
    embedded in another's block. For a compressed file, offsets and lengths refer to the
    decompressed data, and anything after a corrupt part of the stream is skipped. An empty file
    has no records.
    """
    root = files.qualify_path(spark, input_dir)
    fragments = spark.read.options(
        ignoreCorruptFiles=True, pathGlobFilter="*.{warc,warc.gz}"
    ).text(files.glob_escape(root), lineSep=_RECORD_DELIMITER, recursiveFileLookup=True)
    fragment = col("value")
    head = substring(fragment.cast("binary"), 1, _HEADER_BYTES).cast("string")
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    # Splitting strips a record's version prefix and last byte, except at the start and end of a file.
    prefix = when(fragment.startswith(_VERSION_PREFIX), "").otherwise(_VERSION_PREFIX)
    suffix = when(fragment.endswith("\n"), "").otherwise("\n")
    record_metadata = materialize(
        fragments.select(
            substr(path, lit(len(root.rstrip("/")) + 2)).alias("file"),
            col("_metadata.file_size"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            (octet_length(fragment).cast("bigint") + len(_RECORD_DELIMITER)).alias(
                "span"
            ),
            unhex(sha2(concat(prefix, fragment, suffix), 256)).alias("digest"),
            _extract_header_field(
                substring_index(head, "\r\n\r\n", 1), "WARC-Target-URI"
            ).alias("url"),
        )
    )
    return _add_offsets(record_metadata).select(
        "file", "file_size", "offset", "length", "digest", "url"
    )


def _add_offsets(records: DataFrame) -> DataFrame:
    """Add `offset` and `length` from a running sum within each file split, plus preceding splits."""
    file_window = Window.partitionBy("file")
    splits = records.groupBy("file", "split").agg(F.sum("span").alias("bytes"))
    splits = splits.select(
        "file",
        "split",
        (F.sum("bytes").over(file_window.orderBy("split")) - col("bytes")).alias(
            "earlier"
        ),
        (F.sum("bytes").over(file_window) - len(_RECORD_DELIMITER)).alias("file_end"),
    )
    split_window = Window.partitionBy("file", "split").orderBy("place")
    next_offset = (
        col("earlier") + F.sum("span").over(split_window) - len(_VERSION_PREFIX)
    )
    offset = greatest(next_offset - col("span"), lit(0))
    length = least(next_offset, col("file_end")) - offset
    return records.join(splits, ["file", "split"]).withColumns(
        {"offset": offset, "length": length}
    )


def _extract_header_field(header: Column, name: str) -> Column:
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))
