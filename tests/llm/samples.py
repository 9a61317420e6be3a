"""Small test inputs for the corpus operators. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": ["sk", "or", "vik", "ald", "tro", "nd", "hei", "m", "fj", "ø"],
    "south": ["la", "mi", "ño", "ra", "ci", "ón", "be", "lla", "to", "que"],
    "east": ["жи", "ко", "ва", "ст", "ны", "ро", "ле", "ми", "да", "чь"],
}


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate synthetic text. Texts from different seeds share almost no word trigrams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


# Covers null, empty, blank, non-alphabetic, non-ASCII and duplicate texts, a long word and a long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "12345 !!! ---",
    "Ünï\u00a0CÖDÉ \U0001f600 日本語\x00end İ",
    "Twice the SAME text",
    "Twice the SAME text",
    "ab" * 1500,
    generate_text(0, 60_000),
]


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a DataFrame via Arrow so that reading it does not require a Python worker."""
    return spark.createDataFrame(table(rows, schema))


def table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its doc_id."""
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one that needs quoting."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "odd.name")))


def collect_sorted(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect `columns` sorted by `key`, as tuples or as scalars for a single column."""
    sorted_rows = sorted(df.select(key, *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def write_corpus(output_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
