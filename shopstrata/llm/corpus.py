"""Read a corpus folder: documents, labels, benchmark items, embeddings and web pages in Parquet."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shopstrata.sources import files


@dataclass(frozen=True)
class Corpus:
    """Read-only access to the `<name>.parquet` tables in `folder`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents, with their language where known."""
        schema = (
            "doc_id bigint, text string, lang string, source string, n_chars bigint"
        )
        return self._read("documents", schema)

    def labels(self) -> DataFrame:
        """Read the 0/1 quality and toxicity labels, which cover a subset of the documents."""
        return self._read("labels", "doc_id bigint, quality int, toxic int")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must not appear in training data."""
        return self._read("benchmark", "item_id bigint, text string")

    def embeddings(self) -> DataFrame:
        """Read the embeddings used for vector search."""
        return self._read("embeddings", "vec_id bigint, embedding array<double>")

    def pages(self) -> DataFrame:
        """Read the raw web pages."""
        return self._read("pages", "page_id bigint, url string, html string")

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return files.read_parquet(
            self.spark, schema, f"{self.folder}/{table_name}.parquet"
        )


def in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether the CRC-32 of a row's id (cast to string) modulo `n_folds` equals `fold`.

    Rows with a null id are not in any fold.
    """
    return (crc32(col(id_column).cast("string")) % n_folds).eqNullSafe(fold)
