"""Five-stage pipeline that converts raw corpus documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which it
uses to fit its model or load the benchmark. The four filter stages return rows unmodified and
preserve all input columns, regardless of their names and values. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shopstrata.llm import bpe
from shopstrata.llm.corpus import Corpus
from shopstrata.llm.decontamination import decontaminate
from shopstrata.llm.language_id import filter_by_language
from shopstrata.llm.near_duplicates import drop_near_duplicates
from shopstrata.llm.queries import fit_corpus_language_model, learn_corpus_lexicon
from shopstrata.llm.shingles import SimilarityConfig
from shopstrata.llm.toxicity import drop_toxic
from shopstrata.llm.vocabulary import read_ranks
from shopstrata.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or no language with probability above 0.5."""
    return filter_by_language(docs, fit_corpus_language_model(Corpus(spark, sf_dir)))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are kept."""
    return drop_toxic(docs, learn_corpus_lexicon(Corpus(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id of each group of near or exact copies, and a repeated row once.

    Null and blank texts are nobody's copies, and rows without a doc_id all stay.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return decontaminate(docs, Corpus(spark, sf_dir).benchmark())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning doc_id, token_ids, n_tokens and a round-trip check.

    Null text is encoded as an empty string. All other columns are dropped.
    """
    return bpe.encode_verified(docs, read_ranks()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing the output of each stage."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
