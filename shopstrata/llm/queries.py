"""Queries that run each operator on a full corpus, given a Spark session and a corpus directory."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
)

from shopstrata.llm import bpe
from shopstrata.llm.corpus import Corpus, in_fold
from shopstrata.llm.decontamination import find_overlaps
from shopstrata.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from shopstrata.llm.lexicon import Lexicon, learn_lexicon
from shopstrata.llm.near_duplicates import find_duplicate_groups
from shopstrata.llm.sharding import write_shards
from shopstrata.llm.shingles import SimilarityConfig
from shopstrata.llm.tasks import broadcast_if_small
from shopstrata.llm.text_likelihood import fit_text_model, score_texts
from shopstrata.llm.top_k import quantize, find_top_k_matches
from shopstrata.llm.toxicity import score_toxicity
from shopstrata.llm.url_filter import ALLOW, BLOCK, classify_urls
from shopstrata.llm.vocabulary import read_ranks
from shopstrata.sources.scratch import scratch_folder

# (held-out fold, number of folds) for each model.
LANGUAGE_HOLDOUT = (2, 4)
LIKELIHOOD_HOLDOUT = (2, 7)
TOXICITY_HOLDOUT = (0, 5)

LOADER_SHARD_BYTES = 16 * 2**20
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def fit_corpus_language_model(corpus: Corpus) -> LanguageModel:
    """Fit a language model on the corpus documents, excluding the held-out fold."""
    return fit_language_model(
        corpus.documents().filter(~in_fold(*LANGUAGE_HOLDOUT)), read_ranks()
    )


def learn_corpus_lexicon(corpus: Corpus) -> Lexicon:
    """Learn a toxicity lexicon from the corpus labels, excluding the held-out fold."""
    labels = (
        corpus.labels().filter(~in_fold(*TOXICITY_HOLDOUT)).select("doc_id", "toxic")
    )
    return learn_lexicon(
        corpus.documents().join(broadcast_if_small(labels.distinct()), "doc_id")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each vector whose id is divisible by 100."""
    embeddings = Corpus(spark, sf_dir).embeddings()
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return find_top_k_matches(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    corpus = Corpus(spark, sf_dir)
    return identify_languages(
        corpus.documents(), fit_corpus_language_model(corpus)
    ).select(
        "doc_id", in_fold(*LANGUAGE_HOLDOUT).alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as data loader shards and return a manifest of their contents."""
    documents = Corpus(spark, sf_dir).documents()
    sharded_docs = write_shards(
        documents, scratch_folder(spark, "shards"), LOADER_SHARD_BYTES
    )
    return sharded_docs.select(
        "doc_id",
        "shard",
        (length(substring_index("shard", "-", 1)) - 1).alias("depth"),
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("text_bytes"),
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 likelihood under an HMM and a word-frequency baseline."""
    documents = Corpus(spark, sf_dir).documents()
    held_out = in_fold(*LIKELIHOOD_HOLDOUT)
    model = fit_text_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and highest-weighted match."""
    corpus = Corpus(spark, sf_dir)
    return score_toxicity(corpus.documents(), learn_corpus_lexicon(corpus)).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_hits",
        "worst_word",
        "worst_term",
        "worst_edits",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["verdict", "host", "path"])
    )
    classified_pages = classify_urls(Corpus(spark, sf_dir).pages(), rules)
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    decoded = bpe.encode_and_decode(Corpus(spark, sf_dir).documents(), read_ranks())
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    corpus = Corpus(spark, sf_dir)
    return find_overlaps(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_duplicate_groups(
        Corpus(spark, sf_dir).documents(), NEAR_DUPLICATE_SIMILARITY
    )
