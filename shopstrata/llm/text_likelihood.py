"""Score texts with a hidden Markov model (HMM) trained on the corpus and a unigram baseline.

A text is tokenized into words, with A-Z lowercased, plus one end token. A state emits a word in two
steps: first a symbol, which is the word itself if it is common and its suffix class otherwise, and
then the word within that symbol, weighted by its add-one smoothed count. Every word in the corpus
therefore has its own probability, while the broadcast matrices stay a fixed size.

Word counts stay in a DataFrame. The most frequent words are broadcast, which removes the hot keys
from the join that looks up the rest. That join salts words frequent only in the scored texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
)

from shopstrata.llm import ragged
from shopstrata.llm.groups import look_up
from shopstrata.llm.hidden_markov import HiddenMarkovModel
from shopstrata.llm.tasks import (
    add_columns,
    map_batches,
    map_partitions,
    share,
    text_bytes,
)
from shopstrata.llm.words import WHITESPACE_TRANSLATION, WordBatch, split_words
from shopstrata.sources.scratch import materialize, staged

# Symbol IDs are ordered as suffix classes, then the end token, then the common words.
NUM_SUFFIX_CLASSES = 4093
END_SYMBOL = NUM_SUFFIX_CLASSES
_TOKEN_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class TextModelConfig:
    """Model size and training settings.

    At most `own_symbols` words get a dedicated symbol, and at most `shared_words` word counts are
    broadcast. Training uses every token but restarts the Markov chain every `stretch` tokens, which
    bounds task memory regardless of text length. Scoring never restarts the chain.
    """

    states: int = 8
    iterations: int = 5
    own_symbols: int = 12_000
    shared_words: int = 250_000
    stretch: int = 256
    seed: int = 0


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent training words, sorted by descending count."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words that are not frequent."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        symbols = np.where(
            ranks < self.own_symbols,
            END_SYMBOL + 1 + ranks,
            _compute_suffix_classes(words),
        )
        return symbols, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class TextModel:
    """A trained model. `masses` holds the sum of add-one smoothed token counts per symbol."""

    word_counts: DataFrame
    frequent: FrequentWords
    masses: np.ndarray
    chain: HiddenMarkovModel
    texts: int
    tokens: int
    distinct_tokens: int


def fit_text_model(
    train_df: DataFrame,
    config: TextModelConfig = TextModelConfig(),
    text_column: str = "text",
) -> TextModel:
    """Count the words in the training texts, then fit the HMM on all tokens with Baum-Welch.

    Null texts are treated as empty, and duplicates are counted each time they occur. Empty input
    produces a model in which all symbols are equally likely.
    """
    texts_df = train_df.select(text_bytes(text_column))
    word_counts_df = materialize(_count_words(texts_df))
    text_count = train_df.count()
    frequent_words = _select_frequent_words(word_counts_df, config)
    frequent_bc = share(train_df.sparkSession, frequent_words)

    token_counts, type_counts = _count_tokens_and_types_per_symbol(
        word_counts_df, frequent_bc, END_SYMBOL + 1 + frequent_words.own_symbols
    )
    token_counts[END_SYMBOL], type_counts[END_SYMBOL] = text_count, text_count > 0
    masses = token_counts + type_counts
    # Reserve one pseudocount per suffix class for out-of-vocabulary words.
    masses[:END_SYMBOL] += 1
    masses[END_SYMBOL] = text_count + 1

    hmm = HiddenMarkovModel.random(masses, config.states, config.seed)
    with staged(
        _encode_symbol_sequences(texts_df, frequent_bc, np.min_scalar_type(len(masses)))
    ) as sequences_df:
        for _ in range(config.iterations):
            hmm = HiddenMarkovModel.from_counts(
                _compute_expected_counts(sequences_df, hmm, config)
            )
    frequent_bc.destroy()
    totals = text_count, int(token_counts.sum()), int(type_counts.sum())
    return TextModel(word_counts_df, frequent_words, masses, hmm, *totals)


def score_texts(
    docs: DataFrame,
    model: TextModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ID, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the text's log10 probability under the HMM, `base_score` its log10 probability under
    an add-one smoothed unigram model, and `n_known` the number of its tokens seen in training. A
    null or empty text has only the end token. IDs may be null or duplicated, and other columns are
    ignored.
    """
    model_bc = share(docs.sparkSession, (model.frequent, model.masses, model.chain))
    partial_df = add_columns(
        docs.select(col(id_column).alias("id"), text_bytes(text_column).alias("text")),
        "words bigint, chain_score double, frequent_weight double, rare_words array<binary>",
        lambda texts: _compute_partial_scores(
            split_words(texts, WHITESPACE_TRANSLATION), *model_bc.value
        ),
        col("text"),
    )
    # IDs may not be unique, so add a surrogate key and materialize it to keep it stable.
    partial_df = materialize(
        partial_df.drop("text").withColumn("row", monotonically_increasing_id())
    )

    scored_df = _add_rare_word_counts(partial_df, model.word_counts)
    num_tokens = col("words") + 1
    log_weight = (
        col("frequent_weight") + col("rare_weight") + float(np.log10(model.texts + 1))
    )
    base_score = log_weight - num_tokens * float(
        np.log10(model.tokens + model.distinct_tokens + 1)
    )
    return scored_df.select(
        col("id").alias(id_column),
        num_tokens.alias("n_tokens"),
        (col("words") - col("unknown") + int(model.texts > 0)).alias("n_known"),
        base_score.alias("base_score"),
        (col("chain_score") + log_weight).alias("score"),
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_batch(batch: pa.Array) -> list[pa.Array]:
        return (
            split_words(batch, WHITESPACE_TRANSLATION).values.value_counts().flatten()
        )

    batch_counts_df = map_batches(texts_df, "word binary, uses bigint", count_batch)
    return batch_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))


def _select_frequent_words(
    word_counts_df: DataFrame, config: TextModelConfig
) -> FrequentWords:
    """Select words above the lowest count cutoff (at least 1) that keeps at most `shared_words`."""
    histogram_df = word_counts_df.groupBy("uses").count().orderBy(desc("uses"))
    frequencies, words = histogram_df.limit(config.shared_words + 1).toArrow().columns
    cutoff = frequencies.to_numpy()[np.cumsum(words) > config.shared_words].max(
        initial=1
    )
    frequent_table = word_counts_df.filter(col("uses") > int(cutoff)).toArrow()
    words, counts = frequent_table.sort_by(
        [("uses", "descending"), ("word", "ascending")]
    ).columns
    num_word_symbols = min(config.own_symbols, len(words))
    words = words.cast(pa.large_binary()).combine_chunks()
    return FrequentWords(words, counts.to_numpy(), num_word_symbols)


def _count_tokens_and_types_per_symbol(
    word_counts_df: DataFrame, frequent_bc: Broadcast, symbol_count: int
) -> np.ndarray:
    symbols_df = add_columns(
        word_counts_df,
        "symbol int",
        lambda words: frequent_bc.value.look_up(words)[:1],
        col("word"),
    )
    symbols, *sums = (
        symbols_df.groupBy("symbol").agg(F.sum("uses"), count("*")).toArrow().columns
    )
    totals = np.zeros((2, symbol_count), np.int64)
    totals[:, symbols.to_numpy()] = [column.to_numpy() for column in sums]
    return totals


def _encode_symbol_sequences(
    texts_df: DataFrame, frequent_bc: Broadcast, symbol_dtype: np.dtype
) -> DataFrame:
    """Encode texts as packed symbols to avoid tokenization and word lookups on every iteration."""

    def encode_batch(batch: pa.Array) -> list[pa.Array]:
        words = split_words(batch, WHITESPACE_TRANSLATION)
        symbols, offsets = _append_end_symbols(
            frequent_bc.value.look_up(words.values)[0], words.bounds
        )
        return [ragged.to_binary(symbols.astype(symbol_dtype), offsets)]

    return map_batches(texts_df, "symbols binary", encode_batch)


def _compute_expected_counts(
    sequences_df: DataFrame, hmm: HiddenMarkovModel, config: TextModelConfig
) -> np.ndarray:
    """Run the E-step: accumulate expected counts per partition, then sum them by matrix row."""
    hmm_bc = share(sequences_df.sparkSession, hmm)
    max_sequence_length = config.stretch
    shape = (1 + config.states + len(hmm.emissions), config.states)
    symbol_dtype = np.min_scalar_type(len(hmm.emissions))

    def run_e_step(batches: Iterator[list[pa.Array]]) -> Iterator[list[np.ndarray]]:
        counts = np.zeros(shape)
        for (packed,) in batches:
            data, byte_offsets = ragged.from_binary(packed)
            symbols = data.view(symbol_dtype)
            positions = ragged.concat_ranges(
                0, np.diff(byte_offsets) // symbol_dtype.itemsize
            )
            splits = np.append(
                np.flatnonzero(positions % max_sequence_length == 0), len(symbols)
            )
            for chunk in ragged.slices(splits, _TOKEN_BATCH_SIZE):
                offsets = splits[chunk.start : chunk.stop + 1]
                start, end = offsets[0], offsets[-1]
                counts += hmm_bc.value.expected_counts(
                    symbols[start:end], offsets - start
                )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield [nonzero_rows, *counts[nonzero_rows].T]

    state_columns = [f"state_{state}" for state in range(config.states)]
    schema = ", ".join(["row int", *(f"{column} double" for column in state_columns)])
    rows, *sums = (
        map_partitions(sequences_df, schema, run_e_step)
        .groupBy("row")
        .sum(*state_columns)
        .toArrow()
    )
    hmm_bc.destroy()
    counts = np.zeros(shape)
    counts[rows.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return counts


def _compute_partial_scores(
    words: WordBatch,
    frequent_words: FrequentWords,
    masses: np.ndarray,
    hmm: HiddenMarkovModel,
) -> list:
    """Compute each text's score terms, except log10(count + 1) for rare words and the end token."""
    symbols, counts = frequent_words.look_up(words.values)
    symbols, offsets = _append_end_symbols(symbols, words.bounds)
    sequence_scores = hmm.log_likelihoods(symbols, offsets) / np.log(10)
    rare_indices = np.flatnonzero(counts == 0)
    return [
        words.counts,
        sequence_scores - ragged.segment_sums(np.log10(masses)[symbols], offsets),
        ragged.segment_sums(np.log10(counts + 1), words.bounds),
        ragged.to_lists(
            words.values.take(rare_indices), np.searchsorted(rare_indices, words.bounds)
        ),
    ]


def _add_rare_word_counts(df: DataFrame, word_counts_df: DataFrame) -> DataFrame:
    """Add each row's sum of log10(count + 1) over rare words and its out-of-vocabulary count."""
    rare_stats_df = (
        look_up(
            df.select("row", explode("rare_words").alias("word")),
            word_counts_df,
            "word",
        )
        .groupBy("row")
        .agg(
            F.sum(log10(col("uses") + 1)).alias("rare_weight"),
            count_if(col("uses").isNull()).alias("unknown"),
        )
    )
    return df.join(rare_stats_df, "row", "left").fillna(0, ["rare_weight", "unknown"])


def _append_end_symbols(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols, offsets[1:], END_SYMBOL), offsets + np.arange(
        len(offsets)
    )


def _compute_suffix_classes(words: pa.Array) -> np.ndarray:
    """Hash the last three bytes of each non-empty word to a suffix class."""
    data, offsets = ragged.from_binary(words)
    suffixes = np.zeros(len(words), np.int32)
    for lookback in (3, 2, 1):
        suffixes = (
            suffixes << 8 | data[np.maximum(offsets[1:] - lookback, offsets[:-1])]
        )
    return suffixes % NUM_SUFFIX_CLASSES
