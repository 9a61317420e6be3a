"""Tests for the queries and the pipeline on the provided corpus and on synthetic test cases."""

import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from shopstrata.llm import queries
from shopstrata.llm.corpus import Corpus
from shopstrata.llm.expected_sql import load_statements
from shopstrata.sources.scratch import materialize
from tests.llm.samples import (
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def given(spark, exports) -> Corpus:
    return Corpus(spark, str(exports / "sf0.01"))


@pytest.mark.parametrize("name", sorted(load_statements()))
def test_exact_queries_match_reference_sql(spark, given, name):
    conn = duckdb.connect()
    for view in ("documents", "embeddings", "pages", "benchmark"):
        conn.read_parquet(f"{given.folder}/{view}.parquet").create_view(view)
    expected = conn.sql(load_statements()[name])
    actual = getattr(queries, name)(spark, given.folder)
    assert actual.columns == expected.columns
    assert Counter(map(tuple, actual.collect())) == Counter(expected.fetchall())


def test_language_accuracy_on_held_out_documents(spark, given):
    predictions_df = queries.document_languages(spark, given.folder).join(
        given.documents(), "doc_id"
    )
    rows = predictions_df.select("doc_id", "held_out", "lang", "lang_pred").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_predictions_on_held_out_documents(spark, given):
    predictions_df = queries.document_toxicity(spark, given.folder).join(
        given.labels(), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted)
        for row in predictions_df.filter("held_out").collect()
    )
    assert confusion_matrix[1, 1] >= 4 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_hmm_outperforms_baseline_on_held_out_documents(spark, given):
    rows = queries.document_likelihoods(spark, given.folder).collect()
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) >= 0.95 * len(beats_baseline)


def test_tokenization_and_sharding_preserve_every_document(spark, given):
    digests = given.documents().selectExpr("doc_id", "sha2(text, 256)").collect()
    decoded_df = queries.token_round_trip(spark, given.folder).select(
        "doc_id", "decoded_sha256"
    )
    assert sorted(decoded_df.collect()) == sorted(digests)
    sharded = queries.document_shards(spark, given.folder).collect()
    assert sorted(row.doc_id for row in sharded) == sorted(
        row.doc_id for row in digests
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The texts, the toxic word and the benchmark item are synthetic.
    texts = {n: generate_text(n, 120) for n in range(40)} | {
        40: generate_text(40, 50_000)
    }
    removed_by_stage = {
        "language_id": {100: None, 101: "", 102: "404 - 500"},
        "toxicity": {n: f"{generate_text(n, 50)} zarg, zarg!" for n in range(200, 215)},
        "near_dedup": {300: texts[1], 301: f"{texts[2]} and more"},
        "decontamination": {400: f"{generate_text(400, 100)} {generate_text(999, 20)}"},
    }
    for cases in removed_by_stage.values():
        texts |= cases
    rows = [
        (n, text, "north" if n % 9 else None, None, None) for n, text in texts.items()
    ]
    folder = write_corpus(
        tmp_path,
        documents=table(rows + rows[:1], DOCUMENTS_SCHEMA),
        labels=table(
            [(n, None, int(n >= 200)) for n in [*range(30), *range(200, 210)]],
            LABELS_SCHEMA,
        ),
        benchmark=table([(1, generate_text(999, 20)), (2, None)], ITEMS_SCHEMA),
    )

    docs = with_conflicting_columns(
        Corpus(spark, folder).documents(), "score", "kept", "id", "n_hit"
    )
    remaining_ids, columns = set(texts), docs.columns
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs, remaining_ids = (
            materialize(stage(spark, docs, folder)),
            remaining_ids - removed_by_stage[name].keys(),
        )
        assert docs.columns == columns
        assert {row.doc_id: row.text for row in docs.collect()} == {
            n: texts[n] for n in remaining_ids
        }
    tokenized = tokenize(spark, docs, folder).collect()
    assert sorted(row.doc_id for row in tokenized) == list(range(41))
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "benchmark": ITEMS_SCHEMA,
    }
    folder = write_corpus(
        tmp_path, **{name: table([], ddl) for name, ddl in schemas.items()}
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
