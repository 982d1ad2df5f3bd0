"""Test language identification against known mixture proportions and held-out labels."""

import random
import zlib

import pytest

from orderloom.llm import queries
from orderloom.llm.language_id import identify_languages, train_language_model
from orderloom.session import create_local_df
from tests.helpers import read_parquet_rows
from tests.llm.corpora import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(generate_text(rng, 300, lang), lang) for lang in [*SYLLABLES] * 5]
    rows += [("unlabelled", None), (None, "xx"), ("123", "yy")]
    return train_language_model(
        create_local_df(spark, rows, "text string, lang string")
    )


def collect_language_predictions(spark, model, texts, **options):
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), model, **options
    )
    return sorted(predictions_df.collect(), key=lambda row: row.doc_id)


def test_recovers_known_mixture_proportions(spark, model):
    rng = random.Random(2)
    mixtures = [{"de": 1.0}, {"en": 0.3, "ru": 0.7}, {"ru": 0.1, "de": 0.3, "en": 0.6}]
    texts = [
        " ".join(generate_text(rng, int(900 * s), lang) for lang, s in m.items())
        for m in mixtures
    ]
    for row, mixture in zip(
        collect_language_predictions(spark, model, texts), mixtures
    ):
        assert dict(row.languages) == pytest.approx(mixture, abs=0.02)
        assert (row.lang_pred, row.score) == row.languages[0]
        assert row.lang_pred == max(mixture, key=mixture.get)


def test_penalty_prevents_short_foreign_phrase_from_adding_language(spark, model):
    rng = random.Random(3)
    texts = [f"{generate_text(rng, 400, 'en')} {generate_text(rng, 4, 'ru')}"]
    assert collect_language_predictions(spark, model, texts)[0].languages == [
        ("en", 1.0)
    ]
    assert "ru" in dict(
        collect_language_predictions(spark, model, texts, penalty=0.0)[0].languages
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ["de", "en", "ru"]
    *no_letter_rows, unseen_lang_row = collect_language_predictions(
        spark, model, [None, "", "12 + 34 😀", "́", "日本語"]
    )
    assert {(row.lang_pred, row.score) for row in no_letter_rows} == {("und", 0.0)}
    assert unseen_lang_row.lang_pred in model.languages


def test_held_out_accuracy_on_generated_corpus(spark, corpus_dir):
    labels = {row[0]: row[2] for row in read_parquet_rows(corpus_dir, "documents")}
    predictions = queries.language_id(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
