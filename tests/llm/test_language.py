"""Tests for language identification, using naive n-gram counting as the reference."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm import language, queries
from shelfspark.llm.language import NgramHasher, fit_language_model, with_language
from shelfspark.sources.tables import create_small_df
from tests.llm.corpus import SYLLABLES, generate_text, make_texts_df

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [
        (None, "xx"),
        ("123", "yy"),
        ("", "en"),
        (generate_text(0, 60, "de"), None),
    ]
    return create_small_df(spark, rows, SCHEMA).selectExpr("*", "1 AS bucket", "2 AS n")


def test_ngrams_span_window_boundaries_but_not_documents(monkeypatch):
    monkeypatch.setattr(language, "WINDOW_CHARACTERS", 7)
    texts = ["Ab, ab-ÖL 😀 abab!", "", "a", "bab bab"]
    hasher = NgramHasher(bits=28)
    counts = [Counter() for _ in texts]
    for rows, buckets in hasher.windows(pa.array(texts)):
        for row, column in zip(rows, buckets.T, strict=True):
            counts[row].update(column[column < hasher.n_buckets])
    for text, actual in zip(texts, counts, strict=True):
        line = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text.lower()} ")
        expected = Counter(
            line[i : i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1)
        )
        assert sorted(actual.values()) == sorted(expected.values())


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, labelled):
    model = fit_language_model(labelled)
    assert model.languages == ("de", "en", "ru")
    np.testing.assert_allclose(
        np.exp(model.log_probabilities[:, :-1]).sum(axis=1), 1, rtol=1e-4
    )
    mostly_german = f"{generate_text(50, 2000)} {generate_text(51, 200_000, 'de')}"
    texts = [generate_text(52, 9, "ru").upper(), mostly_german, None, "", "12 € …"]
    df = make_texts_df(
        spark, [(None, text) for text in texts] * 2, lang_pred="old", lang="mine"
    )
    actual = (
        with_language(df, model).select("lang_pred", "lang_score", "lang").collect()
    )
    near_one = pytest.approx(1, abs=0.01)
    assert (
        actual
        == [
            ("ru", near_one, "mine"),
            ("de", near_one, "mine"),
            *[("und", 0, "mine")] * 3,
        ]
        * 2
    )
    assert with_language(df.limit(0), model).collect() == []


def test_ties_resolve_to_first_language(spark):
    df = create_small_df(spark, [("same", "b"), ("same", "a")], SCHEMA)
    result_df = with_language(df, fit_language_model(df)).select(
        "lang_pred", "lang_score"
    )
    assert result_df.collect() == [("a", 0.5)] * 2


def test_model_fit_on_empty_input_predicts_undetermined(labelled):
    actual = with_language(labelled, fit_language_model(labelled.limit(0))).collect()
    assert {(row.lang_pred, row.lang_score) for row in actual} == {("und", 0)}


def test_fit_raises_when_max_languages_is_exceeded(labelled):
    with pytest.raises(Exception, match="more than 2 languages"):
        fit_language_model(labelled, max_languages=2)


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    pdf = (
        queries.language_predictions(spark, medium_dir)
        .join(documents, "doc_id")
        .toPandas()
    )
    assert pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % key) % 3 == 1 for key in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98
    assert pdf.score.between(0, 1).all()
