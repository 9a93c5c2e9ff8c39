import random

import pytest

from footfall.llm.language_id import identify_languages, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aaeeiklmnst", "bb": "aeiooukrrsßü", "cc": "aééinuvxxç"}


def generate_multilingual_text(seed: int, **word_counts: int) -> str:
    return " ".join(
        generate_text(random.Random(seed), count, ALPHABETS[language])
        for language, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_multilingual_text(seed, **{language: 200}))
        for language in ALPHABETS
        for seed in range(1000, 1020)
    ]
    return train_language_model(
        table(
            spark,
            [*rows, (None, "unlabelled"), ("dd", None)],
            "lang string, text string",
        )
    )


def predict(spark, model, texts):
    docs = add_conflicting_columns(documents(spark, enumerate(texts)), "score", "lang")
    return sorted(identify_languages(docs, model).collect(), key=lambda row: row.doc_id)


def test_identifies_language_of_unseen_monolingual_texts(spark, model):
    expected = [language for language in ALPHABETS for _ in range(30)]
    predictions = predict(
        spark,
        model,
        [
            generate_multilingual_text(seed, **{language: 12}).title()
            for seed, language in enumerate(expected)
        ],
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [row.lang_pred for row in predictions] == expected
    assert all(
        row.score > 0.99 and row.mixture == [(row.lang_pred, 1.0)]
        for row in predictions
    )


def test_estimates_language_proportions_of_mixed_texts(spark, model):
    texts = [
        generate_multilingual_text(1, aa=300, cc=700),
        generate_multilingual_text(2, aa=5000, bb=30_000, cc=15_000),
        generate_multilingual_text(3, aa=500, bb=1),
    ]
    bilingual, trilingual, near_monolingual = predict(spark, model, texts)
    assert dict(bilingual.mixture) == pytest.approx({"cc": 0.7, "aa": 0.3}, abs=0.03)
    assert dict(trilingual.mixture) == pytest.approx(
        {"bb": 0.6, "cc": 0.3, "aa": 0.1}, abs=0.03
    )
    assert (trilingual.lang_pred, trilingual.score) == (
        "bb",
        pytest.approx(trilingual.mixture[0].share),
    )
    assert near_monolingual.mixture == [("aa", 1.0)]


def test_unknown_language_and_ambiguous_texts_score_low(spark, model):
    unknown, ambiguous = predict(
        spark, model, ["совсем другой язык без общих букв", "a"]
    )
    assert (
        unknown.lang_pred in ALPHABETS
        and unknown.score == 0
        and unknown.mixture == [(None, 1.0)]
    )
    assert ambiguous.score < 0.9


def test_edge_case_texts_get_valid_deterministic_predictions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́ ́"]
    predictions = predict(spark, model, texts * 2)
    for text, row, duplicate_row in zip(texts, predictions, predictions[len(texts) :]):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1
        assert (row.lang_pred, row.score) == (
            duplicate_row.lang_pred,
            duplicate_row.score,
        )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(table(spark, [], "lang string, text string"))
    predictions = identify_languages(
        documents(spark, [(None, "some text")]), empty_model
    )
    assert collect_sorted_rows(predictions, "lang_pred", "score", "mixture") == [
        ("und", 0.0, [])
    ]
    assert predict(spark, model, []) == []
