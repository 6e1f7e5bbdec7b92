"""Tests for language identification on held-out texts and against unhashed naive Bayes."""

import math
from collections import Counter

import pytest

from crestcast.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, to_sorted_rows

TRAINING_ROWS = [
    (n, random_text(n, 40, lang), lang)
    for n, lang in enumerate(["en", "en", "de"] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [*TRAINING_ROWS, *edge_case_rows(), (50, None, "fr")])
    )


def ngrams(text):
    padded = f"   {text}   "
    return [
        padded[end - n : end] for end in range(4, len(padded) + 1) for n in range(1, 5)
    ]


def test_predicts_held_out_languages_from_text_only(spark, model):
    labels = ["en", "de"] * 50
    rows = [
        (n, random_text(500 + n, 3, lang).upper() + "!! 7", "fr")
        for n, lang in enumerate(labels)
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert_same_rows(predictions_df.select("doc_id", "lang_pred"), [*enumerate(labels)])


def test_scores_are_posterior_probabilities(spark, model):
    def compute_joint_score(text, lang):
        lang_texts = [row[1] for row in TRAINING_ROWS if row[2] == lang]
        counts = Counter(
            ngram for lang_text in lang_texts for ngram in ngrams(lang_text)
        )
        vocab = {ngram for row in TRAINING_ROWS for ngram in ngrams(row[1])}
        total = counts.total() + 0.1 * 2**18
        return len(lang_texts) * math.prod(
            (counts[ngram] + 0.1) / total for ngram in ngrams(text) if ngram in vocab
        )

    texts = ["n", "g", "h", "u"]
    expected = []
    for doc_id, text in enumerate(texts):
        scores = {lang: compute_joint_score(text, lang) for lang in ("de", "en")}
        expected.append(
            (
                doc_id,
                max(scores, key=scores.get),
                max(scores.values()) / sum(scores.values()),
            )
        )
    assert_same_rows(
        identify_languages(documents(spark, [*enumerate(texts)]), model), expected
    )


def test_scores_full_text_and_marks_non_alphabetic_text_undetermined(spark, model):
    mostly_german = random_text(1, 30_000) + " " + random_text(2, 60_000, "de")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ 😀 —"),
        (None, mostly_german),
        (None, mostly_german),
    ]
    expected = [*((n, "und", 0) for n in (1, 2, 3)), (None, "de", 1), (None, "de", 1)]
    assert_same_rows(identify_languages(documents(spark, rows), model), expected)
    predictions = to_sorted_rows(
        identify_languages(documents(spark, [*edge_case_rows(), (1, "漢")]), model)
    )
    assert Counter(row[1] in ("de", "en") for row in predictions) == {False: 3, True: 7}


def test_filter_rejects_unknown_languages_despite_high_scores(spark, model, capsys):
    known_rows = [
        (1, random_text(700, 1)),
        (2, random_text(701, 200, "de")),
        (None, random_text(702, 30) + " Москва"),
    ]
    # The last text is synthetic gibberish.
    unknown_texts = [
        "это текст на другом языке " * 20,
        "これは別の言語です" * 20,
        "qzxj vvqk jjxz " * 20,
    ]
    docs_df = documents(
        spark,
        [*known_rows, known_rows[0], *enumerate([*unknown_texts, None, "12 !"], 10)],
    )
    assert (
        identify_languages(docs_df, model)
        .filter("doc_id >= 10 AND score >= 0.5")
        .count()
        == 3
    )
    filtered_df = filter_by_language_score(docs_df, model)
    filtered_df.explain()
    assert capsys.readouterr().out.count("identify(") == 1
    assert_same_rows(filtered_df, documents(spark, [*known_rows, known_rows[0]]))


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    assert_same_rows(
        identify_languages(documents(spark, [(1, "words")]), model), [(1, "und", 0)]
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_model_size_is_bounded_with_many_languages(spark):
    rows = [(n, chr(0x4E00 + n) * 5, f"l{n}") for n in range(100)]
    model = train_language_model(documents(spark, rows))
    assert model.log_probabilities.value.nbytes <= 64 << 20
    predictions_df = identify_languages(documents(spark, rows).coalesce(1), model).drop(
        "score"
    )
    assert_same_rows(predictions_df, [(n, lang) for n, _, lang in rows])
