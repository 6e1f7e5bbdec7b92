"""Tests for the class bigram model against per-word reference counts and probabilities."""

import functools
import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crestcast.llm import exchange
from crestcast.llm.class_ngrams import (
    DISCOUNT,
    ClassSpec,
    score_texts,
    train_class_model,
)
from crestcast.llm.words import split_on_whitespace
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_rows

GRAMMAR = [
    "the a some".split(),
    "cat dog bird fish".split(),
    "runs eats sleeps".split(),
]


def generate_sentences(count, seed=0):
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choice(words) for words in GRAMMAR * 3)) for n in range(count)
    ]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


@functools.cache
def as_dict(table):
    return dict(table.collect())


def get_token_classes(model, text):
    tokens, units, _ = model.lexicon.look_up(
        split_on_whitespace(pa.array([text], pa.string()))
    )
    return [
        *map(
            as_dict(model.more_classes).get,
            tokens.tolist(),
            model.classes[units].tolist(),
        )
    ]


@pytest.mark.parametrize(
    "broadcast_words", [1 << 19, 12, 0], ids=["broadcast", "both", "joined"]
)
def test_counts_and_scores_match_reference(spark, broadcast_words):
    training_rows = generate_sentences(200) + edge_case_rows()
    rows = [*training_rows, (900, "The unseen CAT unseen")]
    spec = ClassSpec(classes=6, sweeps=1, endings=16, broadcast_words=broadcast_words)
    model = train_class_model(documents(spark, training_rows), spec)

    token_counts = Counter(
        token for _, text in training_rows for token in tokenize(text)
    )
    bigram_counts = Counter(
        p
        for _, t in training_rows
        for p in itertools.pairwise([0, *get_token_classes(model, t)])
    )
    assert (model.tokens, model.distinct) == (token_counts.total(), len(token_counts))
    assert {pair: n for pair, n in np.ndenumerate(model.bigrams) if n} == bigram_counts
    transitions = model.transitions()
    class_counts = model.bigrams.sum(axis=0)
    assert transitions.sum(axis=1) == pytest.approx(1)

    def compute_expected_row(doc_id, text):
        freqs = [token_counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((n + 1) / (model.tokens + len(token_counts) + 1)) for n in freqs
        )
        bigrams_with_freqs = zip(
            itertools.pairwise([0, *get_token_classes(model, text)]), freqs, strict=True
        )
        score = sum(
            math.log10(
                transitions[bigram]
                * abs(n - DISCOUNT)
                / (class_counts[bigram[1]] + DISCOUNT)
            )
            for bigram, n in bigrams_with_freqs
        )
        return (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            base_score,
            score,
            10 ** (-score / len(freqs)),
        )

    assert_same_rows(
        score_texts(documents(spark, rows), model),
        [compute_expected_row(*row) for row in rows],
    )


def test_exchange_clustering_separates_parts_of_speech(spark):
    model = train_class_model(
        documents(spark, generate_sentences(300)), ClassSpec(classes=7)
    )
    class_sets = [
        set(get_token_classes(model, " ".join(words))[:-1]) for words in GRAMMAR
    ]
    assert not any(
        first & second for first, second in itertools.combinations(class_sets, 2)
    )
    rows = [(1, "some fish sleeps a cat eats"), (2, "sleeps fish some eats cat a")]
    grammatical, scrambled = sorted(
        score_texts(documents(spark, rows), model).collect()
    )
    assert grammatical.base_score == pytest.approx(scrambled.base_score)
    assert grammatical.score > grammatical.base_score > scrambled.score


@pytest.mark.parametrize("broadcast_words", [1 << 19, 12], ids=["broadcast", "joined"])
def test_frequent_words_are_clustered_by_context(spark, broadcast_words):
    nouns, verbs = ([f"{prefix}{n}ing" for n in range(2500)] for prefix in "nv")
    texts = [f"{noun} is {verb}" for noun, verb in zip(nouns, verbs, strict=True)] * 10
    spec = ClassSpec(sweeps=2, broadcast_words=broadcast_words)
    model = train_class_model(documents(spark, [*enumerate(texts)]), spec)
    noun_classes, verb_classes = (
        set(get_token_classes(model, " ".join(words))[:-1]) for words in (nouns, verbs)
    )
    assert not noun_classes & verb_classes


def test_reassign_word_picks_maximum_likelihood_class():
    rng = np.random.default_rng(0)
    tokens = rng.zipf(1.4, 3000) % 12
    assignments = np.r_[0, rng.integers(1, 4, 11)]
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def count_class_bigrams(word, class_id):
        membership = np.eye(4)[np.where(np.arange(12) == word, class_id, assignments)]
        return membership.T @ bigrams @ membership

    for word in range(1, 12):
        table, membership = (
            count_class_bigrams(word, assignments[word]),
            np.eye(4)[assignments],
        )
        context_counts = (
            bigrams[word] @ membership,
            bigrams[:, word] @ membership,
            bigrams[word, word],
        )
        best_class = max(
            range(1, 4),
            key=lambda class_id: exchange.log_likelihood(
                count_class_bigrams(word, class_id)
            ),
        )
        assert (
            exchange.reassign_word(table, assignments[word], *context_counts)
            == best_class
        )
        assert np.array_equal(table, count_class_bigrams(word, best_class))


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_class_model(documents(spark, []), ClassSpec(sweeps=1))
    assert score_texts(documents(spark, []), model).isEmpty()
    row = score_texts(documents(spark, [(1, "two words")]), model).first()
    assert row[:4] == (1, 3, 0, 0.0)
    assert -math.inf < row.score < 0
