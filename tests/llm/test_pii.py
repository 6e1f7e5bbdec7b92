"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestcast.llm import pii
from crestcast.llm.pii_rules import RULES
from crestcast.llm.weak_supervision import fit_label_model
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows

EXPECTED_SPANS = {
    "😀 jo.b+x@mail.example.org.": [("email", 2, 25)],
    "a@b.c_d@e.f": [("email", 0, 5), ("email", 5, 11)],
    "version 10.0.0.255 or 0001.2.3.4.5": [("ip", 8, 18), ("ip", 22, 32)],
    "256.1.1.1.1": [],
    "4111 1111-1111 1111, 4111111111111112": [("card", 0, 19)],
    "41111111111111110000": [],
    "+1 (555) 010-9999, +12 345 678": [("phone", 0, 17)],
    "+4222222222222": [("card", 1, 14), ("phone", 0, 14)],
    "x@1.2.3.4": [("email", 0, 9), ("ip", 2, 9)],
    "9" * 200_000 + ".1.1.1 @": [],
}
REDACTIONS = {
    "call me on (555) 010-4477 today": "call me on [PHONE] today",
    "write to jo [at] example [dot] org now": "write to [EMAIL] now",
    "my ssn is 219-09-9999": "my ssn is [SSN]",
    "transfer to DE89 3704 0044 0532 0130 00 soon": "transfer to [IBAN] soon",
    'token = "0f3a9c1be27d4460a8c5d91e7b"': 'token = "[SECRET]"',
    "signed by Dr. Maria Quillon": "signed by [NAME]",
    "who lives at 12 Fernhollow Street.": "who lives at [ADDRESS].",
    "client 2001:db8::8a2e:7334 left": "client [IP] left",
    "visa card 4111-1111-1111-1234": "visa card [CARD]",
    "+4222222222222 x@1.2.3.4": "[PHONE] [EMAIL]",
}
NON_PII_TEXTS = [
    "order 9807915762804491 shipped",
    "about 4000123456789011 of them",
    "commit 0f3a9c1be27d4460a8c5d91e7b0f3a9c1be27d44",
    "version 10.0.19041.1288",
    "at George Fernhollow University",
    "Public License, version 3, of 29 June 2007",
    random_text(1, 200),
]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [*EXPECTED_SPANS, *REDACTIONS, *NON_PII_TEXTS]
    return pii.train_span_classifier(documents(spark, [*enumerate(texts)]))


def test_base_spans_are_detected_regardless_of_training(spark, classifier):
    untrained = pii.train_span_classifier(documents(spark, []))
    for model in (classifier, untrained):
        rows = sorted(
            pii.find_personal_data(
                documents(spark, [*enumerate(EXPECTED_SPANS)]), model
            ).collect()
        )
        assert [[span[:3] for span in row.spans if span.base] for row in rows] == [
            *EXPECTED_SPANS.values()
        ]
    assert pii.find_personal_data(documents(spark, []), untrained).isEmpty()


def test_redacts_classifier_spans_and_preserves_non_pii_text(spark, classifier):
    rows = [*enumerate([*REDACTIONS, *NON_PII_TEXTS]), *edge_case_rows()]
    expected = [(doc_id, REDACTIONS.get(text, text)) for doc_id, text in rows]
    redacted_df = pii.redact_personal_data(documents(spark, rows), classifier)
    assert_same_rows(redacted_df, documents(spark, expected))


def test_learns_rare_vote_pattern_from_imbalanced_data(spark):
    majority_rows = [(n, f"order {9807915762800000 + n}") for n in range(3000)]
    rows = [*majority_rows, (-1, "ssn 219-09-9999")]
    docs_df = documents(spark, rows)
    model, repartitioned_model = (
        pii.train_span_classifier(df, 60) for df in (docs_df, docs_df.repartition(5))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    flagged_df = pii.find_personal_data(docs_df, model).filter(
        "exists(spans, span -> NOT span.base)"
    )
    assert [row.doc_id for row in flagged_df.collect()] == [-1]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(["a", "_", "1", "25", ".", ".1", "@", "@b.c", " ", "-", "+"])
    )
)
def test_linear_scan_matches_regex_search(fragments):
    text = "".join(fragments)
    for rule in RULES:
        expected = [match.span() for match in re.finditer(rule.pattern, text)]
        assert [span[1:] for span in rule.spans(text)] == expected


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels)
    observed_votes = votes * (rng.random(votes.shape) < 0.7)
    patterns, counts = np.unique(observed_votes, axis=0, return_counts=True)
    model = fit_label_model(np.zeros(len(counts), int), patterns, counts, 1)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert model.priors == pytest.approx([0.3], abs=0.02)


def test_labeler_is_not_penalized_when_others_abstain():
    model = fit_label_model(np.array([0]), np.array([[1, 0]]), np.array([10**9]), 1)
    assert model.reliabilities[0] == model.reliabilities[1]
