"""Detect and redact personally identifiable information (PII) using weak supervision.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are always
reported: these are the base spans. Looser patterns generate further candidates. Regex, gazetteer
and context labelers vote on every candidate in the corpus, expectation-maximisation estimates
labeler reliabilities and probabilistic labels from the vote counts, and a span classifier trained
on those labels makes the final decision. Neither pass over the corpus shuffles any text.
"""

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crestcast.llm import pii_rules
from crestcast.llm.batches import Batches, rebatch_by_text_size, text_slices
from crestcast.llm.corpus import stored, text_column_updates, text_or_empty
from crestcast.llm.pii_rules import KINDS, LABELERS, Span
from crestcast.llm.weak_supervision import LabelModel, fit_classifier, fit_label_model

MAX_EXAMPLES = 50_000

_NUM_FEATURES = 1 << 16
# RE2 recompiles its pattern on every call, so use large chunks to amortize the cost.
_CHUNK_BYTES = 1 << 22
_SPANS_DDL = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)
_VOTES_SCHEMA = pa.schema(
    {"kind": pa.int32(), "votes": pa.binary(), "features": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class SpanClassifier:
    """Linear classifier over hashed span features, with the label model used to train it."""

    weights: np.ndarray
    labels: LabelModel

    def spans(self, text: Column) -> Column:
        """Return a text's PII spans (`kind`, `start`, `end`, `base`), sorted by kind, then start.

        Offsets are in code points. Null or empty text has no spans. Base spans of different kinds
        may overlap, but spans added by the classifier never overlap another span. When two of
        those conflict, the earlier one is kept, with ties going to the longer.
        """

        @F.arrow_udf(_SPANS_DDL)
        def find_spans(texts: pa.Array) -> pa.Array:
            spans_by_row = [[] for _ in range(len(texts))]
            for chunk in text_slices(texts, _CHUNK_BYTES):
                for row, (doc_text, candidates) in _find_candidate_spans(
                    texts[chunk]
                ).items():
                    spans_by_row[chunk.start + row] = self._accepted(
                        doc_text, candidates
                    )
            return pa.array(spans_by_row, _SPANS_ARROW_TYPE)

        return find_spans(text)

    def redacted(self, text: Column) -> Column:
        """Replace each span with its kind, e.g. `[EMAIL]`. Return null if there are no spans."""

        @F.arrow_udf("string")
        def redact(texts: pa.Array) -> pa.Array:
            redacted_texts = [None] * len(texts)
            for chunk in text_slices(texts, _CHUNK_BYTES):
                for row, (doc_text, candidates) in _find_candidate_spans(
                    texts[chunk]
                ).items():
                    if spans := self._accepted(doc_text, candidates):
                        redacted_texts[chunk.start + row] = _redact_spans(
                            doc_text, spans
                        )
            return pa.array(redacted_texts, pa.string())

        return redact(text)

    def _accepted(self, text: str, candidates: dict[Span, bool]) -> list[tuple]:
        accepted, covered = [], bytearray(len(text))
        for span in sorted(
            candidates, key=lambda s: (not candidates[s], s.start, -s.end)
        ):
            no_overlap = 1 not in covered[span.start : span.end]
            if candidates[span] or (
                no_overlap
                and self.weights[_extract_votes_and_features(text, span)[1]].sum() > 0
            ):
                accepted.append((*span, candidates[span]))
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
        return sorted(accepted, key=lambda span: (KINDS.index(span[0]), span[1]))


def train_span_classifier(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanClassifier:
    """Train a classifier on the candidate spans in the full `text` of every row.

    Null text is treated as empty, and duplicates count each time they occur. Labeler reliabilities
    are estimated from all votes in the corpus. The classifier is fitted on at most `max_examples`
    distinct candidates, stratified evenly by vote pattern. Each kind has at most 3 ** labelers
    vote patterns.
    """

    def apply_labelers(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            candidates = _find_candidate_spans(chunk["text"]).values()
            rows = [
                (KINDS.index(s.kind), *_extract_votes_and_features(text, s))
                for text, spans in candidates
                for s in spans
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_VOTES_SCHEMA))
            )

    votes = docs.select(text_or_empty()).mapInArrow(
        apply_labelers, from_arrow_schema(_VOTES_SCHEMA)
    )
    vote_counts = stored(votes.groupBy(*votes.columns).count(), "votes")
    by_pattern = vote_counts.groupBy("kind", "votes")
    patterns = by_pattern.agg(
        F.sum("count").alias("cases"), F.count("*").alias("examples")
    )
    patterns = patterns.toArrow().sort_by(
        [("kind", "ascending"), ("votes", "ascending")]
    )
    label_model = fit_label_model(
        *_decode_votes(patterns), patterns["cases"].to_numpy(), len(KINDS)
    )

    quota = max(1, max_examples // max(1, len(patterns)))
    sample_key = F.xxhash64("features")
    patterns_df = F.broadcast(docs.sparkSession.createDataFrame(patterns))
    joined = vote_counts.join(patterns_df, ["kind", "votes"])
    sample = (
        joined.where(F.pmod(sample_key, "examples") < quota)
        .orderBy(sample_key)
        .limit(max_examples)
        .toArrow()
    )
    features = sample["features"].combine_chunks()
    sparse_indices = (
        pc.list_parent_indices(features).to_numpy(),
        features.flatten().to_numpy(),
    )
    weights = fit_classifier(
        *sparse_indices, label_model.posteriors(*_decode_votes(sample)), _NUM_FEATURES
    )
    return SpanClassifier(weights, label_model)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return `doc_id` and `spans` for every input row, including null and duplicate ids."""
    return docs.select("doc_id", classifier.spans(text_or_empty()).alias("spans"))


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in `text` with its kind, keeping all rows and columns.

    If an `n_chars` column exists, it is updated for redacted rows. Null text stays null.
    """
    return docs.withColumns(
        text_column_updates(docs, classifier.redacted(F.col("text").cast("string")))
    )


def _find_candidate_spans(texts: pa.Array) -> dict[int, tuple[str, dict[Span, bool]]]:
    """Return `{row: (text, {span: is_base})}` for the texts that contain candidate spans.

    RE2 prefilters the texts for each rule, so Python only scans those that match.
    """
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, pii_rules.PREFILTER_PATTERN).fill_null(False)
    )
    prefiltered = texts.take(rows)
    decoded = prefiltered.to_pylist()
    candidates = defaultdict(dict)
    for rule in pii_rules.RULES:
        for i in np.flatnonzero(pc.match_substring_regex(prefiltered, rule.pattern)):
            for span in rule.spans(decoded[i]):
                match = decoded[i][span.start : span.end]
                if pii_rules.is_plausible(span.kind, match):
                    is_base = (
                        rule.certain
                        and pii_rules.passes_validation(span.kind, match) is not False
                    )
                    candidates[i].setdefault(span, is_base)
    return {rows[i]: (decoded[i], spans) for i, spans in candidates.items()}


def _extract_votes_and_features(text: str, span: Span) -> tuple[bytes, list[int]]:
    """Return a span's votes as signed bytes, and its hashed vote, shape and context features."""
    candidate = pii_rules.build_candidate(text, span)
    votes = [labeler(candidate) for labeler in LABELERS]
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", candidate.text))
    features = [
        *(f"{LABELERS[i].__name__} {vote}" for i, vote in enumerate(votes) if vote),
        f"{span.kind} {votes}",
        f"{span.kind} {shape}",
        *(f"before {word}" for word in candidate.before[-2:]),
        *(f"after {word}" for word in candidate.after[:1]),
    ]
    hashed = [zlib.crc32(feature.encode()) % _NUM_FEATURES for feature in features]
    return bytes(vote % 256 for vote in votes), hashed


def _decode_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes = np.frombuffer(b"".join(table["votes"].to_pylist()), np.int8)
    return table["kind"].to_numpy(), votes.reshape(-1, len(LABELERS))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, pos = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join([*parts, text[pos:]])
