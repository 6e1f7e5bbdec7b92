"""Tests for the corpus pipeline and queries over data directories. All PII is synthetic."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from crestcast.llm import queries
from crestcast.llm.__main__ import main
from crestcast.llm.corpus import load, stored
from crestcast.llm.token_counts import DEFAULT_MODEL
from crestcast.sources.tables import create_small_df
from tests.llm.support import documents, edge_case_rows, random_text
from tests.llm.test_prefix_forest import brute_force
from tests.support import assert_same_rows, to_sorted_rows

CLEAN_DOCS = [
    (n, random_text(n, 300, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(["en", "de"] * 15)
]
DIRTY_DOCS = [
    (100, "12345 !!", "en", "s0"),
    (101, CLEAN_DOCS[0][1].upper(), "en", "s0"),
    (102, f"{random_text(102, 100)} {random_text(999, 30)}", "en", "s0"),
    (103, f"{random_text(103, 100)} jo@example.org", None, "s0"),
]


def write_documents(spark, path, rows):
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    benchmark_df = create_small_df(
        spark, [(1, random_text(999, 30))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    input_dir = write_documents(spark, tmp_path, CLEAN_DOCS + DIRTY_DOCS)
    docs_df = load(spark, input_dir, "documents")
    redacted_row = (103, f"{random_text(103, 100)} [EMAIL]", None, "s0")
    remaining_by_stage = [
        DIRTY_DOCS[1:],
        DIRTY_DOCS[2:],
        DIRTY_DOCS[3:],
        [redacted_row],
    ]
    for (name, stage), remaining_rows in zip(
        corpus_pipeline.STAGES, remaining_by_stage, strict=False
    ):
        docs_df = stored(stage(spark, docs_df, input_dir), name)
        assert_same_rows(docs_df, documents(spark, CLEAN_DOCS + remaining_rows))
    mixed_pdf = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).toPandas()
    words_per_source = (
        mixed_pdf.text.str.split().str.len().groupby(mixed_pdf.source).sum()
    )
    # The first source is capped at twice its 3,101 words; the others split the remainder at 1:2.
    remainder = 1.5 * 9101 - 6202
    assert words_per_source.to_numpy() == pytest.approx(
        [6202, remainder / 3, 2 * remainder / 3], abs=200
    )


# Documents -10 to -8 contain no words, and -6 is a single repeated letter.
@pytest.mark.parametrize(
    ("number", "dropped"),
    [(0, [-10, -9, -8, -6]), (1, [-9, -8, -20, None]), (2, []), (3, [])],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, number, dropped):
    rows = [*edge_case_rows(), CLEAN_DOCS[0]]
    docs_df = documents(spark, rows)
    result_df = corpus_pipeline.STAGES[number][1](
        spark, docs_df, write_documents(spark, tmp_path, [])
    )
    assert result_df.dtypes == docs_df.dtypes
    expected = Counter(row[0] for row in rows) - Counter(dropped)
    assert Counter(row.doc_id for row in result_df.collect()) == expected


def test_language_stage_without_labels_drops_only_non_alphabetic_text(spark):
    assert (
        corpus_pipeline.identify_language(
            spark, documents(spark, edge_case_rows()), ""
        ).count()
        == 6
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()


def test_personal_data_query_counts_and_hashes_spans(spark, tmp_path):
    input_dir = write_documents(
        spark, tmp_path, [(1, "ssn 219-09-9999, 1.2.3.4 a@b.org"), (2, None)]
    )
    base_spans = "email:25:32,ip:17:24"
    expected = [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},ssn:4:15",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
    main(["personal_data", "--data", input_dir, "--save", f"{tmp_path}/found"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/found"), expected)


def test_training_chats_token_counts_match_tokenizer(spark, tmp_path):
    # Synthetic conversation turns.
    rows = [
        (1, 0, "user", "Unpronounceable?"),
        (1, 1, "assistant", "Ja, 漢字 😀"),
        (2, 0, None, None),
    ]
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    num_tokens = sum(len(tokenizer.encode(row[3])) for row in rows[:2])
    expected = [
        (1, "<s>[INST]Unpronounceable?[/INST][REPLY]Ja, 漢字 😀</s>", 5 + num_tokens),
        (2, "<s>[ROLE][/ROLE][/TURN]", 4),
    ]
    chats_df = queries.training_chats(spark, str(tmp_path))
    assert_same_rows(chats_df.select("conv_id", "text", "n_tokens"), expected)


@pytest.mark.slow
def test_class_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores_pdf = queries.class_model_scores(spark, data_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 7 == 2 for n in scores_pdf.doc_id
    ]
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    assert (scores_pdf.score > scores_pdf.base_score)[scores_pdf.held_out].mean() > 0.9


@pytest.mark.slow
def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.languages(spark, data_dir).join(
        load(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


@pytest.mark.slow
def test_embedding_neighbours_recall_against_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    expected_pairs = {(row[0], row[2]) for row in brute_force(vectors, step=100)}
    actual_pairs = {
        (row[0], row[2])
        for row in to_sorted_rows(queries.embedding_neighbours(spark, data_dir))
    }
    assert len(actual_pairs & expected_pairs) >= 0.9 * len(expected_pairs)
